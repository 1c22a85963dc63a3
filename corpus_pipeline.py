"""From raw documents to a training mix, in stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their columns
unchanged; the last one adds how often the mix holds each document. ``run`` stores the result of
every stage in the shared folder, so a lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import drop_contaminated
from storelens.llm.exact_dedup import drop_exact_duplicates
from storelens.llm.jaccard import drop_near_duplicates
from storelens.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from storelens.llm.mixing import mixed_documents
from storelens.llm.tables import free_name, sent_if_small, stored
from storelens.sources.tables import read_table

#: Below this chance of the likeliest language, a text is in none of the corpus's languages.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops null texts, texts without letters and texts in none of the labelled languages. Without
    any labels only texts without letters go. Equal rows go or stay together."""
    name = free_name(docs, "_row")
    model = train_language_model(docs)
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    named = identify_languages(docs.select(row.alias("doc_id"), "text"), model)
    if model is None:
        rejected = docs.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).select(row.alias(name))
    else:
        rejected = named.filter(
            (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)
        ).select(F.col("doc_id").alias(name))
    rejected = stored(rejected.distinct(), "rejected-languages")
    return docs.join(sent_if_small(rejected, rejected.count()), row == F.col(name), "left_anti")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops all but one document of each text, blanks aside: the longest one stays, then that with
    the smallest id. Null counts as an empty text; of a repeated row one stays."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops all but the smallest id of each group of documents that share most of their word
    shingles. Texts without words, and null, are similar to none; rows that share an id stay or go
    together, and those without an id stay."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table. Null and empty texts hold none;
    rows that share an id go together."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats small sources: ``copies`` says how often a reader takes each row, once at least.
    Documents without a source are a source of their own; null texts have no tokens."""
    return mixed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
