"""The corpus operators applied to a data folder; each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import contaminated
from storelens.llm.exact_dedup import exact_duplicates
from storelens.llm.jaccard import near_duplicates
from storelens.llm.language_id import identify_languages, train_language_model
from storelens.llm.mixing import mix_sources
from storelens.llm.personal_data import personal_data_digest
from storelens.llm.perplexity import score_texts, train_word_model
from storelens.llm.repeats import repeat_digest
from storelens.llm.toxicity import score_toxicity, train_toxicity_model
from storelens.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from; null ids don't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or in steps."""
    return near_duplicates(documents(spark, data_dir), n=4, percent=85)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a word model of six sevenths of them."""
    docs = documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = train_word_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that occur earlier."""
    return repeat_digest(documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_digest(documents(spark, data_dir))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return exact_duplicates(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share held."""
    return contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document appears when small sources are repeated up to four times."""
    return mix_sources(documents(spark, data_dir))
