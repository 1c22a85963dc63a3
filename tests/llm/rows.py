"""Small tables that the tests build."""

from __future__ import annotations

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: str = ""):
    """Documents from (id, text) or (id, text, lang) or (id, text, lang, source); ``extra`` names
    a column that clashes with one of an operator's results."""
    rows = [(*t, *[None] * (4 - len(t)), len(t[1] or "")) for t in texts]
    df = spark.createDataFrame(rows, DOC_COLUMNS)
    return df.selectExpr("*", f"'clash' as {extra}") if extra else df


def table(df) -> dict:
    """Rows by their first column."""
    return {r[0]: r.asDict() for r in df.collect()}
