"""Small rows for the tests of the text operators."""

from __future__ import annotations


def documents(spark, texts, first=0):
    """Rows of a documents table, with columns whose names operators use themselves."""
    rows = [(first + k, t, "en", "src", len(t or ""), "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, key string")
