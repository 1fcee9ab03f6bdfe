"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Made-up sentences for the tests."""
    r = random.Random(seed)
    out = [f"w{r.randrange(vocabulary):x}" for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out)) + "."


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and blank texts, a repeated row, a very long text, and clashing names."""
    long_text = prose(5, 40_000)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \n\t ", "en", "a", 4),
        (None, prose(1, 80), "en", None, 10),
        (5, prose(2, 80), None, "a", None),
        (5, prose(2, 80), None, "a", None),
        (6, long_text, "de", "b", len(long_text)),
        (7, "é ß 漢字 \U0001f600 " + prose(3, 70), "fr", "a", 1),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    clashing = ["kept", "n_words", "secrets", "size", "block", "cluster", "shard", "_found", "items", "component_id"]
    return docs.selectExpr("*", *(f"'own' as {c}" for c in clashing))
