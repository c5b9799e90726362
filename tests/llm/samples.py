"""Small made-up documents for the corpus operators' tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "é", ","]) for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None], **extra) -> DataFrame:
    """A table of documents with ids 0, 1, ... ; keyword arguments replace columns by lists."""
    columns = {"doc_id": list(range(len(texts))), "text": texts, "lang": ["en"] * len(texts),
               "source": [f"site{i % 3}" for i in range(len(texts))],
               "n_chars": [None if x is None else len(x) for x in texts]} | extra
    return spark.createDataFrame(list(zip(*columns.values(), strict=True)), SCHEMA).repartition(3)
