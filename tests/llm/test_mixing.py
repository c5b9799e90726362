import math
from collections import Counter

from pyspark.sql import functions as F

from tagpulse.llm import mixing
from tests.llm.samples import documents


def quantile(rate, uniform):
    total, n, term = 0.0, 0, math.exp(-rate)
    while True:
        total += term
        if total > uniform:
            return n
        n += 1
        term *= rate / n


def test_quantiles_equal_a_sum_from_zero(spark):
    rows = [(rate, (i + 0.5) / 50) for rate in (0.001, 0.5, 1.0, 3.7, 40.0, 300.0, 600.0) for i in range(50)]
    found = spark.createDataFrame(rows, "rate double, u double").select(
        "rate", "u", mixing.poisson_quantile(F.col("rate"), F.col("u")).alias("n")).collect()
    assert all(r.n == quantile(r.rate, r.u) for r in found)
    assert spark.range(1).select(mixing.poisson_quantile(F.lit(0.0), F.lit(0.9))).first()[0] == 0
    assert abs(spark.range(1).select(mixing.poisson_quantile(F.lit(1e6), F.lit(0.5))).first()[0] - 1e6) < 2


def test_sources_reach_their_weights(spark, monkeypatch):
    texts = ["some text"] * 6000 + [None, ""]
    docs = documents(spark, texts, source=["big"] * 4000 + ["small"] * 500 + [None] * 1500 + ["none"] * 2)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1})
    sizes = Counter(r.source for r in mixed.collect())
    assert set(sizes) <= {"big", "small", "none"}
    assert abs(sizes["big"] - 3000) < 200 and abs(sizes["small"] - 3000) < 500
    assert mixed.columns == [*docs.columns, "copy"]
    again = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    default = sorted(map(str, mixing.mix_sources(docs).collect()))
    monkeypatch.setattr(mixing, "SENT_SOURCES", 0)  # the way for very many sources gives the same rows
    assert default == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_clashing_column_and_empty_table(spark):
    docs = documents(spark, ["a", "b"]).withColumns({"copy": F.lit("x"), "rate": F.lit(5), "place": F.lit(1), "copies": F.lit(1)})
    assert "copy" in mixing.mix_sources(docs).columns and mixing.mix_sources(docs).count() >= 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
