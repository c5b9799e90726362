"""Mixing sources to target weights by Poisson replication.

Each source gets a target share of the output.  The mean repetition of its
documents is the text it should supply divided by the text it has.  Every
document draws its number of copies by inverting the Poisson distribution of
that mean at a uniform value hashed from the seed, its id and its text, so the
same input and seed give the same mix on any cluster.  Copies are then spread
at random over the partitions and within them.

Null sources count as one source of their own.  Null and empty texts weigh
nothing and draw copies like the rest of their source; a source without any
text repeats its documents once on average.  Repeated rows draw the same
number of copies.  An empty table gives an empty table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 17
# With no weights given, a source's share is its size to this power, which lifts small sources.
TEMPERATURE = 0.7
# Sources whose rates are sent to every task; with more, rates are joined instead.
SENT_SOURCES = 20_000
# Pieces into which a source's documents are dealt for that join, so that a hot source is not one task.
SALT = 64


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``source, rate``: the mean number of copies of each source's documents.

    ``weights`` gives relative shares; sources it does not name get none.  The
    output holds as much text as the input, on average.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        share = F.pow(F.col("size"), F.lit(TEMPERATURE))
    else:
        given = [F.when(F.col("source") == name, F.lit(float(x))) for name, x in weights.items()]
        share = F.coalesce(*given, F.lit(0.0))
    sizes = sizes.select("source", "size", share.alias("share"))
    total = sizes.agg(F.sum("size").alias("total"), F.sum("share").alias("shares"))
    rate = F.when(F.col("size") > 0, F.col("total") * F.col("share") / F.col("shares") / F.col("size"))
    return sizes.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def poisson_quantile(rate: Column, uniform: Column) -> Column:
    """The smallest count whose Poisson distribution function exceeds ``uniform``.

    Sums the probabilities upwards from a count too low to matter, so large
    means neither underflow nor take long.
    """
    start = F.greatest(F.lit(0), F.floor(rate - 9 * F.sqrt(rate) - 9)).cast("long")
    stop = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("long")
    # log(start!) by Stirling's series; exact enough from 10 on, and below that start is 0.
    x = start.cast("double")
    log_factorial = F.when(start == 0, F.lit(0.0)).otherwise(
        x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x))
    first = F.exp(F.when(start == 0, -rate).otherwise(x * F.log(rate) - rate - log_factorial))
    state = F.struct(start.alias("n"), first.alias("p"), first.alias("sum"))

    def step(now, n):
        p = now["p"] * rate / n
        return F.when(now["sum"] > uniform, now).otherwise(
            F.struct(n.alias("n"), p.alias("p"), (now["sum"] + p).alias("sum")))

    return F.when(rate > 0, F.aggregate(F.sequence(start + 1, stop), state, step)["n"]).otherwise(F.lit(0).cast("long"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The documents' columns and ``copy`` (from 0), one row per copy, in random order.

    An input column named ``copy`` is replaced.
    """
    rates = repetition_rates(documents, weights).checkpoint()
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    # The input's columns travel as one value, so that none can clash with the columns made here.
    rows = documents.select(F.struct(*(x for x in documents.columns if x != "copy")).alias("row"), "source", draw.alias("draw"))
    if rates.count() <= SENT_SOURCES:
        rated = rows.join(F.broadcast(rates), rows["source"].eqNullSafe(rates["source"]))
    else:
        salted = rates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
        rated = rows.join(salted, rows["source"].eqNullSafe(salted["source"])
                          & (F.pmod("draw", F.lit(SALT)) == salted["part"]))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / F.lit(float(1 << 53))
    copies = rated.select("row", "draw", poisson_quantile(F.col("rate"), uniform).alias("copies")).where("copies > 0")
    spread = copies.select("row", "draw", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    return (spread.withColumn("place", F.xxhash64(F.lit(seed), "draw", "copy")).repartition("place")
                  .sortWithinPartitions("place").select("row.*", "copy"))
