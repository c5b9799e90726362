"""The texts and their insults are made up for the tests."""

import random

from pyspark.sql import functions as F

from tagpulse.llm.toxicity import drop_toxic, score
from tests.llm.samples import documents, words


def corpus(count=900):
    rng, texts, toxic = random.Random(3), [], []
    for i in range(count):
        own, bad = words(rng, rng.randrange(20, 200)), i % 5 == 0
        for _ in range(rng.randrange(1, 4) if bad else 0):
            own.insert(rng.randrange(len(own)), rng.choice(["you", ""]) + " " + rng.choice(["Zorgle", "blarf", "snirk", "quonk"]) + rng.choice(["", "ed", "ing", "ish"]))
        texts.append(" ".join(own))
        toxic.append(int(bad))
    return texts, toxic


def test_held_out_accuracy(spark):
    texts, toxic = corpus()
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score(documents(spark, texts), labels, F.col("doc_id") < 600).collect()}
    assert len(scores) == len(texts) and all(0 <= x <= 1 for x in scores.values())
    held = range(600, 900)
    assert sum((scores[i] >= 0.3) == toxic[i] for i in held) >= 0.97 * len(held)
    # Labels that training may not use change nothing.
    other = labels.withColumn("toxic", F.when(F.col("doc_id") < 600, F.col("toxic")).otherwise(1 - F.col("toxic")))
    again = {r.doc_id: r.score for r in score(documents(spark, texts), other, F.col("doc_id") < 600).collect()}
    assert again == scores


def test_nulls_few_labels_and_empty_tables(spark):
    docs = documents(spark, [None, "", "fine", "fine"], doc_id=[1, 2, None, 3])
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (3, 0), (3, 0)], "doc_id long, toxic int")
    every = F.lit(True)
    assert [r.score for r in score(docs, labels, every).collect()] == [0.5] * 4
    assert [r.score for r in score(docs, labels.limit(0), every).collect()] == [0.0] * 4
    assert score(docs.limit(0), labels, every).count() == 0
    kept = drop_toxic(docs.withColumn("score", F.lit("x")), labels.limit(0), every)
    assert kept.count() == 4 and kept.columns == [*docs.columns, "score"]
