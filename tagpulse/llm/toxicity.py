"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration.

Tasks compute the features over whole texts: how dense words of a learned
lexicon are and how strong, how many stand near a second-person pronoun, and
the rates of capitals, punctuation and disguised words.  The lexicon holds word
beginnings and whole words that toxic training texts have far more often than
others; beginnings catch inflected forms.  For a training text, its own share
in the lexicon's counts is taken out first, so that the trees see features as
they will be for new texts.

Training takes at most ``MAX_LABELLED`` labelled texts, picked by a hash of
their ids.  Trees learn from part of them, the calibration from the rest.

Null and empty texts have all features zero and are scored like any other.
With labels of one class only, or none, every score is the share of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import RangeHashes, byte_column, lower_ascii, slices, word_spans

MAX_LABELLED = 20_000
# Entries of the lexicon: bytes of word beginnings, and how often and how much more often toxic texts have them.
BEGINNINGS = (4, 5, 6)
LEAST_TEXTS = 2
LEAST_ODDS = 1.5
MAX_ENTRIES = 50_000
NEAR = 6  # words between a pronoun and a word it is near to
PRONOUNS = ("you", "your", "youre", "u", "ur", "du", "dich", "dein", "ihr", "tu", "te", "toi", "vous", "usted", "ti")
REJECT_AT = 0.3
_SIGNS = np.isin(np.arange(256), [ord(x) for x in "*$@#%!&+|"])
_LETTERS = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)


def _entries(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and hashes of their lexicon entries, one kind of entry at a time."""
    hashes = RangeHashes(data)
    yield np.arange(len(starts)), hashes.of(starts, ends)
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts > size)
        yield long, hashes.of(starts[long], starts[long] + size) ^ np.uint64(size)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_column(batch.column(0))
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for a, b in slices(offsets):
            part = lower_ascii(data[offsets[a]:offsets[b]])
            starts, ends, rows = word_spans(part, offsets[a:b + 1] - offsets[a])
            for words, entries in _entries(part, starts, ends):
                order = np.lexsort((rows[words], entries))
                entry, row = entries[order], rows[words][order]
                first = np.concatenate([[True], (entry[1:] != entry[:-1]) | (row[1:] != row[:-1])])[:len(entry)]
                entry, where = np.unique(entry[first], return_inverse=True)
                bad = np.bincount(where, toxic[a:b][row[first]], len(entry)).astype(np.int64)
                total = np.bincount(where, minlength=len(entry))
                yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(bad), pa.array(total - bad)],
                                                 names=["entry", "bad", "good"])


def _weights(bad, good, toxic, others):
    return np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (others + 1))


def _lexicon(labelled: DataFrame) -> tuple:
    """Sorted entries with the toxic and other texts that have them, and the numbers of such texts."""
    toxic, total = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic = toxic or 0
    counts = labelled.select("text", "toxic").mapInArrow(_count_entries, "entry long, bad long, good long")
    counts = counts.groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") >= LEAST_TEXTS)
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (total - toxic + 1))
    rows = counts.where(odds >= LEAST_ODDS).orderBy(F.desc(odds), "entry").limit(MAX_ENTRIES).collect()
    table = np.array([tuple(r) for r in rows], np.int64).reshape(-1, 3)
    keys = np.ascontiguousarray(table[:, 0]).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table[order, 1], table[order, 2], toxic, total - toxic


def _features(data: np.ndarray, offsets: np.ndarray, lexicon: tuple, toxic: np.ndarray | None) -> np.ndarray:
    """One row of features per text; ``toxic`` gives the labels of training texts."""
    keys, bad, good, all_bad, all_good = lexicon
    count, small = len(offsets) - 1, lower_ascii(data)
    starts, ends, rows = word_spans(small, offsets)
    weight = np.zeros(len(starts))
    for words, entries in _entries(small, starts, ends) if len(keys) else ():
        slot = np.minimum(np.searchsorted(keys, entries), len(keys) - 1)
        known = keys[slot] == entries
        words, slot = words[known], slot[known]
        own = toxic[rows[words]] if toxic is not None else 0
        mine = 0 if toxic is None else 1 - own
        least = np.where(bad[slot] - own >= LEAST_TEXTS - (toxic is not None),
                         _weights(bad[slot] - own, good[slot] - mine, all_bad - own, all_good - mine), 0)
        np.maximum.at(weight, words, np.where(least >= LEAST_ODDS, least, 0))
    pronouns = np.unique([RangeHashes(np.frombuffer(x.encode(), np.uint8)).of(np.array([0]), np.array([len(x)]))[0] for x in PRONOUNS])
    second = np.flatnonzero(np.isin(RangeHashes(small).of(starts, ends), pronouns)) if len(starts) else np.zeros(0, np.int64)
    hits = np.flatnonzero(weight > 0)
    near = np.zeros(len(hits), bool)
    if len(second) and len(hits):
        for side in (np.searchsorted(second, hits) - 1, np.searchsorted(second, hits)):
            other = second[np.clip(side, 0, len(second) - 1)]
            near |= (np.abs(other - hits) <= NEAR) & (rows[other] == rows[hits])

    def per_text(where, values=None):
        return np.bincount(where, values, count)

    def of_bytes(chosen):
        totals = np.concatenate([[0], np.cumsum(chosen)])
        return np.diff(totals[offsets])

    words, length = np.maximum(per_text(rows), 1), np.maximum(np.diff(offsets), 1)
    letters, strongest = _LETTERS[data], np.zeros(count)
    np.maximum.at(strongest, rows, weight)
    inside = np.zeros(len(data), bool)
    if len(data) > 2:
        mixed = _SIGNS[data[1:-1]] | ((data[1:-1] >= 48) & (data[1:-1] < 58))
        inside[1:-1] = mixed & letters[:-2] & letters[2:]
    punctuation = (data > 32) & (data < 127) & ~letters & ~((data >= 48) & (data < 58))
    return np.stack([per_text(rows[hits]), per_text(rows[hits]) / words, per_text(rows, weight) / words,
                     strongest, per_text(rows[hits], near.astype(float)), of_bytes(letters & (data < 97)) / length,
                     of_bytes(punctuation) / length, of_bytes(inside) / words], axis=1)


def text_features(documents: DataFrame, lexicon: tuple, labelled: bool = False) -> DataFrame:
    """``doc_id, features``, and ``toxic`` for labelled texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column(1))
            for a, b in slices(offsets):
                toxic = batch.column(2).slice(a, b - a) if labelled else None
                found = _features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lexicon,
                                  toxic.to_numpy(zero_copy_only=False) if labelled else None)
                features = pa.array(list(found), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), features, *([toxic] if labelled else [])],
                                                 names=["doc_id", "features", *(["toxic"] if labelled else [])])

    columns = [F.col("doc_id").cast("long"), "text", *(["toxic"] if labelled else [])]
    return documents.select(*columns).mapInArrow(scan, "doc_id long, features array<double>" + ", toxic long" * labelled)


def score(documents: DataFrame, labels: DataFrame, may_train: Column) -> DataFrame:
    """``doc_id, score``: how likely label 1 of ``labels.toxic`` is, from 0 to 1.

    ``may_train`` is a condition on ``doc_id``; labels of other rows are never read.
    """
    known = (labels.where("doc_id is not null and toxic is not null").where(may_train)
                   .select("doc_id", F.col("toxic").cast("long").alias("toxic")).dropDuplicates(["doc_id"])
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    labelled = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").checkpoint()
    lexicon = _lexicon(labelled)
    trained = (text_features(labelled, lexicon, labelled=True)
               .select(array_to_vector("features").alias("vector"), "toxic", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) == 0).alias("held"))
               .checkpoint())
    kinds = {(r.held, r.toxic) for r in trained.select("held", "toxic").distinct().collect()}
    if len(kinds) < 4:
        share = lexicon[3] / max(1, lexicon[3] + lexicon[4])
        return documents.select(F.col("doc_id").cast("long"), F.lit(float(share)).alias("score"))
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=5).fit(trained.where("not held"))
    raw = vector_to_array("probability")[1]
    steps = (IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="even")
             .fit(trees.transform(trained.where("held")).select(raw.alias("raw"), F.col("toxic").cast("double"))))
    vectors = text_features(documents, lexicon).select("doc_id", array_to_vector("features").alias("vector"))
    scored = steps.transform(trees.transform(vectors).select("doc_id", raw.alias("raw")))
    # A hundredth of the uncalibrated score keeps the order of texts on one step of the calibration.
    return scored.select("doc_id", (0.99 * F.col("even") + 0.01 * F.col("raw")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels are kept for measuring scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def drop_toxic(documents: DataFrame, labels: DataFrame, may_train: Column, at: float = REJECT_AT) -> DataFrame:
    """The documents with a score below ``at``; documents without an id stay."""
    toxic = score(documents, labels, may_train).where(F.col("score") >= at).select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(documents.columns)
