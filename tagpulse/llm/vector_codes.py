"""Vectors stored as short codes: every part of a vector is replaced by the nearest entry of a small codebook.

Components become integers, ``floor(4096 * x)``, and vectors are cut into ``PARTS``
consecutive parts (if the length does not divide, the first ones are one longer).
A part's codebook starts as that part of the vectors with the ``ENTRIES`` smallest
ids; each of ``ROUNDS`` rounds moves every entry to the mean, rounded down, of
the parts nearest to it.  All arithmetic is in integers, so results do not depend on
how the rows are split over tasks.

Vectors are kept as dictionary codes: per dimension, the distinct integers of a chunk
of rows and each row's place among them.  A round computes the squared difference of
every distinct integer to every entry once; the distances of all parts are then looked up
in these tables and added.  A task sends only sums and counts, so the driver
sees one codebook a round, however many vectors there are.

Vectors that are null, or hold a null or non-finite component, are left out, and so are those of
another length than the vector with the smallest id.  Integers are held within 2^27, so
components beyond 32,768 count as that.  Rows with equal ids are taken in order of their components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.session import work_path

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LARGEST = 1 << 27

_CHUNKS = "vec_ids array<long>, labels array<long>, dictionary binary, sizes array<int>, places binary"


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _complete(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def _to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``vec_id, label, embedding`` as one row each, with a dictionary per dimension."""
    for batch in batches:
        if batch.num_rows:
            rows = _integers(batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
            found = [np.unique(column, return_inverse=True) for column in rows.T]
            values = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in found)])
            places = np.concatenate([np.zeros(0, np.int32), *(x.astype(np.int32) for _, x in found)])
            yield pa.RecordBatch.from_pydict({
                "vec_ids": [batch.column(0)], "labels": [batch.column(1)], "dictionary": [values.tobytes()],
                "sizes": [[len(x) for x, _ in found]], "places": [places.tobytes()]},
                schema=pa.schema([("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("dictionary", pa.binary()),
                                  ("sizes", pa.list_(pa.int32())), ("places", pa.binary())]))


def nearest(values: list[np.ndarray], places: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equal ones, and the squared distances summed over parts.

    ``values`` and ``places`` hold each dimension's distinct integers and the rows' places among them.
    """
    codes, errors, dimension = np.zeros((places.shape[1], len(books)), np.uint8), np.zeros(places.shape[1], np.int64), 0
    for part, book in enumerate(books):
        distances = np.zeros((places.shape[1], len(book)), np.int64)
        for entries in book.T:
            table = (values[dimension][:, None] - entries) ** 2
            distances += table[places[dimension]]
            dimension += 1
        codes[:, part] = distances.argmin(axis=1)
        errors += distances.min(axis=1)
    return codes, errors


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """One stored chunk at a time: its row, the distinct integers per dimension and the places."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk = batch.slice(i, 1).to_pydict()
            values = np.split(np.frombuffer(chunk["dictionary"][0], np.int64), np.cumsum(chunk["sizes"][0])[:-1]) if chunk["sizes"][0] else []
            yield chunk, values, np.frombuffer(chunk["places"][0], np.int32).reshape(len(values), len(chunk["vec_ids"][0]))


def _sums(books: list[np.ndarray]) -> Callable:
    """Per entry and part, how many parts are nearest to it and their sums, as numbered totals of one task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((book.shape[1] + 1, len(book)), np.int64) for book in books]
        for _, values, places in _chunks(batches):
            codes, dimension = nearest(values, places, books)[0], 0
            for part, total in enumerate(totals):
                total[0] += np.bincount(codes[:, part], minlength=total.shape[1])
                for position in range(1, len(total)):
                    column = values[dimension][places[dimension]]
                    total[position] += np.bincount(codes[:, part], column, total.shape[1]).astype(np.int64)
                    dimension += 1
        flat = np.concatenate([total.ravel() for total in totals])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["slot", "total"])

    return add


def _moved(books: list[np.ndarray], totals: list[int]) -> list[np.ndarray]:
    """Every entry at the mean of its parts, rounded down; entries without parts stay."""
    out, at = [], 0
    for book in books:
        shape = (book.shape[1] + 1, len(book))
        counts, *sums = np.array(totals[at:at + shape[0] * shape[1]], object).reshape(shape)
        means = [[total // count if count else old for total, count, old in zip(row, counts, olds, strict=True)]
                 for row, olds in zip(sums, book.T.tolist(), strict=True)]
        out.append(np.array(means, np.int64).reshape(book.shape[1], len(book)).T)
        at += shape[0] * shape[1]
    return out


def compress(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` for ``vec_id, label, embedding``, and the codebook of every part.

    ``code`` has one byte per part, the number of its entry; ``error`` is the squared distance between
    the vector's integers and the entries.  Without any vector there are no codebooks.
    """
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(_complete(F.col("embedding")))
    first = [row.embedding for row in kept.orderBy("vec_id", "embedding").limit(ENTRIES).collect()]
    if not first:
        return kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), []
    first = _integers(np.array([x for x in first if len(x) == len(first[0])], np.float64))
    books = np.array_split(first, PARTS, axis=1)
    spark, path = vectors.sparkSession, work_path(vectors.sparkSession, "vector-chunks")
    kept.where(F.size("embedding") == first.shape[1]).mapInArrow(_to_chunks, _CHUNKS).write.parquet(path)
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    for _ in range(ROUNDS):
        sums = chunks.mapInArrow(_sums(books), "slot long, total long").groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        books = _moved(books, [int(row.total) for row in sorted(sums.collect())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, values, places in _chunks(batches):
            codes, errors = nearest(values, places, books)
            yield pa.RecordBatch.from_arrays([
                pa.array(chunk["vec_ids"][0], pa.int64()), pa.array(chunk["labels"][0], pa.int64()),
                pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return chunks.mapInArrow(encode, "vec_id long, label long, code binary, error long"), books
