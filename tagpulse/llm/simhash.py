"""Near-duplicate detection by SimHash fingerprints and exact bit distance.

A text's words are separated by ASCII white space, with A-Z lower-cased; its
features are the runs of ``shingle`` words, joined by single spaces and hashed
with XXH64.  A fingerprint bit is set where over half of the hashes have it.

Two fingerprints link at ``radius`` or fewer differing bits.  All such pairs
are found: when 64 bits are cut into radius + 1 blocks or more, two linked
fingerprints agree in at least one block, so only fingerprints with an equal
block are compared.  They are compared exactly, in tiles: exclusive-or of two
tiles, then bit counts, skipping tiles whose numbers of set bits differ by
more than the radius.  Tiles report which fingerprints hang together, not
every pair.  Equal fingerprints take part once, whatever their number.

Null and empty texts, and texts of white space, have the fingerprint zero and
are linked like any other.  Repeated rows come back as often as they came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.components import connected_components

SHINGLE = 3
RADIUS = 3
SEED = 42
TILE = 512
_CHUNK = 1 << 16
_EACH_BYTE = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits; counts eight bits at a time in the bytes of a word."""
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & _EACH_BYTE
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.reshape(64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The unsigned 64-bit SimHash of one text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size, joined = min(shingle, len(words)), b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words])
    starts, ends = (ends - [len(x) + 1 for x in words]).tolist(), (ends - 1).tolist()
    count, bits = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        upto = min(count, at + _CHUNK)
        bits += _bit_counts(np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[at:upto], ends[at + size - 1:upto + size - 1], strict=True)], np.uint64))
    return int(np.packbits(bits * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, bits``: each document's fingerprint as a signed long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, bits long")


def _join_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining each a with its b: every group takes its smallest label."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _link_tiles(keys: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For fingerprints sorted by key and set bits: the row each one hangs on within its key, or itself."""
    weight, labels = np.bitwise_count(bits).astype(np.int64), np.arange(len(bits))
    for left in range(0, len(bits), TILE):
        end = min(left + TILE, len(bits))
        for right in range(left, len(bits), TILE):
            stop = min(right + TILE, len(bits))
            if right > left:
                if keys[right] != keys[end - 1]:
                    break
                # Only this key's rows meet here, and they are sorted by their number of set bits.
                if weight[right] - weight[end - 1] > radius:
                    break
            near = np.bitwise_count(bits[left:end, None] ^ bits[None, right:stop]) <= radius
            a, b = np.nonzero(near)
            labels = _join_groups(labels, a + left, b + right)
    return labels


def link_fingerprints(nodes: DataFrame, radius: int = RADIUS, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that join all ``node, bits`` rows within ``radius`` bits of each other.

    ``blocks`` (default radius + 1) may be raised for very large tables; two
    linked fingerprints then agree in more blocks, but each block is shorter.
    """
    blocks = blocks or radius + 1
    if blocks <= radius:
        raise ValueError("links within the radius could be missed: use more blocks than the radius")
    cuts = [64 * x // blocks for x in range(blocks + 1)]
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned(bits, {a}) & {(1 << b - a) - 1}L")
                              .alias("part")) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[x.to_numpy(zero_copy_only=False) for x in batch.columns] for batch in batches]
        if rows:
            keys, bits, nodes = (np.concatenate(x) for x in zip(*rows, strict=True))
            labels = _link_tiles(keys, bits.view(np.uint64), radius)
            joined = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[labels[joined]])], names=["a", "b"])

    dealt = (nodes.select("node", "bits", F.explode(keys).alias("key"))
                  .select(F.expr("key.block * 72057594037927936L + key.part").alias("key"), "bits", "node"))
    return (dealt.repartition("key").sortWithinPartitions("key", F.bit_count("bits"))
                 .mapInArrow(compare, "a long, b long").where("a != b"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest doc_id reachable over links.

    Documents without an id keep a fingerprint and have no component of their own.
    """
    prints = fingerprints(documents, shingle).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null")
    groups = connected_components(link_fingerprints(nodes, radius)).withColumnRenamed("component", "joined")
    nodes = nodes.join(groups, "node", "left").select("bits", F.coalesce("joined", "node").alias("component_id"))
    return prints.join(nodes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id."""
    groups = near_duplicates(documents, shingle, radius)
    dropped = groups.where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
