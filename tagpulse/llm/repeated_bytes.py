"""Removal of byte strings that an earlier document already has.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id is removed.  Strings are judged on the input texts
as UTF-8 and never cross documents; overlaps count.

Equal strings must meet in one task without sending each string.  So each one is
dealt by the smallest hash of the 8-byte sequences in it, which equal strings
share.  Neighbouring strings mostly share it too and travel as one passage.
Tasks group the strings of a passage by 64-bit hashes and compare their ids.
A slice of documents sends a passage that many of them have only for the
smallest id, as it already knows that the others lose it; so a passage that
all documents share does not pile up in one task.

Null texts are empty.  Documents without an id are left whole and do not count
for others.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import RangeHashes, byte_column, slices

LENGTH = 50
_SEQUENCE = 8
# Groups of passages per shuffle partition; one group is held in memory at a time.
GROUPS = 4
# Larger slices know more of their passages to be repeated, and pack better.
SENT_BYTES = 8 << 20
SPANS = "doc_id long, start long, end long"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _passages(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, rows, keys`` of runs of neighbouring strings with one smallest hash."""
    wide = data.astype(np.uint64)
    for step in (1, 2, 4):
        wide = wide[:-step] | wide[step:] << np.uint64(8 * step)
    wide *= np.uint64(0x9E3779B97F4A7C15)
    wide ^= wide >> np.uint64(29)
    wide *= np.uint64(0xBF58476D1CE4E5B9)
    keys = _smallest(wide, length - _SEQUENCE + 1)
    inside = np.ones(len(keys) + 1, bool)
    for end in offsets[1:]:
        inside[max(0, end - length + 1):end] = False
    inside = inside[:-1]
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
    fresh[offsets[:-1][offsets[:-1] < len(keys)]] = True
    fresh[1:] |= ~inside[:-1]
    starts = np.flatnonzero(fresh & inside)
    stops = np.append(np.flatnonzero(fresh | ~inside), len(keys))
    ends = stops[np.searchsorted(stops, starts, "right")] + length - 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, keys[starts]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return data[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]


def _send(groups: int, length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            data, offsets = byte_column(batch.column(1))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(offsets, SENT_BYTES):
                part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                if len(part) < length:
                    continue
                start, end, row, key = _passages(part, ends, length)
                doc, own = ids[a:b][row], RangeHashes(part).of(start, end)
                order = np.lexsort((doc, own))
                own, start, end, row, doc, key = (x[order] for x in (own, start, end, row, doc, key))
                fresh = np.concatenate([[True], own[1:] != own[:-1]])[:len(own)]
                first = doc[np.maximum.accumulate(np.where(fresh, np.arange(len(own)), 0))]
                group = (key % np.uint64(groups)).astype(np.int64)
                order = np.lexsort((start, group))  # in text order, numbers differ little and pack well
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                for at in range(groups):
                    own = order[cuts[at]:cuts[at + 1]]
                    if len(own):
                        lost = doc[own] > first[own]
                        size, asked = end[own] - start[own], own[~lost]
                        steps = [np.diff(x[own], prepend=0) for x in (doc, start, ends[row])]
                        sent = (*steps, size.astype(np.int32), lost, _gather(part, start[asked], size[~lost]))
                        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([pack.compress(pickle.dumps(sent, 5))], pa.binary())],
                                                         names=["group", "passages"])
    return scan


def _judge(parts: list[bytes], length: int) -> pa.RecordBatch:
    """Spans to remove among the passages of one group."""
    unpack = zstandard.ZstdDecompressor()
    sent = [pickle.loads(unpack.decompress(x)) for x in parts]
    doc, start, text_start = (np.concatenate([np.cumsum(x[i]) for x in sent]) for i in range(3))
    size, lost, data = (np.concatenate([x[i] for x in sent]) for i in range(3, 6))
    del sent
    base, size = start - text_start, size.astype(np.int64)
    out = [(doc[lost], base[lost], (base + size)[lost])]
    doc, base, size = doc[~lost], base[~lost], size[~lost]
    count = size - length + 1
    if len(doc):
        which = np.repeat(np.arange(len(doc)), count)
        step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        strings, done = np.empty(len(which), np.uint64), np.concatenate([[0], np.cumsum(count)])
        texts = np.concatenate([[0], np.cumsum(size)])
        for a, b in slices(texts):
            at = (texts[:-1] - texts[a])[which[done[a]:done[b]]] + step[done[a]:done[b]]
            strings[done[a]:done[b]] = RangeHashes(data[texts[a]:texts[b]]).of(at, at + length)
        order = np.argsort(strings)
        fresh = np.flatnonzero(np.concatenate([[True], np.diff(strings[order]) != 0]))
        least = np.minimum.reduceat(doc[which[order]], fresh)
        removed = np.empty(len(order), bool)
        removed[order] = doc[which[order]] > np.repeat(least, np.diff(np.append(fresh, len(order))))
        first = removed & ((step == 0) | ~np.concatenate([[False], removed[:-1]]))
        last = removed & np.concatenate([(step[1:] == 0) | ~removed[1:], [True]])
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        out.append((doc[which[first]], base[which[first]] + step[first], base[which[last]] + step[last] + length))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], names=["doc_id", "start", "end"])


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, end``: byte spans to remove; they may overlap and touch."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            for group, passages in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if group != now and parts:
                    yield _judge(parts, length)
                    parts = []
                now = group
                parts.append(passages)
        if parts:
            yield _judge(parts, length)

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sent = texts.mapInArrow(_send(GROUPS * partitions, length), "group long, passages binary")
    return sent.repartition(partitions, "group").sortWithinPartitions("group").mapInArrow(judge, SPANS)


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: merged spans as ``start`` and ``end``, and the remaining bytes."""
    spans = (repeated_spans(documents, length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc_id", "id"))
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = pa.array([packer.compress(x.as_py()) for x in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["doc_id", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            merged, kept, sizes = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                raw, own, at, left = unpacker.decompress(text.as_py()), [], 0, []
                sizes.append(len(raw))
                if spans.is_valid:
                    start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(start)
                    start, end = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                    own = list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True))
                for start, end in own:
                    left.append(raw[at:start])
                    at = end
                merged.append([{"start": x, "end": y} for x, y in own])
                kept.append(b"".join([*left, raw[at:]]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    docs = docs.mapInArrow(pack, "doc_id long, text binary")
    return (docs.join(spans, docs["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans")
                .mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))
