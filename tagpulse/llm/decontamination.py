"""Benchmark decontamination: find and cut passages of test items in training texts.

Each task treats slices of its documents as shards and builds one full-text
index (suffix order, Burrows-Wheeler transform, wavelet ranks) over the words
of a shard.  Every window of ten consecutive words of a test item is searched
backwards in the index, its occurrences are located through sampled suffix
positions, and the words they cover are merged into spans to remove.

Words are maximal runs of ASCII letters and digits and non-ASCII characters,
compared with A-Z lower-cased.  An item shorter than a window is one window.
Words that no test item has act as breaks.  Words are compared by 64-bit hashes.

Test items reach the tasks in blocks of at most ``BLOCK_WORDS`` words; more
items mean more blocks, each searched in turn, with nothing left out.

Null texts and texts without words are clean.  A null item id is reported as
``null``; repeated rows are each handled; an empty benchmark leaves all clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.suffix_index import FullTextIndex
from tagpulse.llm.texts import RangeHashes, byte_column, lower_ascii, slices, word_spans

WINDOW = 10
# Words of test items searched at once; at most some 100 MB in a task.
BLOCK_WORDS = 500_000
SHARD_BYTES = 8 << 20

FINDINGS = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def _phrases(ids: list[str], texts: list[str], window: int) -> SimpleNamespace:
    """The distinct windows of some test items as symbols of the items' own vocabulary."""
    data, offsets = byte_column(pa.array(texts, pa.string()))
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    vocabulary, symbols = np.unique(RangeHashes(data).of(starts, ends), return_inverse=True)
    symbols, owners = symbols + 1, {}
    bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
    for item, first, last in zip(ids, bounds[:-1], bounds[1:], strict=True):
        size = min(window, last - first)
        for at in range(first, last - size + 1) if size else ():
            owners.setdefault(tuple(symbols[at:at + size].tolist()), set()).add(item)
    table = np.zeros((len(owners), window), np.int64)  # aligned to the right
    for row, phrase in enumerate(owners):
        table[row, window - len(phrase):] = phrase
    return SimpleNamespace(words=vocabulary, width=max(1, len(vocabulary).bit_length()), table=table,
                           lengths=np.array([len(x) for x in owners], np.int64), items=[sorted(x) for x in owners.values()])


def _blocks(benchmark: DataFrame, window: int) -> list:
    """Broadcast blocks of phrases; the driver holds one block of items at a time."""
    context, out, ids, texts, words = benchmark.sparkSession.sparkContext, [], [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator()
    for item, text in rows:
        ids.append("null" if item is None else item)
        texts.append(text)
        words += len(text) // 2 + 1
        if words >= BLOCK_WORDS:
            out.append(context.broadcast(_phrases(ids, texts, window)))
            ids, texts, words = [], [], 0
    return out + [context.broadcast(_phrases(ids, texts, window))] if ids else out


def _occurrences(hashes: np.ndarray, rows: np.ndarray, phrases: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    """Word index and phrase of every occurrence of a phrase in one shard."""
    slot = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    symbols = np.where(phrases.words[slot] == hashes, slot + 1, 0)
    # A break after each document, and one for each run of unknown words.
    ends = np.flatnonzero(np.diff(rows, append=-1))
    symbols = np.insert(symbols, ends + 1, 0)
    words = np.insert(np.arange(len(hashes)), ends + 1, 0)
    kept = np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])
    symbols, words = symbols[kept], words[kept]
    if not symbols.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if symbols[-1]:
        symbols, words = np.append(symbols, 0), np.append(words, 0)
    index = FullTextIndex(symbols, phrases.width)
    low, high = index.search(phrases.table, phrases.lengths)
    counts = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(counts)), counts)
    row = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
    return words[index.locate(row)], which


def _shard(data: np.ndarray, offsets: np.ndarray, blocks: list) -> tuple[np.ndarray, list, list]:
    """Per row of one shard: word count, names of the items found, merged byte spans as ``(start, end, words)``."""
    count = len(offsets) - 1
    starts, ends, rows = word_spans(data, offsets)
    items, spans = [set() for _ in range(count)], [[] for _ in range(count)]
    if len(starts):
        hashes, cover = RangeHashes(lower_ascii(data)).of(starts, ends), np.zeros(len(starts) + 1, np.int64)
        for block in blocks:
            phrases = block.value
            if not len(phrases.items):
                continue
            words, which = _occurrences(hashes, rows, phrases)
            np.add.at(cover, words, 1)
            np.add.at(cover, words + phrases.lengths[which], -1)
            for pair in np.unique(rows[words] * len(phrases.items) + which):
                items[pair // len(phrases.items)].update(phrases.items[pair % len(phrases.items)])
        hit = np.cumsum(cover[:-1]) > 0
        first = hit & np.concatenate([[True], ~hit[:-1] | (rows[1:] != rows[:-1])])
        last = hit & np.concatenate([~hit[1:] | (rows[1:] != rows[:-1]), [True]])
        for a, b in zip(np.flatnonzero(first), np.flatnonzero(last), strict=True):
            base = offsets[rows[a]]
            spans[rows[a]].append((int(starts[a] - base), int(ends[b] - base), int(b - a + 1)))
    return np.bincount(rows, minlength=count), items, spans


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside test passages, the items found and the merged byte spans."""
    blocks = _blocks(benchmark, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column(1))
            for a, b in slices(offsets, SHARD_BYTES):
                words, items, spans = _shard(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], blocks)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a).cast(pa.int64()), pa.array(words, pa.int64()),
                    pa.array([sum(x[2] for x in row) for row in spans], pa.int64()),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array([[{"start": x[0], "end": x[1]} for x in row] for row in spans],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["doc_id", "n_words", "n_hit", "items", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scan, FINDINGS)


def cut_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every passage of a test item cut out of ``text``; all other columns stay.

    Documents without such a passage come back unchanged.
    """
    blocks, place = _blocks(benchmark, window), documents.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column(place))
            for a, b in slices(offsets, SHARD_BYTES):
                _, _, spans = _shard(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], blocks)
                part = batch.slice(a, b - a)
                if any(spans):
                    texts = part.column(place).to_pylist()
                    for row, cuts in enumerate(spans):
                        if cuts:
                            raw, ends = texts[row].encode(), [0, *(x[1] for x in cuts)]
                            texts[row] = b"".join(
                                raw[x:y] for x, y in zip(ends, [*(x[0] for x in cuts), len(raw)], strict=True)).decode()
                    part = part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.types[place]))
                yield part

    return documents.mapInArrow(scan, documents.schema)
