"""How the tokens of two vocabularies correspond, counted over a whole corpus.

Every text is encoded twice, with a space in front: by a byte-level BPE vocabulary (side A, a
``tokenizers`` JSON file) and by a SentencePiece model (side B).  Where tokens of both
sides end at the same byte, the text is cut into groups; all tokens of A in a group are linked
with all of B in it.  A pair's count is the number of documents that hold it linked.

1. Tasks take the texts in slices.  A slice's pair-and-document records are sorted by pair and
   dealt over ``RADIXES`` compressed runs by the pair's A token.
2. Runs of one radix are merged through a heap, up to ``FAN_IN`` at a time, into counts of
   documents per pair.  They stay sorted by A token, so its highest count is known at once.
3. The slices' runs are streamed past the merged counts of their radix, and each gives what
   it adds to its documents; a slice's documents add up ``RADIXES`` such contributions.

Only counts of pairs are ever held whole, one radix at a time; they are bounded by the vocabularies.
A frequent token sends each slice's documents on their own, and slices are spread over tasks.

Texts that are null or empty, or that either side does not give back byte for byte (side B may rewrite
a text), have no tokens.  Rows that repeat an id are documents of their own.
Every process that runs a task must be able to open both vocabulary files.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.byte_pairs import Encoder
from tagpulse.llm.texts import byte_column, slices
from tagpulse.session import work_path

SLICE_BYTES = 2 << 20
RADIXES = 64
FAN_IN = 256
# Slices whose runs of one radix are read by the same task.
SLICES_PER_TASK = 512
# Groups with more links than this are reduced to their different tokens first.
LARGE_GROUP = 1 << 12

_ALIGNED = ("slice long, radix int, at int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
            "groups_sha256 string, pairs binary, docs binary")
_NAMES = [x.split()[0] for x in _ALIGNED.split(", ")]


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    The ids must follow the order of the merges, so that they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
    merged = [vocabulary["".join(x.split(" ") if isinstance(x, str) else x)] for x in merges]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids do not follow the order of merges")
    # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in turn.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in own} | {chr(0x100 + i): x for i, x in enumerate(sorted(set(range(256)) - set(own)))}
    special = {x["content"] for x in stored["added_tokens"]}
    return {bytes(byte_of[x] for x in token): i for token, i in vocabulary.items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece: byte pieces as that byte, others in UTF-8 with U+2581 as a space."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length, one after the other, compressed."""
    return zstandard.compress(b"".join(x.tobytes() for x in arrays), 1)


def _unpack(data: bytes, *types: type) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(data), 0, []
    length = len(data) // sum(np.dtype(x).itemsize for x in types)
    for x in types:
        out.append(np.frombuffer(data, x, length, at))
        at += out[-1].nbytes
    return out


class Aligner:
    """Encodes texts by both vocabularies and links their tokens."""

    def __init__(self, a_file: str, b_file: str):
        ranks = byte_level_ranks(a_file)
        self.a, self.b = Encoder(ranks), sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = piece_bytes(self.b)
        self.lengths = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        # Token ids as text with the sign that follows them; see groups_text().
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(self.bytes_a), len(self.bytes_b)))]

    def encode(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' tokens of each text; none where a side does not give the text back."""
        decoded = [text.decode("utf-8", "replace") for text in texts]
        sides = [self.a.encode(" " + text) if text else [] for text in decoded], self.b.encode(decoded, num_threads=1)
        for i, text in enumerate(texts):
            if not text or any(b"".join(map(table.__getitem__, side[i])) != b" " + text
                               for table, side in zip((self.bytes_a, self.bytes_b), sides, strict=True)):
                sides[0][i] = sides[1][i] = []
        return sides

    def groups_text(self, ids: list[np.ndarray], groups: list[np.ndarray], rows: np.ndarray) -> Iterator[str]:
        """Each text's groups, such as ``a1,a2|b1;a3|b2,b3``; ``rows`` has each group's text and ends with their number."""
        size, n_groups = len(self.written) // 3, len(rows) - 1
        # After a token comes ',' within its side of the group, else '|' (side A) or ';' (side B).
        codes = [i + size * np.where(np.append(group[1:] != group[:-1], True), side + 1, 0) if len(i) else i
                 for side, (i, group) in enumerate(zip(ids, groups, strict=True))]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        parts = list(map(self.written.__getitem__, np.concatenate(codes)[order].tolist()))
        ends = np.cumsum(np.bincount(np.concatenate(groups), minlength=n_groups))
        last = np.searchsorted(rows[:-1], np.arange(rows[-1]), "right")
        ends, at = np.append(0, ends)[last].tolist(), 0
        for end in ends:
            yield "".join(parts[at:end])[:-1]
            at = end

    def align(self, texts: list[bytes]) -> tuple[list, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Counts per text, the groups as text, and the links: A token, B token, text and number of occurrences."""
        sides, n = self.encode(texts), len(texts)
        ids = [np.fromiter((i for x in side for i in x), np.int64) for side in sides]
        counts = [np.array([len(x) for x in side]) for side in sides]
        # A text's tokens have equally many bytes on both sides, so ends can be compared over all texts at once.
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids, strict=True)]
        total = int(ends[0][-1]) if len(ends[0]) else 0
        common = np.ones(total + 1, bool)
        for x in ends:
            here = np.zeros(total + 1, bool)
            here[x] = True
            common &= here
        before = np.cumsum(common)
        groups = [before[x - 1] for x in ends]
        n_groups = int(before[-1])
        sizes = [np.bincount(x, minlength=n_groups) for x in groups]
        firsts = [np.cumsum(x) - x for x in sizes]
        rows = np.repeat(np.arange(n), counts[0])[firsts[0]] if n_groups else np.zeros(0, np.int64)
        links = sizes[0] * sizes[1]
        small = links <= LARGE_GROUP
        # Every A token of a group with each of its B tokens.
        partners = np.where(small, sizes[1], 0)[groups[0]]
        own = np.repeat(np.arange(len(ids[0])), partners)
        other = np.arange(len(own)) - np.repeat(np.cumsum(partners) - partners, partners) + firsts[1][groups[0][own]]
        found = [(ids[0][own], ids[1][other], rows[groups[0][own]], np.ones(len(own), np.int64))]
        for g in np.flatnonzero(~small):
            (x, n_x), (y, n_y) = (np.unique(i[first[g]:first[g] + size[g]], return_counts=True)
                                  for i, first, size in zip(ids, firsts, sizes, strict=True))
            found.append((np.repeat(x, len(y)), np.tile(y, len(x)), np.full(len(x) * len(y), rows[g]), np.outer(n_x, n_y).ravel()))
        numbers = [*counts, np.bincount(rows, minlength=n), np.bincount(rows, links, n).astype(np.int64)]
        return numbers, list(self.groups_text(ids, groups, np.append(rows, n))), *(np.concatenate(x) for x in zip(*found, strict=True))


def _runs(a: np.ndarray, b: np.ndarray, rows: np.ndarray, links: np.ndarray, n_rows: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The links of a slice as runs: radix; pairs with their number of documents; documents with their number of links."""
    pairs = (a << 32) | b
    # By radix, A token, B token and row, as one number: A has fewer than 2^18 tokens, B fewer than 2^20, a slice fewer than 2^24 rows.
    order = np.argsort((((a % RADIXES) << 12 | a // RADIXES) << 20 | b) * n_rows + rows)
    pairs, rows, links = pairs[order], rows[order], links[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(pairs) != 0) | (np.diff(rows) != 0)])[:len(pairs)])
    links = np.add.reduceat(links, new) if len(new) else links
    pairs, rows = pairs[new], rows[new]
    cuts = np.searchsorted((pairs >> 32) % RADIXES, np.arange(RADIXES + 1))
    for radix in range(RADIXES):
        x, y = cuts[radix], cuts[radix + 1]
        if x < y:
            found, n_docs = np.unique(pairs[x:y], return_counts=True)
            yield radix, _pack(found, n_docs), _pack(rows[x:y].astype(np.int32), links[x:y].astype(np.int32))


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of pairs and counts, sorted by radix and group, as one run for each group."""
    def rows():
        for batch in batches:
            yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)

    for (radix, group), runs in groupby(rows(), itemgetter(0, 1)):
        opened = (zip(*(x.tolist() for x in _unpack(run, np.int64, np.int64)), strict=True) for *_, run in runs)
        merged = [(pair, sum(n for _, n in same)) for pair, same in groupby(merge(*opened), itemgetter(0))]
        pairs, counts = np.array(merged, np.int64).T
        yield pa.RecordBatch.from_pydict({"radix": pa.array([radix], pa.int32()), "of": [group], "pairs": pa.array([_pack(pairs, counts)], pa.binary())})


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run adds to its slice's documents; the merged counts of a radix come before its runs."""
    for batch in batches:
        for number, run, docs in zip(*(batch.column(i).to_pylist() for i in (3, 4, 5)), strict=True):
            if docs is None:
                pairs, counts = _unpack(run, np.int64, np.int64)
                tokens = np.flatnonzero(np.concatenate([[True], np.diff(pairs >> 32) != 0]))
                best = counts == np.repeat(np.maximum.reduceat(counts, tokens), np.diff(np.append(tokens, len(pairs))))
                continue
            own, n_docs = _unpack(run, np.int64, np.int64)
            rows, links = _unpack(docs, np.int32, np.int32)
            at = np.repeat(np.searchsorted(pairs, own), n_docs)
            order = np.argsort(rows, kind="stable")
            found = np.flatnonzero(np.concatenate([[True], np.diff(rows[order]) != 0]))
            added = [np.add.reduceat(x[order], found) for x in (links * counts[at], links * best[at])]
            yield pa.RecordBatch.from_pydict({"slice": [number], "docs": pa.array([_pack(rows[order][found], *added)], pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contributions sorted by slice as totals per document."""
    def rows():
        for batch in batches:
            yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)

    for number, parts in groupby(rows(), itemgetter(0)):
        totals = np.zeros((2, 0), np.int64)
        for _, part in parts:
            docs, *added = _unpack(part, np.int32, np.int64, np.int64)
            if docs[-1] >= totals.shape[1]:
                totals = np.pad(totals, ((0, 0), (0, int(docs[-1]) + 1 - totals.shape[1])))
            totals[:, docs] += added
        size = totals.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(size, number)), pa.array(np.arange(size, dtype=np.int32)), *map(pa.array, totals)],
                                         names=["slice", "at", "count_sum", "n_best"])


def _counts(runs: DataFrame, n_slices: int) -> DataFrame:
    """``radix, pairs``: in how many documents each pair is linked, in one run per radix."""
    groups, counts = n_slices, runs.select("radix", F.col("slice").alias("of"), "pairs")
    while groups > 1:
        groups = -(-groups // FAN_IN)
        counts = (counts.withColumn("of", F.pmod(F.xxhash64("of"), F.lit(groups))).repartition("radix", "of")
                        .sortWithinPartitions("radix", "of").mapInArrow(_merge_runs, "radix int, of long, pairs binary"))
    return counts.select("radix", "pairs")


def aligned_tokens(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per document, its tokens, groups and links, and how common the links are in all documents.

    Columns: ``doc_id``; ``n_a, n_b, n_groups, n_links``; ``n_best``, the links whose pair has its A token's
    highest count; ``count_sum``, the counts of all links added up; ``groups_sha256``, a digest of the groups
    as ``Aligner.groups_text`` writes them, or '' without tokens.
    """
    spark = documents.sparkSession

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(a_file, b_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = byte_column(batch.column(1))
            for first, last in slices(offsets, SLICE_BYTES):
                texts = [data[x:y].tobytes() for x, y in zip(offsets[first:last], offsets[first + 1:last + 1], strict=True)]
                numbers, groups, *links = aligner.align(texts)
                size, digests = len(texts), [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]
                nothing = [pa.nulls(size, pa.binary())] * 2
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(size, number)), pa.array(np.full(size, -1, np.int32)), pa.array(np.arange(size, dtype=np.int32)),
                    batch.column(0).slice(first, size), *map(pa.array, numbers), pa.array(digests), *nothing], names=_NAMES)
                runs = list(_runs(*links, size))
                if runs:
                    radixes, pairs, docs = zip(*runs, strict=True)
                    size = len(runs)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(size, number)), pa.array(radixes, pa.int32()), pa.nulls(size, pa.int32()), *[pa.nulls(size, pa.int64())] * 5,
                        pa.nulls(size, pa.string()), pa.array(pairs, pa.binary()), pa.array(docs, pa.binary())], names=_NAMES)
                number += 1

    path = work_path(spark, "aligned-tokens")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED).write.parquet(path)
    stored = spark.read.schema(_ALIGNED).parquet(path)
    runs = stored.where("radix >= 0").select("radix", "slice", "pairs", "docs")
    n_slices = runs.select("slice").distinct().count()
    shares = -(-n_slices // SLICES_PER_TASK) or 1
    counts = _counts(runs, n_slices).select("radix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"), F.lit(0).alias("part"),
                                            F.lit(None).cast("long").alias("slice"), "pairs", F.lit(None).cast("binary").alias("docs"))
    shared = runs.select("radix", F.pmod(F.xxhash64("slice"), F.lit(shares)).alias("share"), F.lit(1).alias("part"), "slice", "pairs", "docs")
    added = (counts.union(shared).repartition("radix", "share").sortWithinPartitions("radix", "share", "part")
                   .mapInArrow(_contributions, "slice long, docs binary"))
    totals = (added.repartition("slice").sortWithinPartitions("slice")
                   .mapInArrow(_add_up, "slice long, at int, count_sum long, n_best long"))
    return stored.where("radix < 0").join(totals, ["slice", "at"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
