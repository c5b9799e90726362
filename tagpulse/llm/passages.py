"""Passages that documents share with earlier ones, also when words were changed.

Seeds are runs of ``GRAM`` words; of every ``WINDOW`` neighbouring runs the one
with the smallest hash is taken, so texts that share ``GRAM + WINDOW - 1`` words
in a row share a seed.  The places of a seed with up to ``RARE`` are all matched
with each other.  More frequent seeds are joined with the frequent ones after them,
also over changed words, and these longer seeds are matched in the same way.  So
a passage made of common lines leads to all documents that have the same lines
together.  Joined seeds as long as a passage that are still frequent stand for
one passage with many copies: each copy is matched with the first document that
has it and with the one before its own, not with all others, so thousands of
copies give thousands of matches, not millions.

The matches of two documents are chained: a Fenwick tree finds for each match
the best chain that ends before it in both texts, less a cost for the gap.
Chains, also of a single match, are then aligned word by word from their first
match, and from the next one after a long gap, in both directions, over changed,
missing and added words, as far as the texts keep agreeing.  Only the words around the
matches are sent for that, and more where the agreement goes on beyond them.
Aligned passages of ``LEAST_WORDS`` or more with ``LEAST_SHARE`` equal words count.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z
lower-cased.  Null texts have none.  Documents without an id take no part; rows
that repeat an id are one document and are not compared with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.texts import RangeHashes, byte_column, lower_ascii, slices, word_spans
from tagpulse.session import work_path

GRAM = 5
WINDOW = 8
RARE = 16           # places of a seed that are all matched with each other
SEED_BYTES = 1 << 19  # of text at once, so that its arrays stay in the cache
GAP_COST = 0.05     # per word between two matches, in either text
MOST_CHANGED = 8    # words changed, missing or added in a row that an alignment crosses
AGREE = 3           # equal words in a row after which an alignment goes on
LEAST_WORDS = 30
LEAST_SHARE = 0.8
# Seeds in FREQUENT or more of about SAMPLE documents have their occurrences split into BLOCKS ranges of ids.
SAMPLE = 5000
FREQUENT = RARE + 4
BLOCKS = 16
# Words fetched on either side of the matches of two documents, at first.
REACH = 32
# Ids of documents are broadcast up to this number (16 MB).
MOST_BROADCAST = 1 << 20

_SEEDS = "seed long, doc_id long, at int"
_LINKS = "doc_id long, first_id long, at int, first_at int, seed long"
_PLACES = "doc_id long, first_id long, low long, high long, first_low long, first_high long, starts binary"
_PLACE_NAMES = [x.split()[0] for x in _PLACES.split(", ")]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all words."""
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    return RangeHashes(data).of(starts, ends), rows


def _over_windows(values: np.ndarray, window: int, best: np.ufunc) -> np.ndarray:
    """The ``best`` value of every ``window`` neighbours, by windows that double in length."""
    reach = 1
    while 2 * reach <= window:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    left = window - reach
    return best(values[:-left], values[left:]) if left else values


def _runs(hashes: np.ndarray, count: int) -> np.ndarray:
    """Hashes of ``count`` neighbouring values each."""
    size = max(len(hashes) - count + 1, 0)
    runs = np.zeros(size, np.uint64)
    for i in range(count):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[i:i + size]
    runs ^= runs >> np.uint64(31)
    return runs


def _chosen(grams: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs that any ``WINDOW`` neighbouring runs of a document choose: the smallest hash."""
    if len(grams) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = _over_windows(grams, WINDOW, np.minimum)
    # A hash is a seed if any window within one document chose it.
    chosen = np.where(rows[:len(least)] == rows[GRAM + WINDOW - 2:], least, 0)
    edge = np.zeros(WINDOW - 1, np.uint64)
    at = np.flatnonzero(_over_windows(np.concatenate([edge, chosen, edge]), WINDOW, np.maximum) == grams)
    # Where the same few words are said over and over, the first and the last place are enough.
    before, after = np.zeros(len(at), bool), np.zeros(len(at), bool)
    for step in range(1, WINDOW + 1):
        for repeated, other in ((before, np.maximum(at - step, 0)), (after, np.minimum(at + step, len(grams) - 1))):
            repeated |= (grams[other] == grams[at]) & (rows[other] == rows[at]) & (other != at)
    at = at[~(before & after)]
    return grams[at], at


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_column(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in slices(offsets, SEED_BYTES):
            words, rows = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            seeds, at = _chosen(_runs(words, GRAM), rows)
            first = np.searchsorted(rows, rows[at])
            yield pa.RecordBatch.from_arrays([pa.array((seeds | np.uint64(1)).view(np.int64)), pa.array(ids[a:b][rows[at]]), pa.array((at - first).astype(np.int32))],
                                             names=["seed", "doc_id", "at"])


def _link(split: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Matches among the places of each seed, which come sorted by seed, document and place.

    Places of a seed with up to ``RARE`` are all matched with each other.  Those of other seeds are returned, without a match, to be
    joined to longer ones; if the seed is odd, they are also matched with the first document that has it and with the one before their own.
    Seeds that were ``split`` have more places than they show; copied rows, with ~place, are only matched with, and so are those carried on.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, going_on = np.zeros((3, 0), np.int64), False
        for batch in itertools.chain(batches, [None]):
            rows = kept if batch is None else np.concatenate([kept, _numbers(batch)], axis=1)
            if not rows.shape[1]:
                continue
            edges = np.flatnonzero(np.concatenate([[True], np.diff(rows[0]) != 0, [True]]))
            many = (np.diff(edges) > RARE) | split
            many[0] |= going_on
            going_on = bool(many[-1])
            # The last seed may have more places in the next batch.
            end = rows.shape[1] if going_on or batch is None else edges[-2]
            kept, (key, doc, at) = rows[:, end:], rows[:, :end]
            if not end:
                continue
            frequent, first = (np.repeat(x, np.diff(edges))[:end] for x in (many, edges[:-1]))
            copied, at = at < 0, np.where(at < 0, ~at, at)
            places = np.arange(end)
            other_doc = (places == first) | np.concatenate([[True], np.diff(doc) != 0])
            before = np.maximum(np.maximum.accumulate(np.where(other_doc, places, 0)) - 1, first)
            later = np.flatnonzero(frequent & ~copied & (key & 1 == 1) & (doc != doc[first]))
            again = later[doc[before[later]] != doc[first[later]]]
            pairs, own = [(later, first[later]), (again, before[again])], np.flatnonzero(~frequent)
            for back in range(1, RARE):
                own = own[own - back >= first[own]]
                pairs.append((own, own - back))
            own, other = map(np.concatenate, zip(*pairs, strict=True))
            own, other = (x[doc[own] != doc[other]] for x in (own, other))
            yield _links(doc[own], doc[other], at[own], at[other], None)
            if not split:
                yield _links(doc[frequent & ~copied], None, at[frequent & ~copied], None, key[frequent & ~copied])
            if going_on:
                kept = rows[:, np.unique([first[-1], before[-1], places[-1]])]
                kept[2] = np.where(kept[2] < 0, kept[2], ~kept[2])

    return link


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([x.to_numpy(zero_copy_only=False).astype(np.int64) for x in batch.columns])


def _links(*columns: np.ndarray | None) -> pa.RecordBatch:
    size, types = len(columns[0]), [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.nulls(size, kind) if x is None else pa.array(x.astype(kind.to_pandas_dtype())) for x, kind in zip(columns, types, strict=True)],
                                      names=["doc_id", "first_id", "at", "first_at", "seed"])


def _whole_documents(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[np.ndarray]:
    """Rows sorted by document, whose ids stand in ``column``; only the last document is carried on."""
    kept = None
    for batch in batches:
        kept = _numbers(batch) if kept is None else np.concatenate([kept, _numbers(batch)], axis=1)
        done = np.searchsorted(kept[column], kept[column, -1]) if kept.shape[1] else 0
        if done:
            yield kept[:, :done]
            kept = kept[:, done:]
    if kept is not None and kept.shape[1]:
        yield kept


def _longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequent seeds joined with those that follow within a passage: each with all up to another one, and with the other one alone.

    Only the joined seeds that are as long as a passage are odd: documents that have one share that passage with the first of them.
    """
    for rows in _whole_documents(batches, 1):
        seeds, doc, at = rows[0].view(np.uint64), rows[1], rows[2]
        own, runs = np.arange(len(doc)), seeds.copy()
        for step in range(1, LEAST_WORDS + WINDOW):
            own = own[own + step < len(doc)]
            own = own[(doc[own + step] == doc[own]) & (at[own + step] - at[own] <= LEAST_WORDS - GRAM + WINDOW)]
            if not len(own):
                break
            runs[own] = _joined_hash(runs[own], seeds[own + step])
            long = at[own + step] - at[own] >= LEAST_WORDS - GRAM
            found = [runs[own] & ~np.uint64(1) | long.astype(np.uint64)]
            if step > 1:
                found.append(_joined_hash(seeds[own], seeds[own + step]) & ~np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.tile(doc[own], len(found))),
                                              pa.array(np.tile(at[own], len(found)).astype(np.int32))], names=["seed", "doc_id", "at"])
            own = own[~long]


def _joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def chain(at: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """Matches from which to align, each with the last one of its best chain; matches are sorted by ``at``, each different.

    A chain is aligned anew from a match that is far from the one before.
    """
    ranks = np.searchsorted(np.unique(other), other) + 1
    size = int(ranks.max(initial=0)) + 1
    tree, best, root = [(-1e18, -1)] * size, [], []
    for i, (x, y, rank) in enumerate(zip(at.tolist(), other.tolist(), ranks.tolist(), strict=True)):
        before, node = (-1e18, -1), rank - 1
        while node:
            before = max(before, tree[node])
            node &= node - 1
        gain = before[0] - GAP_COST * (x + y)
        best.append(GRAM + max(gain, 0))
        near = gain > 0 and max(x - at[before[1]], y - other[before[1]]) <= 2 * WINDOW
        root.append(root[before[1]] if near else i)
        entry = (best[i] + GAP_COST * (x + y), i)
        while rank < size:
            tree[rank] = max(tree[rank], entry)
            rank += rank & -rank
    last: dict[int, int] = {}
    for i, start in enumerate(root):
        if start not in last or best[i] > best[last[start]]:
            last[start] = i
    return list(last.items())


def _clusters(at: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Numbers for the matches of two documents; matches of different numbers are far apart in one of the texts."""
    def numbered(*keys):
        """Counts up where the first key changes or the second one jumps."""
        order = np.lexsort(keys[::-1])
        jumps = np.concatenate([[0], (np.diff(keys[0][order]) != 0) | (np.diff(keys[1][order]) > 2 * REACH)])
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(jumps)
        return out

    return numbered(numbered(np.zeros(len(at), np.int64), at), other)


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where to align two documents, for matches sorted by document, first document and place."""
    for rows in _whole_documents(batches, 0):
        rows = rows[:, np.concatenate([[True], np.diff(rows).any(axis=0)])]  # several seeds may give the same match
        out, edges = [], np.flatnonzero(np.concatenate([[True], (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0), [True]]))
        single = np.diff(edges) == 1
        docs, firsts, ats, others = rows[:, edges[:-1][single]]
        places = np.stack([ats, others], axis=1).astype(np.int32)
        for a, b in zip(edges[:-1][~single], edges[1:][~single], strict=True):
            at, other = rows[2, a:b], rows[3, a:b]
            starts, clusters = np.array([x for x, _ in chain(at, other)]), _clusters(at, other)
            for cluster in np.unique(clusters[starts]):
                own, x = starts[clusters[starts] == cluster], clusters == cluster
                out.append((rows[0, a], rows[1, a], at[x].min(), at[x].max(), other[x].min(), other[x].max(),
                            np.stack([at[own], other[own]], axis=1).astype(np.int32).tobytes()))
        columns = [[*x, *y] for x, y in zip((docs, firsts, ats, ats, others, others, map(bytes, places)), zip(*out, strict=True) if out else [[]] * 7, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(x, y) for x, y in zip(columns, [pa.int64()] * 6 + [pa.binary()], strict=True)], names=_PLACE_NAMES)


def _extend(a: list[int], b: list[int]) -> tuple[int, int, int]:
    """How far ``a`` and ``b`` agree from their starts, over small changes, and how many words are equal."""
    i = j = equal = 0
    last_a, last_b = len(a) - AGREE, len(b) - AGREE
    while True:
        # Long equal stretches are compared at once.
        while i + REACH <= len(a) and a[i:i + REACH] == b[j:j + REACH]:
            i, j, equal = i + REACH, j + REACH, equal + REACH
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j, equal = i + 1, j + 1, equal + 1
        # The fewest words to skip after which the texts agree again.
        places: dict[int, list[int]] = {}
        for y in range(min(MOST_CHANGED, last_b - j) + 1):
            places.setdefault(b[j + y], []).append(y)
        skips = [(x + y, x, y) for x in range(min(MOST_CHANGED, last_a - i) + 1) for y in places.get(a[i + x], ())
                 if a[i + x:i + x + AGREE] == b[j + y:j + y + AGREE]]
        if not skips:
            return i, j, equal
        _, x, y = min(skips)
        if x == y:  # words changed in place may have equal ones between them
            equal += sum(map(eq, a[i:i + x], b[j:j + y]))
        i, j = i + x, j + y


def _align(reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Passages around the given places; places that need more words than they came with are returned as they are."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, again = [], []
            for *place, a, b in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                doc, first, low, high, first_low, first_high, starts = place
                a, b = (np.frombuffer(x, np.uint32).tolist() for x in (a, b))
                from_a, from_b = max(low - reach, 0), max(first_low - reach, 0)
                # A side that came with fewer words than asked for ends there.
                ends = [len(x) < last + GRAM + reach - start for x, last, start in ((a, high, from_a), (b, first_high, from_b))]
                found, cut = [], False
                for at, first_at in (np.frombuffer(starts, np.int32).reshape(-1, 2) - [from_a, from_b]).tolist():
                    if any(x <= at < y and z <= first_at < w for x, y, z, w in found):
                        continue
                    after, first_after, equal = _extend(a[at:], b[first_at:])
                    before, first_before, more = _extend(a[:at][::-1], b[:first_at][::-1])
                    left = [(len(a) - at - after, ends[0]), (len(b) - first_at - first_after, ends[1]),
                            (at - before, not from_a), (first_at - first_before, not from_b)]
                    if any(x < MOST_CHANGED + AGREE and not end for x, end in left):
                        cut = True
                        break
                    if after + before >= LEAST_WORDS and equal + more >= LEAST_SHARE * (after + before):
                        found.append((at - before, at + after, first_at - first_before, first_at + first_after))
                if cut:
                    again.append((*place, None, None))
                else:
                    passages += [(doc, first, *[None] * 5, x + from_a, y + from_a) for x, y, _, _ in found]
            columns = list(zip(*passages, *again, strict=True)) if passages or again else [[]] * 9
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if i == 6 else pa.int64()) for i, x in enumerate(columns)],
                                             names=[*_PLACE_NAMES, "start", "end"])

    return align


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_column(batch.column(1))
        for a, b in slices(offsets, SEED_BYTES):
            words, rows = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            words, cuts = (words >> np.uint64(32)).astype(np.uint32), np.searchsorted(rows, np.arange(b - a + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(
                [words[x:y].tobytes() for x, y in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], names=["id", "words"])


def _linked(seeds: DataFrame, sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``_link`` returns for all ``seeds``, and the places of those that are split; the ``sample`` only decides which are."""
    spark = seeds.sparkSession
    frequent = (sample.groupBy("seed").agg(F.sort_array(F.collect_set("doc_id")).alias("ids")).where(F.size("ids") >= FREQUENT)
                      .select("seed", F.transform(F.sequence(F.lit(1), F.lit(BLOCKS - 1)), lambda i: F.get(
                          "ids", F.floor(i * F.size("ids") / BLOCKS).cast("int"))).alias("borders")))
    path, schema = work_path(spark, "frequent-seeds"), f"{_SEEDS}, block int"
    block = F.size(F.filter("borders", lambda x: x <= F.col("doc_id")))
    odd = F.col("seed").bitwiseAND(F.lit(1)) == 1  # others are not matched when frequent
    seeds.where(odd).join(F.broadcast(frequent), "seed").select("seed", "doc_id", "at", block.alias("block")).write.parquet(path)
    split = spark.read.schema(schema).parquet(path)
    # Each block also gets the seed's first occurrence and the last one before the block.
    key, place = F.xxhash64("seed", "block").bitwiseOR(F.lit(1)).alias("seed"), F.struct("doc_id", "at")
    ends = split.groupBy("seed", "block").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earlier = Window.partitionBy("seed").orderBy("block")
    copies = (ends.select("seed", "block", F.array(F.first("first").over(earlier), F.lag("last").over(earlier)).alias("ends"))
                  .where("ends[1] is not null").select(key, F.explode("ends").alias("end")).select("seed", "end.doc_id", F.bitwise_not("end.at")))

    def link(rows, split):
        return rows.repartition("seed").sortWithinPartitions("seed", "doc_id", "at").mapInArrow(_link(split), _LINKS)

    others = seeds.join(F.broadcast(frequent.select("seed")), "seed", "left_anti")
    return link(others, False).union(link(split.select(key, "doc_id", "at").union(copies), True)), split.select("seed", "doc_id", "at")


def _matches(texts: DataFrame) -> DataFrame:
    """``doc_id, first_id, at, first_at``: places of equal seeds in a document and an earlier one."""
    spark, path, share = texts.sparkSession, work_path(texts.sparkSession, "seed-links"), texts.count() // SAMPLE + 1

    def sampled(rows):
        return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)

    def longer(rows):
        return rows.repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(_longer, _SEEDS)

    links, split = _linked(texts.mapInArrow(_seeds, _SEEDS), sampled(texts).mapInArrow(_seeds, _SEEDS))
    links.write.parquet(path)
    links = spark.read.schema(_LINKS).parquet(path)
    frequent = links.where("first_id is null").select("seed", "doc_id", "at").union(split)
    more, _ = _linked(longer(frequent), longer(sampled(frequent)))
    return links.union(more).where("first_id is not null").drop("seed")


def _aligned(places: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id, first_id, start, end`` from ``places``, fetching only the words around them.

    Places whose texts agree up to the end of these words are aligned again with more words, until none is left.
    """
    spark, reach, found = places.sparkSession, REACH, None

    def near(low: str, high: str) -> Column:
        start = F.greatest(F.col(low) - reach, F.lit(0))
        return F.substring("words", (4 * start + 1).cast("int"), (4 * (F.col(high) + GRAM + reach - start)).cast("int"))

    while True:
        words = texts.mapInArrow(_word_hashes, "id long, words binary")
        own = places.join(words, F.col("doc_id") == F.col("id")).select(*_PLACE_NAMES, near("low", "high").alias("own"))
        both = own.join(words, F.col("first_id") == F.col("id")).select(*_PLACE_NAMES, "own", near("first_low", "first_high").alias("other"))
        path, schema = work_path(spark, "passages"), f"{_PLACES}, start long, end long"
        both.mapInArrow(_align(reach), schema).write.parquet(path)
        aligned = spark.read.schema(schema).parquet(path)
        passages = aligned.where("start is not null").select("doc_id", "first_id", "start", "end")
        found = passages if found is None else found.union(passages)
        places = aligned.where("start is null").select(*_PLACE_NAMES)
        ids = places.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct()
        left = ids.count()
        if not left:
            return found
        # Only the documents left are read for words again.
        texts = texts.join(F.broadcast(ids) if left <= MOST_BROADCAST else ids, "doc_id", "left_semi")
        reach *= 16


def _joined(passages: DataFrame) -> DataFrame:
    """Overlapping passages that two documents share, as one."""
    in_order = Window.partitionBy("doc_id", "first_id").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = passages.withColumn("apart", (F.coalesce(before, F.lit(0)) <= F.col("start")).cast("int"))
    return (apart.withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("doc_id", "first_id", "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number"))


def shared_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, first_id, start, end``: passages in words of ``doc_id`` that the earlier ``first_id`` has too.

    Of documents with the same words, only the first is compared with others; the rest share their whole text with it.
    """
    spark, path, schema = documents.sparkSession, work_path(documents.sparkSession, "equal-texts"), "doc_id long, first_id long, end long, whole boolean"
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    words = texts.mapInArrow(_word_hashes, "doc_id long, words binary").select(
        "doc_id", F.md5("words").alias("same"), F.floor(F.length("words") / 4).alias("end"))
    first = words.where(F.col("end") >= LEAST_WORDS).groupBy("same", "end").agg(F.min("doc_id").alias("first_id"))
    # A repeated id may have other texts beside the copy.
    whole = F.every(F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))).over(Window.partitionBy("doc_id"))
    (words.join(first, ["same", "end"], "left").withColumn("whole", whole).where("doc_id > first_id")
          .select("doc_id", "first_id", "end", "whole").distinct().write.parquet(path))
    copies = spark.read.schema(schema).parquet(path)
    texts = texts.join(copies.where("whole"), "doc_id", "left_anti")
    matches = _matches(texts).repartition("doc_id").sortWithinPartitions("doc_id", "first_id", "at", "first_at")
    passages = _aligned(matches.mapInArrow(_chains, _PLACES), texts)
    return _joined(passages).union(copies.select("doc_id", "first_id", F.lit(0).cast("long").alias("start"), "end"))
