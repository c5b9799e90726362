"""Language of web pages by Bayesian fusion of several kinds of evidence.

The text gives a likelihood per language from three-byte sequences; the page's
declared language and the suffix of its address give two more; its host gives
the prior.  What a declaration, a suffix or a host says is learned from the
pages themselves: grouped sums of the text's verdicts, with host counts
smoothed towards their parent domain, its towards its suffix, and that towards
all pages.  Wrong declarations so lose their weight.

Three-byte frequencies come from labelled documents, at most ``MAX_LABELLED``
of them.  Text evidence is damped, as neighbouring sequences are not independent.

Null and empty pages are judged by what else is known; with no evidence at all
the prior decides.  Repeated pages are each judged.  Without labelled documents
the language is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import byte_column, lower_ascii, slices

MAX_LABELLED = 8_000
BUCKETS = 1 << 15
DAMPING = 0.05
MOST_TEXT = 60.0  # the largest log-likelihood ratio that text may add
SMOOTHING = 5.0   # pages that a parent's shares count for
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
_MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&[a-z]+;"


def _sequences(data: np.ndarray) -> np.ndarray:
    """The bucket of each three-byte sequence."""
    wide = lower_ascii(data).astype(np.uint32)
    return ((wide[:-2] * 65536 + wide[1:-1] * 256 + wide[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def _frequencies(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, per language, the logarithm of each bucket's share."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) > 2:
                    bucket, n = np.unique(_sequences(data), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(bucket.astype(np.int64)), pa.array(n)],
                                                     names=["lang", "bucket", "n"])

    rows = labelled.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in rows})
    table = np.full((len(languages), BUCKETS), 0.5)
    for lang, bucket, n in rows:
        table[languages.index(lang), bucket] += n
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, table: np.ndarray) -> DataFrame:
    """The pages with ``text``, log-likelihoods per language relative to the best one."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column(0))
            for a, b in slices(offsets):
                part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                found = np.zeros((b - a, len(table)))
                if len(part) > 2:
                    buckets = _sequences(part)
                    for lang, row in enumerate(table):
                        sums = np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])
                        found[:, lang] = sums[np.maximum(np.minimum(ends[1:] - 2, len(buckets)), ends[:-1].clip(max=len(buckets)))] - sums[ends[:-1].clip(max=len(buckets))]
                found = np.maximum((found - found.max(axis=1, keepdims=True)) * DAMPING, -MOST_TEXT)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), *(x.slice(a, b - a) for x in batch.columns[1:])],
                                                 names=["text", "page_id", "host", "declared"])

    return pages.mapInArrow(scan, "text array<double>, page_id long, host string, declared string")


def _normal(logs: Column) -> Column:
    """Shares that add up to 1 from logarithms."""
    top = F.transform(F.array(logs), lambda x: F.transform(x, lambda y: F.exp(y - F.array_max(x))))[0]
    return F.transform(F.array(top), lambda x: F.transform(x, lambda y: y / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))[0]


def _totals(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Per key, the sum of each language's shares in ``verdict``."""
    sums = rows.groupBy(key).agg(*(F.sum(F.col("verdict")[i]).alias(f"s{i}") for i in range(count)))
    return sums.select(key, F.array(*(F.col(f"s{i}") for i in range(count))).alias(f"{key}_sums"))


def _smoothed(sums: Column, parent: Column) -> Column:
    """Shares of ``sums`` after adding the parent's shares as ``SMOOTHING`` pages."""
    return F.when(sums.isNull(), parent).otherwise(F.transform(F.array(F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)), lambda n: F.zip_with(
        sums, parent, lambda a, b: (a + SMOOTHING * b) / (n + SMOOTHING)))[0])


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id, lang, confidence, text_lang, declared``: one row per page.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    chosen = known.select("doc_id").dropDuplicates().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    languages, table = _frequencies(known.join(F.broadcast(chosen), "doc_id"))
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select(F.col("page_id").cast("long"), none.alias("lang"), F.lit(0.0).alias("confidence"), none.alias("text_lang"), none.alias("declared"))
    count, html = len(languages), F.coalesce("html", F.lit(""))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    rows = _text_evidence(pages.select(F.regexp_replace(html, _MARKUP, " ").alias("text"), F.col("page_id").cast("long"),
                                       F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)).alias("host"), declared.alias("declared")), table)
    rows = rows.withColumns({"verdict": _normal(F.col("text")), "domain": F.substring_index("host", ".", -2),
                             "suffix": F.substring_index("host", ".", -1)}).checkpoint()
    total = _totals(rows.withColumn("all", F.lit(1)), "all", count).first()
    overall = np.array(total["all_sums"]) + 1.0 if total else np.ones(count)
    everywhere = F.array(*map(F.lit, (overall / overall.sum()).tolist()))
    # Shares are small tables of their own; a host with many pages counts once in them.
    hosts = (rows.select("host", "domain", "suffix").distinct().join(_totals(rows, "host", count), "host")
                 .join(_totals(rows, "domain", count), "domain").join(_totals(rows, "suffix", count), "suffix"))
    prior = _smoothed(F.col("host_sums"), _smoothed(F.col("domain_sums"), _smoothed(F.col("suffix_sums"), everywhere)))
    hosts = hosts.select("host", prior.alias("prior"))
    # A declaration's likelihood per language is its share over the language's overall share, up to a constant.
    said = _totals(rows, "declared", count).select("declared", F.zip_with(
        _smoothed(F.col("declared_sums"), everywhere), everywhere, lambda a, b: F.log(a / b)).alias("markup"))
    joined = rows.join(hosts, "host", "left").join(said, "declared", "left")
    logs = F.zip_with(F.zip_with("text", "prior", lambda a, b: a + F.log(b)), F.when(F.col("declared") != "", F.col("markup")).otherwise(
        F.array_repeat(F.lit(0.0), count)), lambda a, b: a + b)
    names = F.array(*map(F.lit, languages))

    def best(shares):
        return F.element_at(names, F.array_position(shares, F.array_max(shares)).cast("int"))

    judged = joined.select("page_id", _normal(logs).alias("shares"), "verdict", "declared")
    return judged.select("page_id", best(F.col("shares")).alias("lang"), F.array_max("shares").alias("confidence"),
                         best(F.col("verdict")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))
