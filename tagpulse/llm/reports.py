"""The corpus operators applied to stored tables: one function of ``(spark, folder)`` each.

Every function reads whole tables and returns a digest of its operator's
result with one row per document (or page), unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (byte_pairs, decontamination, language, mixing, passages, pseudonyms, repeated_bytes, secret_scan, simhash,
                          token_alignment, toxicity, vector_codes, winnowing)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated at random so that small sources weigh more; one row per copy."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words stand in passages of benchmark items, and which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint, that of a half-replaced text, and how alike they are."""
    return winnowing.compare_with_edited(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets found in its text, as ``kind:start:end``."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("secret_spans").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic; a quarter of the documents never lends its labels to training."""
    held = toxicity.held_out(F.col("doc_id"))
    scored = toxicity.score(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced; the key is an example, real runs bring their own."""
    return pseudonyms.replace_personal_data(_table(spark, folder, "documents"), key="example key")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, its language from text, markup, address and host."""
    return language.page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what remains after removing strings of 50 bytes that earlier documents have."""
    found = repeated_bytes.remove_repeated(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its passages that earlier documents have too, and those documents."""
    docs = _table(spark, folder, "documents").select("doc_id")
    found = passages.shared_passages(_table(spark, folder, "documents")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("first_id")).alias("first_ids"),
        F.array_sort(F.collect_list(F.struct("start", "end", "first_id"))).alias("passages"))
    return docs.join(found, "doc_id", "left").select("doc_id", F.coalesce(F.size("passages"), F.lit(0)).alias("n_passages"), "first_ids", "passages")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its code, how far the code is off, and the same added up over its label."""
    encoded, books = vector_codes.compress(_table(spark, folder, "embeddings"))
    components = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    by_label = encoded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def encoded_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, digests of its token ids and of the text that they give back.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
                          F.sha2("text_bytes", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how its tokens in two vocabularies correspond, and how common these links are; ``tokenizers`` as above."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.aligned_tokens(_table(spark, folder, "documents"), *files)
