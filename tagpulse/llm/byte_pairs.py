"""Byte-level BPE token ids of texts, and texts from token ids, by the tiktoken library.

The vocabulary is a local file of ranks: one line per token, its bytes in base 64
and its id.  A text is first split by ``PATTERN``; each piece is encoded alone.
So a long text can be cut wherever two pieces always part, and its parts encoded
one after the other with the same result: ``safe_parts`` cuts between a letter
or digit and a space or punctuation mark, and around long runs of white space,
on which the pattern would run out of stack.  No special token is ever produced.

Null and empty texts have no tokens.  Bytes that are not UTF-8 are read as U+FFFD.
Every process that runs a task must be able to open the rank file.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded in one call; longer texts are cut at the next safe place.
PART_CHARS = 1 << 16
# Runs of white space from this length on are encoded apart from their surroundings.
LONG_SPACE = 1 << 10

_PARTING = regex.compile(r"[\p{L}\p{N}](?=[\s\p{P}])")
_SPACES = regex.compile(rf"[ \t\r\n\f\v\x85\p{{Z}}]{{{LONG_SPACE},}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Consecutive parts of ``text`` to encode alone, and whether a part is one single piece of the pattern.

    A part is about ``size`` characters long, more where no safe place follows.
    """
    done = 0
    for run in [*_SPACES.finditer(text), None]:
        end = run.start() if run else len(text)
        while done < end:
            place = _PARTING.search(text, done + size, end) if end - done > size else None
            cut = place.end() if place else end
            yield text[done:cut], False
            done = cut
        if run:
            # The last white space before a word belongs to the next piece, or is one of its own.
            done = run.end() if run.end() == len(text) else run.end() - 1
            yield text[run.start():done], True


class Encoder:
    """Encodes and decodes by one vocabulary, given as token bytes and ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Takes a text as one piece, however long it is.
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_SPACE:
            return self.pieces.encode_ordinary(text)
        return [i for part, single in safe_parts(text) for i in (self.whole if single else self.pieces).encode_ordinary(part)]

    def decode(self, ids: list[int]) -> bytes:
        return self.pieces.decode_bytes(ids)


def text_values(column: pa.Array) -> Iterator[str]:
    """The texts of a string column one by one; nulls are empty."""
    for value in column.cast(pa.large_binary()):
        yield (value.as_py() or b"").decode("utf-8", "replace")


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, tokens`` for every row of ``documents``; other columns are not carried on."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(rank_file))
        for batch in batches:
            ids = [np.array(encoder.encode(text), np.int32) for text in text_values(batch.column(1))]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], names=["doc_id", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, tokens array<int>")


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, tokens, text_bytes`` from ``doc_id, tokens``: the bytes that the tokens stand for; null tokens have none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(rank_file))
        for batch in batches:
            texts = [encoder.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "tokens", "text_bytes"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens array<int>, text_bytes binary")
