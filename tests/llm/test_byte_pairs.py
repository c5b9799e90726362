import base64
import os
import random

import pytest
import regex
import tiktoken

from tagpulse.llm.byte_pairs import PATTERN, Encoder, decode_tokens, encode_texts, read_ranks, safe_parts
from tests.llm.samples import documents, words


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    signs = ["a", "don't", "'ll", "'", "’s", " ", "  ", "\n", "\t", "　", " ", "\x1c", "\x85", "12", "³", "é", "é", "漢字", "。", "!?", "😀", "#a", "<|endoftext|>"]
    mixed = ["".join(rng.choices(signs, k=rng.randrange(1, 4000))) for _ in range(60)]
    return [None, "", " ", "\n\n", *mixed, " ".join(words(rng, 40_000)), "x" * 50_000, "a b" + " " * 3000, "a" + "\n " * 3000 + "b", "a" + "\t" * 3000 + "b"]


def test_tokens_and_bytes_equal_those_of_whole_texts(spark, rank_file, plain):
    texts = odd_texts()
    rows = decode_tokens(encode_texts(documents(spark, texts), rank_file), rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == plain.encode_ordinary(text)
        assert bytes(row.text_bytes) == text.encode()


@pytest.mark.parametrize("size", [1, 7, 100])
def test_parts_end_where_pieces_end(size):
    for text in odd_texts()[4:40]:
        parts = list(safe_parts(text, size))
        assert "".join(part for part, _ in parts) == text
        assert [x for part, _ in parts for x in regex.findall(PATTERN, part)] == regex.findall(PATTERN, text)


def test_white_space_of_any_length(rank_file):
    encoder = Encoder(read_ranks(rank_file))
    text = "a" + "\n " * 1_000_000 + "b" + " " * 1_000_000
    assert encoder.decode(encoder.encode(text)) == text.encode()
