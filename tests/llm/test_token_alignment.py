import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tagpulse.llm import token_alignment
from tagpulse.llm.token_alignment import aligned_tokens, byte_level_ranks, piece_bytes
from tests.llm.samples import documents, words


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, a_file, b_file):
    """The same numbers from the tokenizers' own libraries, document by document."""
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    tables = {i: x for x, i in byte_level_ranks(a_file).items()}, piece_bytes(b)
    all_links, groups_of, holding = [], [], Counter()
    for text in texts:
        sides = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        if any(b"".join(table[i] for i in side) != b" " + (text or "").encode() for table, side in zip(tables, sides, strict=True)):
            sides = [[], []]
        ends = []
        for table, side in zip(tables, sides, strict=True):
            at = 0
            ends.append([at := at + len(table[i]) for i in side])
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, x in zip(side, own, strict=True) if last < x <= end] for side, own in zip(sides, ends, strict=True)])
            last = end
        links = [(x, y) for left, right in groups for x in left for y in right]
        holding.update(set(links))
        all_links.append(links)
        groups_of.append((*map(len, sides), groups))
    highest = {}
    for (x, _), n in holding.items():
        highest[x] = max(highest.get(x, 0), n)
    for links, (n_a, n_b, groups) in zip(all_links, groups_of, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (n_a, n_b, len(groups), len(links), sum(holding[x] == highest[x[0]] for x in links), sum(holding[x] for x in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def texts():
    rng = random.Random(4)
    signs = ["don't", " ", "  ", "\n", "\t", "　", "12", "é", "é", "漢字", "。", "!?", "😀", "#a", "the", " the", "ing", "<|endoftext|>", "</s>", "<0x41>"]
    mixed = ["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(40)]
    return [None, "", " ", "a▁b", "\x00", *mixed, *["the same text again"] * 30, *(" ".join(words(rng, 50)) for _ in range(20)), " ".join(words(rng, 5000))]


@pytest.mark.parametrize("slice_bytes, fan_in, per_task", [(1 << 20, 256, 512), (200, 4, 3)])
def test_equal_to_the_tokenizers_own_libraries(spark, files, monkeypatch, slice_bytes, fan_in, per_task):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
    monkeypatch.setattr(token_alignment, "SLICES_PER_TASK", per_task)
    own = texts()
    found = {row.doc_id: tuple(row)[1:] for row in aligned_tokens(documents(spark, own), *files).collect()}
    assert found == dict(enumerate(plain_alignment(own, *files)))


def test_groups_of_many_links(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 2)
    own = texts()[5:40]
    found = {row.doc_id: tuple(row)[1:] for row in aligned_tokens(documents(spark, own), *files).collect()}
    assert found == dict(enumerate(plain_alignment(own, *files)))


def test_tables_without_texts(spark, files):
    assert aligned_tokens(documents(spark, ["a"]).limit(0), *files).count() == 0
    assert [tuple(x) for x in aligned_tokens(documents(spark, [None]), *files).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]
