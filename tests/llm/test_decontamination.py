import hashlib
import random
import re

import pytest

from tagpulse.llm import decontamination
from tagpulse.llm.decontamination import cut_passages, find_passages
from tests.llm.samples import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(text, items):
    """Words, hit words and found items of one text, by comparing every window with every position."""
    own, hit, found = WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        theirs = WORD.findall(lower(passage))
        size = min(10, len(theirs))
        for at in range(len(theirs) - size + 1 if size else 0):
            for start in range(len(own) - size + 1):
                if own[start:start + size] == theirs[at:at + size]:
                    hit |= set(range(start, start + size))
                    found.add("null" if item is None else str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([40, 25, 10, 12, 3, 1, 0, 60])]
    items += [(None, " ".join(words(rng, 20))), (3, " ".join(words(rng, 15))), (9, None), (10, items[0][1])]
    texts = [None, "", " .,- ", "short", items[4][1], (items[5][1] + " ") * 3]
    for n in (5, 30, 200, 3000):
        own = words(rng, n)
        for _, passage in rng.sample(items[:9], 4):
            cut = (passage or "").upper().split()[rng.randrange(4):]
            at = rng.randrange(len(own))
            own[at:at] = cut
        texts.append("\n".join(own))
    texts += [texts[-1], items[0][1] + " " + items[0][1], " ".join(items[7][1].split()[:9]), items[7][1] + "x"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return texts, items, documents(spark, texts), benchmark


def test_passages_equal_a_search_of_every_position(corpus, monkeypatch):
    texts, items, docs, benchmark = corpus
    expected = {i: by_hand(x, items) for i, x in enumerate(texts)}
    assert any(x[1] for x in expected.values())
    for block in (decontamination.BLOCK_WORDS, 60):  # one block of items, then several
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_passages(docs, benchmark).collect()}
        assert found == expected


def test_cut_removes_passages_and_leaves_clean_texts(corpus):
    texts, items, docs, benchmark = corpus
    kept = {r.doc_id: r for r in cut_passages(docs, benchmark).collect()}
    assert len(kept) == len(texts) and cut_passages(docs, benchmark).columns == docs.columns
    for i, text in enumerate(texts):
        total, hit, _ = by_hand(text, items)
        if hit:
            assert len(WORD.findall(kept[i].text)) == total - hit
        else:
            assert kept[i].text == text


def test_empty_tables(spark, corpus):
    _, _, docs, benchmark = corpus
    assert find_passages(docs.limit(0), benchmark).count() == 0
    assert all(r.n_hit == 0 for r in find_passages(docs, benchmark.limit(0)).collect())


def test_report_columns(spark, sf0001):
    from tagpulse.llm.reports import benchmark_hits
    rows = benchmark_hits(spark, sf0001).collect()
    assert any(r.contaminated for r in rows)
    assert all(r.items_sha256 == hashlib.sha256(b"").hexdigest() for r in rows if not r.contaminated)
