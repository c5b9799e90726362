import hashlib
import random

from tagpulse.llm.winnowing import GRAM, WINDOW, compare_with_edited
from tests.llm.samples import documents, words


def kept(text):
    return [tuple(x.split("@")) for x in text.split(",")] if text else []


def test_kept_hashes_follow_the_rule(spark):
    """The hash of each run of tokens is taken from a text of just that run; the choice is made by hand."""
    rng = random.Random(3)
    own = [x.strip(",") for x in words(rng, 120, 30)] + ["same"] * 30 + ["漢"]
    runs = [" ".join(own[i:i + GRAM]) for i in range(len(own) - GRAM + 1)]
    rows = {r.doc_id: r for r in compare_with_edited(documents(spark, [" ".join(own), *runs, None, "", " \n", "One"])).collect()}
    hashes = [int(kept(rows[i + 1].fingerprint)[0][0], 16) for i in range(len(runs))]
    signed = [x - (1 << 32) if x >> 31 else x for x in hashes]
    chosen = []
    for at in range(len(runs) - WINDOW + 1):
        place = min(range(at, at + WINDOW), key=lambda i: (signed[i], -i))
        if place not in chosen:
            chosen.append(place)
    assert [(int(h, 16), int(p)) for h, p in kept(rows[0].fingerprint)] == [(hashes[i], i) for i in chosen]
    assert [rows[len(runs) + i].fingerprint for i in (1, 2, 3)] == ["", "", ""]


def test_edited_texts_and_likeness(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, n)) for n in (1, 2, 9, 50, 400, 3000)]
    texts += [None, "", "é", texts[3], texts[3], "xÉ😀 " * 7]
    ids = rng.sample(range(10**12), len(texts))
    rows = {r.doc_id: r for r in compare_with_edited(documents(spark, texts, doc_id=ids)).collect()}
    assert len(rows) == len(texts)
    ordered = sorted(zip(ids, texts, strict=True))
    for (at, text), (after, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, following, row = text or "", following or "", rows[at]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = ({h for h, _ in kept(x.fingerprint)} for x in (row, rows[after]))
        assert row.near_next == (len(a & b) / len(a | b) if a | b else 1.0)
        assert 0 <= row.near_edited <= 1 and (row.near_edited == 1) >= (edited == text)


def test_missing_ids_and_empty_table(spark):
    docs = documents(spark, ["a b", "c", "c"], doc_id=[None, 4, 4])
    assert compare_with_edited(docs).count() == 3
    assert compare_with_edited(docs.limit(0)).count() == 0
    assert compare_with_edited(docs.limit(1)).count() == 1
