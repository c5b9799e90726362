import random

from pyspark.sql import functions as F

from tagpulse.llm.repeated_bytes import remove_repeated
from tests.llm.samples import documents, words


def by_hand(texts, ids, length=50):
    """Removed spans and remaining bytes of each text, by looking up every string."""
    first = {}
    for i, text in zip(ids, texts, strict=True):
        for at in range(len(text) - length + 1):
            first[text[at:at + length]] = min(first.get(text[at:at + length], i), i)
    out = {}
    for i, text in zip(ids, texts, strict=True):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        edges = [x for x in range(len(text) + 1) if (x > 0 and gone[x - 1]) != (x < len(text) and gone[x])]
        out[i] = list(zip(edges[::2], edges[1::2], strict=True)), bytes(c for c, x in zip(text, gone, strict=True) if not x)
    return out


def test_equals_a_lookup_of_every_string(spark):
    rng = random.Random(12)
    shared = [" ".join(words(rng, n)) for n in (9, 12, 40, 300)] + ["ab" * 60, "x" * 130]
    texts = [None, "", "é" * 24, "é" * 25, "é" * 25, "y" * 49, "y" * 49, "z" * 50, "z" * 51]
    for _ in range(60):
        own = words(rng, rng.randrange(1, 120))
        for piece in rng.choices(shared, k=rng.randrange(4)):
            own.insert(rng.randrange(len(own)), piece[rng.randrange(8):])
        texts.append(" ".join(own))
    texts += texts[-3:] + [" ".join(words(rng, 20000))]
    ids = rng.sample(range(-50, 10**9), len(texts))
    expected = by_hand([(x or "").encode() for x in texts], ids)
    found = {r.doc_id: ([tuple(x) for x in r.spans], bytes(r.kept)) for r in remove_repeated(documents(spark, texts, doc_id=ids)).collect()}
    assert found == expected


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["q" * 60] * 4, doc_id=[None, 5, 5, 6]).withColumns({"group": F.lit(1), "spans": F.lit(2)})
    assert sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeated(docs).collect()) == [(0, 60), (5, 60), (5, 60), (6, 0)]
    assert remove_repeated(docs.limit(0)).count() == 0
