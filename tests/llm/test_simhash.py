import random

import xxhash

from tagpulse.llm.components import connected_components
from tagpulse.llm.simhash import fingerprint, keep_one_of_each, link_fingerprints, near_duplicates
from tests.llm.samples import documents, words


def roots(nodes, linked):
    """Smallest node of each component, by depth-first search."""
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += linked.get(node, ())
    return root


def plain_fingerprint(text):
    own = "".join(c.lower() if c.isascii() else c for c in text or "")
    own = [x for x in own.translate({i: " " for i in range(9, 14)}).split(" ") if x]
    runs = [" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def corpus():
    rng, texts = random.Random(2), [None, "", " \t\n", "One", "one", "two words", "TWO\vwords", "É é"]
    for n in (40, 300, 2000):
        own = words(rng, n)
        texts += [" ".join(own)] * 3
        for _ in range(6):
            changed = list(own)
            changed[rng.randrange(n)] = "changed"
            texts.append("  ".join(changed))
    return texts


def test_fingerprints_and_groups_equal_comparison_of_all_pairs(spark):
    texts = corpus()
    prints = {i: plain_fingerprint(x) for i, x in enumerate(texts)}
    assert all(fingerprint(x) == prints[i] for i, x in enumerate(texts))
    linked = {i: [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3] for i in prints}
    expected = roots(prints, linked)
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    kept = keep_one_of_each(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_links_join_every_close_pair(spark):
    """Many fingerprints within few bits of one centre fill several tiles with one key."""
    rng, prints = random.Random(4), set()
    while len(prints) < 1500:
        prints.add((0xABCDEF ^ sum({1 << rng.randrange(48) for _ in range(rng.randrange(5))})) & 0x7FFFFFFFFFFFFFFF)
    prints = sorted(prints)
    rows = [(i, x) for i, x in enumerate(prints)]
    links = link_fingerprints(spark.createDataFrame(rows, "node long, bits long")).collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() for r in links)
    linked = {}
    for r in links:
        linked.setdefault(r.a, []).append(r.b)
        linked.setdefault(r.b, []).append(r.a)
    close = {i: [j for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3] for i in range(len(prints))}
    assert roots(range(len(prints)), linked) == roots(range(len(prints)), close)


def test_components(spark):
    rng = random.Random(8)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(99), rng.randrange(99)) for _ in range(60)] + [(7, 7)]
    linked = {}
    for a, b in pairs:
        linked.setdefault(a, []).append(b)
        linked.setdefault(b, []).append(a)
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = {k: v for k, v in roots(linked, linked).items() if linked[k] != [k] * len(linked[k])}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c", "a b c", "d", None], doc_id=[1, 1, None, None])
    rows = near_duplicates(docs).collect()
    assert sorted(r.component_id for r in rows if r.doc_id) == [1, 1] and len(rows) == 4
    assert near_duplicates(docs.limit(0)).count() == 0
    assert keep_one_of_each(docs).count() == 4
