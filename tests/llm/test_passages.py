import random

import numpy as np

from tagpulse.llm.passages import GAP_COST, GRAM, RARE, _matches, chain, shared_passages
from tests.llm.samples import documents, words


def test_chains_equal_a_search_over_all_pairs():
    rng = random.Random(5)
    for _ in range(100):
        count = rng.randrange(1, 40)
        at = np.sort(rng.sample(range(300), count))
        other = np.array([rng.randrange(300) for _ in range(count)])
        best = []
        for i in range(count):
            gains = [best[j] - GAP_COST * (at[i] - at[j] + other[i] - other[j]) for j in range(i) if other[j] < other[i]]
            best.append(GRAM + max([0, *gains]))
        found = chain(at, other)
        assert any(abs(best[y] - max(best)) < 1e-9 for _, y in found)
        assert all(x == y or (at[x] < at[y] and other[x] < other[y]) for x, y in found)


def test_planted_passages_are_found(spark):
    rng = random.Random(7)
    passage = [f"p{i}" for i in range(80)]
    texts, planted = [None, "", "one two"], {}
    for i in range(3, 40):
        own = words(rng, rng.randrange(40, 300), 10**6)
        if i % 3 == 0:
            copy = list(passage)
            for _ in range(i % 4):  # changed, missing and added words
                at = rng.randrange(80 - 4)
                copy[at:at + rng.randrange(2)] = ["new"] * rng.randrange(2)
            start = rng.randrange(len(own))
            own[start:start] = copy
            planted[i] = start, start + len(copy)
        texts.append(" ".join(own))
    found = shared_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} == set(planted) - {3}
    for i in set(planted) - {3}:
        start, end = planted[i]
        covered = {x for r in found if r.doc_id == i for x in range(r.start, r.end)}
        assert len(covered & set(range(start, end))) >= 0.9 * (end - start) and len(covered - set(range(start, end))) <= 4


def test_missing_ids_repeated_rows_and_empty_table(spark):
    text = " ".join(words(random.Random(1), 60, 10**6))
    docs = documents(spark, [text] * 4, doc_id=[None, 2, 2, 9])
    assert {(r.doc_id, r.first_id, r.start, r.end) for r in shared_passages(docs).collect()} == {(9, 2, 0, 60)}
    assert shared_passages(docs.limit(0)).count() == 0


def test_passages_of_lines_first_seen_in_other_documents(spark):
    rng, texts, expected = random.Random(3), [], set()
    for _ in range(20):
        lines = [words(rng, 20, 10**6) for _ in range(3)]
        whole = " ".join(sum(lines, []))
        texts += [" ".join(words(rng, 50, 10**6) + line + words(rng, 50, 10**6)) for line in lines] + [whole, whole]
        expected.add((len(texts) - 1, len(texts) - 2, 0, 60))
    assert {tuple(r) for r in shared_passages(documents(spark, texts)).collect()} == expected


def test_frequent_seeds_are_matched_with_the_first_document_and_the_one_before(spark):
    line = " ".join(words(random.Random(4), 40, 10**6))
    found = _matches(documents(spark, [line] * 200).select("doc_id", "text")).where("at = first_at")
    assert {(r.doc_id, r.first_id) for r in found.collect()} == {(i, j) for i in range(1, 200) for j in (0, i - 1)}


def test_passages_with_changed_words(spark):
    """Of 100 passages each, with a share of the words changed, so many are found."""
    rng, texts, kinds = random.Random(6), [], {}
    least = {(30, 0): 100, (30, 0.05): 95, (30, 0.1): 90, (60, 0.1): 97, (60, 0.15): 90}
    for (size, share) in least:
        for _ in range(100):
            passage = words(rng, size, 10**6)
            copy = list(passage)
            for i in rng.sample(range(3, size - 3), round(share * size)):  # changes at the ends would make it shorter
                copy[i] = "changed"
            texts += [" ".join(words(rng, 40, 10**6) + x + words(rng, 40, 10**6)) for x in (passage, copy)]
            kinds[len(texts) - 1] = size, share
    found = {r.doc_id for r in shared_passages(documents(spark, texts)).collect()}
    counts = {kind: sum(kinds[i] == kind for i in found) for kind in least}
    assert all(counts[kind] >= least[kind] for kind in least), counts


def test_passages_of_two_lines_that_other_documents_have_alone(spark):
    rng, texts, expected = random.Random(8), [], set()
    for _ in range(150):
        lines = [words(rng, 20, 10**6) for _ in range(2)]

        def alone():
            return [" ".join(words(rng, 30, 10**6) + line + words(rng, 30, 10**6)) for line in lines]

        def whole():
            return " ".join(words(rng, 30, 10**6) + sum(lines, []) + words(rng, 30, 10**6))

        texts += [*alone(), whole(), *alone(), whole()]
        expected.add((len(texts) - 1, len(texts) - 4))
    assert {(r.doc_id, r.first_id) for r in shared_passages(documents(spark, texts)).collect()} >= expected


def test_passages_whose_lines_stand_alone_in_many_documents(spark):
    """Two lines with another word between them: only the two documents that have both lines share a passage."""
    rng, texts, expected = random.Random(11), [], set()
    for alone in (2, 30):
        for _ in range(20):
            lines = [words(rng, 18, 10**6) for _ in range(2)]
            both = []
            for _ in range(2):
                texts += [" ".join(words(rng, 15, 10**6) + line + words(rng, 15, 10**6)) for _ in range(alone) for line in lines]
                both.append(len(texts))
                texts.append(" ".join([*words(rng, 15, 10**6), *lines[0], *words(rng, 1, 10**6), *lines[1], *words(rng, 15, 10**6)]))
            expected.add((both[1], both[0]))
    assert {(r.doc_id, r.first_id) for r in shared_passages(documents(spark, texts)).collect()} == expected


def test_rare_seeds_are_matched_with_all_documents(spark):
    line = words(random.Random(12), 40, 10**6)
    found = _matches(documents(spark, [" ".join(line)] * RARE).select("doc_id", "text")).where("at = first_at")
    assert {(r.doc_id, r.first_id) for r in found.collect()} == {(i, j) for i in range(RARE) for j in range(i)}


def test_exact_passages_equal_a_search_of_all_texts(spark):
    """Without changed words, every run of 40 words that an earlier document has is covered, and nothing else but shorter passages."""
    rng = random.Random(9)
    pool, texts = [words(rng, rng.randrange(10, 90), 10**6) for _ in range(12)], []
    for _ in range(60):
        texts.append([x for _ in range(3) for x in (*words(rng, 25, 10**6), *rng.choice(pool))])
    seen, expected, covered = {}, set(), set()
    for i, text in enumerate(texts):
        clean = [x.strip(",") for x in text]
        for at in range(len(clean) - 39):
            if seen.setdefault(tuple(clean[at:at + 40]), i) < i:
                expected |= {(i, x) for x in range(at, at + 40)}
    every = [{x.strip(",") for x in text} for text in texts]
    for r in shared_passages(documents(spark, [" ".join(x) for x in texts])).collect():
        assert r.first_id < r.doc_id and r.end - r.start >= 30
        own = [x.strip(",") for x in texts[r.doc_id][r.start:r.end]]
        assert sum(x in every[r.first_id] for x in own) >= 0.8 * len(own)
        covered |= {(r.doc_id, x) for x in range(r.start, r.end)}
    assert expected <= covered


def test_texts_that_agree_far_beyond_their_seeds(spark):
    """The first document of most seeds is another one, so few matches must lead to the whole passage."""
    rng = random.Random(10)
    text = words(rng, 3000, 10**6)
    parts = [" ".join(words(rng, 5, 10**6) + text[i:i + 100]) for i in range(0, 3000, 100)]
    texts = [*parts, " ".join([*text, "one"]), *parts, " ".join([*text, "two"])]
    found = {(r.start, r.end) for r in shared_passages(documents(spark, texts)).where(f"doc_id = {len(texts) - 1} and first_id = {len(parts)}").collect()}
    assert found == {(0, 3000)}
