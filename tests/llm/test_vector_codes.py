import math
import random

from tagpulse.llm.vector_codes import compress


def plain_codes(rows):
    """The same rules in plain Python: codes, errors and codebooks of the kept rows."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, _, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // 8
    parts = [[tuple(v[p * width:(p + 1) * width]) for _, v in rows] for p in range(8)]
    codes, errors, books = [[] for _ in rows], [0] * len(rows), []
    for part in parts:
        book = part[:16]

        def nearest(x, book):
            return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book))
        for _ in range(6):
            groups = [[x for x in part if nearest(x, book)[1] == i] for i in range(len(book))]
            book = [tuple(sum(x) // len(group) for x in zip(*group, strict=True)) if group else old for group, old in zip(groups, book, strict=True)]
        for row, x in enumerate(part):
            error, code = nearest(x, book)
            codes[row].append(code)
            errors[row] += error
        books.append([list(x) for x in book])
    return {i: (bytes(code), error) for (i, _), code, error in zip(rows, codes, errors, strict=True)}, books


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)


def check(spark, rows):
    encoded, books = compress(table(spark, rows))
    expected, expected_books = plain_codes(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in encoded.collect()} == expected
    assert [book.tolist() for book in books] == expected_books


def test_codes_equal_plain_arithmetic(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(20)]
    rows = [(i * 3 % 307, i % 4 or None, [x + rng.gauss(0, 0.02) for x in rng.choice(centres)]) for i in range(300)]
    rows = [(i, label, [float(round(x * 1024)) / 1024 for x in v]) for i, label, v in rows]
    rows += [(1000, 1, None), (1001, 1, [None] + [0.5] * 15), (1002, 1, [math.nan] * 16), (1003, None, [math.inf] + [0.0] * 15)]
    check(spark, rows)


def test_few_and_equal_vectors(spark):
    check(spark, [(i, None, [0.25, -0.5] * 8) for i in range(5)])
    check(spark, [(7, 1, [-0.125] * 8)])


def test_no_vectors_and_other_lengths(spark):
    encoded, books = compress(table(spark, [(1, 1, None)]))
    assert encoded.count() == 0 and books == []
    encoded, books = compress(table(spark, [(1, 1, [0.5] * 11), (2, 1, [0.5] * 8), (3, 2, [0.5] * 11)]))
    assert sorted((r.vec_id, r.error) for r in encoded.collect()) == [(1, 0), (3, 0)]
    assert [book.shape[1] for book in books] == [2, 2, 2, 1, 1, 1, 1, 1]
    assert [r.vec_id for r in compress(table(spark, [(1, 1, [])]))[0].collect()] == [1]
