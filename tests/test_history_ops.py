import random


from tagpulse.operators import history as HI


def _brute_nodes(a, b, levels):
    out = set()
    for j in range(levels + 1):
        size = 1 << j
        for k in range(0, (1 << (levels - j)) + 1):
            lo, hi = k * size, (k + 1) * size - 1
            plo, phi = (k >> 1) * 2 * size, ((k >> 1) + 1) * 2 * size - 1
            if a <= lo and hi <= b and not (a <= plo and phi <= b):
                out.add((j, k))
    return out


def test_canonical_nodes_cover_exactly(spark):
    levels = 5
    pairs = [(a, b) for a in range(32) for b in range(a, 32)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {}
    for r in HI.cover_nodes(df, levels, keep=("a", "b")).collect():
        got.setdefault((r.a, r.b), []).append((r.j, r.k))
    for a, b in pairs:
        nodes = got.get((a, b), [])
        assert len(nodes) == len(set(nodes)) and set(nodes) == _brute_nodes(a, b, levels), (a, b)


def _brute_boards(counts, batches, k):
    totals, out = {}, set()
    by_batch = {}
    for b, t, n in counts:
        by_batch.setdefault(b, []).append((t, n))
    for b in sorted(batches):
        for t, n in by_batch.get(b, []):
            totals[t] = totals.get(t, 0) + n
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
        out |= {(b, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    return out


def test_boards_match_brute_force(spark):
    rnd = random.Random(7)
    batches = sorted(rnd.sample(range(200), 60))
    tags = [f"#t{i}" for i in range(25)] + ["#hot"]
    counts = {}
    for b in batches[3:]:
        for _ in range(rnd.randint(0, 6)):
            t = "#hot" if rnd.random() < 0.3 else rnd.choice(tags)
            counts[(b, t)] = counts.get((b, t), 0) + 1
    rows = [(b, t, n) for (b, t), n in counts.items()]
    cdf = spark.createDataFrame(rows, "batch_id long, hashtag string, n long")
    changes = HI.running_totals(cdf)
    bdf = spark.createDataFrame([(b,) for b in batches], "batch_id long")
    for k in (1, 3, 10):
        got = {tuple(r) for r in HI.boards_by_batch(changes, bdf, k).collect()}
        assert got == _brute_boards(rows, batches, k)


def test_carried_board_rows(spark):
    # A carried board (batch -1) plus changes in later batches.
    carried = [(-1, "#a", 5), (-1, "#b", 4)]
    changes = [(10, "#c", 6), (12, "#b", 7)]
    cdf = spark.createDataFrame(carried + changes, "batch_id long, hashtag string, hashtag_count long")
    bdf = spark.createDataFrame([(10,), (11,), (12,)], "batch_id long")
    got = {tuple(r) for r in HI.boards_by_batch(cdf, bdf, 2).collect()}
    assert got == {(10, 1, "#c", 6), (10, 2, "#a", 5), (11, 1, "#c", 6), (11, 2, "#a", 5),
                   (12, 1, "#b", 7), (12, 2, "#c", 6)}


def test_complete_totals_are_written_by_all_cores(spark):
    """A few steps hold over many batches; their size alone would send them all to one task."""
    changes = spark.createDataFrame([(i % 7, f"#{i}", 1) for i in range(100)], "batch_id long, hashtag string, hashtag_count long")
    full = HI.expand_totals(changes, spark.range(50).toDF("batch_id"))
    assert full.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert full.count() == sum(50 - i % 7 for i in range(100))
