from collections import Counter

from tagpulse.streaming import jobs as J
from tagpulse.streaming.store import EpochStore, run_length, runs_up_to


def test_runs_cover_every_epoch_once():
    for last in range(200):
        covered = [x for run in runs_up_to(last) for x in range(run - run_length(run) + 1, run + 1)]
        assert sorted(covered) == list(range(last + 1)) and len(runs_up_to(last)) <= 21


def test_epochs_write_what_is_new_and_retries_add_nothing(spark, scratch):
    prior = spark.createDataFrame([(f"#old{i}", i + 1) for i in range(50)], "hashtag string, hashtag_count long")
    store, totals, last = EpochStore(spark, scratch), Counter({f"#old{i}": i + 1 for i in range(50)}), {}
    for epoch in range(10):
        texts = [f"#new{epoch} #old{epoch}\r#all", None, "no tag"]
        posts = spark.createDataFrame([(epoch + 100, x) for x in texts], "batch_id long, text string").coalesce(1)
        for _ in range(1 + (epoch in (0, 7, 9))):  # these epochs fail once after they have written
            J.add_posts(store, prior, posts, epoch)
        for tag in (f"#new{epoch}", f"#old{epoch}", "#all"):
            totals[tag] += 1
            last[tag] = epoch + 100
    found = {r.hashtag: (r.hashtag_count, r.last_batch_id) for r in J.totals_table(spark, scratch).collect()}
    assert found == {tag: (n, last.get(tag)) for tag, n in totals.items()}
    assert [store.read("totals", epoch, J.TOTALS_TABLE).count() for epoch in (1, 7, 8)] == [3, 59, 3]


def test_view_of_totals_is_renewed_after_each_trigger(spark, scratch):
    schema = "stream_id long, batch_id long, line_no long, value string"
    for part, expected in enumerate((1, 2)):
        spark.createDataFrame([(1, part, part, "#a b")], schema).write.mode("append").parquet(f"{scratch}/in")
        J.start_totals(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}).awaitTermination()
        view = J.TotalsView(spark, f"{scratch}/ckpt")
        view.renew()
        assert [tuple(r) for r in spark.sql("SELECT * FROM hashtags").collect()] == [("#a", expected)]
