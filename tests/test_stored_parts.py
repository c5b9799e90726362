import pytest
from pyspark.sql import types as T

from tagpulse.streaming.jobs import start_totals
from tagpulse.streaming.parts import PartStore
from tagpulse.streaming.triggers import TRIGGERS, TriggerLog, slow_triggers

SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("labels", T.ArrayType(T.StringType()))])


def test_readers_get_every_row_once_whatever_a_merge_does(spark, scratch):
    store, expected = PartStore(spark, f"{scratch}/store", SCHEMA), []

    def add(*batches):
        rows = [(b, [f"#{b}", None, "#a"][:i]) for b in batches for i in range(3)]
        store.add(spark.createDataFrame(rows, SCHEMA))
        expected.extend(rows)

    def same():
        return sorted(map(repr, map(tuple, store.read().collect()))) == sorted(map(repr, expected))

    assert same()
    add(*range(0, 20, 2))
    early = store.read()

    def fail(part):
        add(5)  # arrives during the merge, between merged micro-batches
        raise ConnectionError("made up for this test")

    with pytest.raises(ConnectionError):
        store.merge(4, fail)
    assert same() and len(store.current()) == 8
    store.merge(4)
    assert same() and early.count() == 30
    store.remove_merged()
    assert same() and len(store.current()) <= 3
    folders = set(store.current())
    store.merge(4)
    assert same() and len(store.current()) <= len(folders)
    store.add(spark.createDataFrame([(2, ["again"])], SCHEMA))  # a retried micro-batch that is merged already
    add(21)
    assert same()
    other = PartStore(spark, f"{scratch}/store", SCHEMA)
    other.merge(100)
    other.remove_merged()
    assert same() and len(other.current()) == 1


def test_every_trigger_is_logged(spark, scratch):
    lines = spark.createDataFrame([(1, 1, i, "#a b") for i in range(6)], "stream_id long, batch_id long, line_no long, value string")
    log = TriggerLog(spark, f"{scratch}/log", at_once=1)
    spark.streams.addListener(log)
    try:
        for _ in range(2):
            lines.write.mode("append").parquet(f"{scratch}/in")
            query = start_totals(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True})
            query.awaitTermination()
            assert log.wait_for(query.runId)
    finally:
        spark.streams.removeListener(log)
    rows = spark.read.schema(TRIGGERS).parquet(f"{scratch}/log").where("input_rows > 0").collect()
    assert sum(x.input_rows for x in rows) == 12 and len({x.run_id for x in rows}) == 2
    assert all(x.duration_ms > 0 and x.started_at and x.slowest_step for x in rows)
    limit = max(x.duration_ms for x in rows)
    assert slow_triggers(spark, f"{scratch}/log", limit).count() == 0 < slow_triggers(spark, f"{scratch}/log", limit - 1).count()
