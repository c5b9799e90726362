"""What each trigger of the running streams read and how long it took, kept as a table."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

TRIGGERS = ("run_id string, trigger long, started_at timestamp, duration_ms long, "
            "input_rows long, state_rows long, slowest_step string")


class TriggerLog(StreamingQueryListener):
    """Stores one row per trigger below ``out_dir``, ``at_once`` rows in a file; a stream that ends stores the rest.

    Register it with ``spark.streams.addListener``.  It runs beside the streams and never delays a trigger.
    """

    def __init__(self, spark: SparkSession, out_dir: str, at_once: int = 100):
        self.spark, self.out_dir, self.at_once = spark, out_dir, at_once
        self._rows: list[tuple] = []
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        steps = {k: v for k, v in p.durationMs.items() if k != "triggerExecution"}
        self._rows.append((str(p.runId), p.batchId, p.timestamp, p.batchDuration, p.numInputRows,
                           sum(x.numRowsTotal for x in p.stateOperators), max(steps, key=steps.get, default=None)))
        if len(self._rows) >= self.at_once:
            self._store()

    def onQueryTerminated(self, event) -> None:
        self._store()
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def _store(self) -> None:
        if self._rows:
            rows = self.spark.createDataFrame(self._rows, TRIGGERS.replace("started_at timestamp", "started_at string"))
            rows.withColumn("started_at", F.to_timestamp("started_at")).coalesce(1).write.mode("append").parquet(self.out_dir)
            self._rows = []

    def wait_for(self, run_id: str, seconds: float = 60) -> bool:
        """Wait until all triggers of a run that has ended are stored; False if that takes longer."""
        with self._changed:
            return self._changed.wait_for(lambda: str(run_id) in self._ended, seconds)


def slow_triggers(spark: SparkSession, out_dir: str, interval_ms: int = 2000) -> DataFrame:
    """The stored triggers that took longer than the interval between two triggers."""
    return spark.read.schema(TRIGGERS).parquet(out_dir).where(F.col("duration_ms") > interval_ms)
