"""Small per-micro-batch outputs kept below one folder, keyed by epoch.

Each micro-batch (epoch) writes its outputs to ``<root>/<name>/epoch=<id>``
with mode overwrite, so a retried micro-batch replaces what it wrote before
and readers of the whole folder see every epoch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Runs of this many epochs are merged into one, and so are that many merged runs.
MERGED = 8


def run_length(epoch: int) -> int:
    """How many epochs, ending with ``epoch``, the run stored at ``epoch`` covers: 1, ``MERGED``, its square and so on."""
    length = 1
    while (epoch + 1) % (MERGED * length) == 0:
        length *= MERGED
    return length


def runs_up_to(epoch: int, after: int = -1) -> list[int]:
    """The epochs whose runs together cover every epoch up to ``epoch``, and later than ``after``, once."""
    runs = []
    while epoch > after:
        runs.append(epoch)
        epoch -= run_length(epoch)
    return runs


class EpochStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._newest: dict[str, int] = {}
        self._states: dict[str, list[int]] = {}

    def path(self, name: str, epoch: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if epoch is None else f"{base}/epoch={int(epoch)}"

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))

    def write(self, name: str, epoch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, epoch))
        self._newest[name] = epoch

    def write_state(self, name: str, epoch: int, df: DataFrame) -> None:
        """``write`` for state that only the next epoch reads.

        The newest two are kept, as a retried epoch starts from the one before it.
        Only folders that this object has written are removed.
        """
        self.write(name, epoch, df)
        mine = self._states.setdefault(name, [])
        if epoch not in mine:
            mine.append(epoch)
        mine.sort()
        while len(mine) > 2:
            jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name, mine.pop(0)))
            jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)

    def publish(self, path: str, df: DataFrame) -> None:
        """Write ``df`` so that a stream reading the parent folder of ``path`` sees all of its files at once, or none.

        A path that was published before is left alone, as a reader may have taken its files.
        """
        if self.exists(path):
            return
        parent, _, name = path.rpartition("/")
        staged = f"{self.root}/staged/{parent.rpartition('/')[2]}-{name}"
        df.write.mode("overwrite").parquet(staged)
        jvm = self.spark.sparkContext._jvm
        source, target = (jvm.org.apache.hadoop.fs.Path(x) for x in (staged, path))
        fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {staged} to {path}")

    def read(self, name: str, epoch: int, schema: T.StructType | str) -> DataFrame | None:
        path = self.path(name, epoch)
        return self.spark.read.schema(schema).parquet(path) if self.exists(path) else None

    def write_run(self, name: str, epoch: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Store what an epoch adds; every few epochs, ``merge`` puts the runs before and the new rows into one."""
        runs = runs_up_to(epoch - 1, epoch - run_length(epoch))
        for run in runs:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(self.path(name, run)))
        self.write(name, epoch, merge(rows) if runs else rows)

    def read_runs(self, name: str, schema: T.StructType | str, epoch: int | None = None) -> DataFrame:
        """The rows of all runs up to ``epoch``, or to the newest one."""
        if epoch is None:
            epoch = self.last_epoch_before(name, 1 << 62)
        paths = [self.path(name, run) for run in runs_up_to(-1 if epoch is None else epoch)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """Every epoch of ``name``, with an ``epoch`` column."""
        full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
        path = self.path(name)
        if not self.exists_dir(path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)

    def exists_dir(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def last_epoch_before(self, name: str, epoch: int) -> int | None:
        """The largest stored epoch of ``name`` below ``epoch``; None if there is none.

        That is the one this object wrote last; after a restart the folder is
        listed once and its epochs are tested from the newest down.
        """
        if self._newest.get(name, epoch) < epoch:
            return self._newest[name]
        if not self.exists_dir(self.path(name)):
            return None
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        parts = (status.getPath().getName() for status in fs.listStatus(jpath))
        epochs = sorted((int(x[len("epoch="):]) for x in parts if x.startswith("epoch=")), reverse=True)
        return next((e for e in epochs if e < epoch and self.exists(self.path(name, e))), None)
