"""Results stored after every micro-batch, merged into few large parts while others read them.

A job that stores a leaderboard every two seconds leaves 43,200 folders a day.  ``PartStore``
keeps each micro-batch in its own folder first and later merges many of them into one.

Every folder appears whole, by one rename, and a merged folder lists the micro-batches that it
holds.  A reader takes the largest folders that hold each micro-batch once, so it gets the same
rows before, during and after a merge, also after one that fails midway.  One merge may run at
a time; micro-batches may be added during it.  Needs a file system that renames folders in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Micro-batches of a merged part; one more folder may bring up to as many again.
PART_BATCHES = 1000


class PartStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, batch: str = "batch_id"):
        self.spark, self.root, self.schema, self.batch = spark, root.rstrip("/"), schema, batch
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path(f"{self.root}/parts"))
        self._made: set[str] = set()

    def _names(self, folder: str) -> list[str]:
        return [x.getPath().getName() for x in self._fs.listStatus(self._path(folder))]

    def _place(self, staged: str, name: str) -> None:
        if not self._fs.rename(self._path(staged), self._path(f"{self.root}/parts/{name}")):
            raise OSError(f"could not move {staged} to {name}")
        self._made.add(name)

    def _batches(self, name: str) -> frozenset[int]:
        kind, _, value = name.partition("=")
        if kind == "batch":
            return frozenset([int(value)])
        stream = self._fs.open(self._path(f"{self.root}/parts/{name}/_batches"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return frozenset(map(int, text.split()))

    def current(self) -> dict[str, frozenset[int]]:
        """The folders that together hold every stored micro-batch once, with their micro-batches."""
        chosen, held = {}, set()
        every = {name: self._batches(name) for name in self._names(f"{self.root}/parts")}
        for name in sorted(every, key=lambda x: (-len(every[x]), x)):
            if held.isdisjoint(every[name]):
                chosen[name] = every[name]
                held |= every[name]
        return chosen

    def _read(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/parts/{x}" for x in names]
        # Folder names say what a folder holds; they are no columns.
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def read(self) -> DataFrame:
        """All stored rows, as of now."""
        names = self.current()
        return self._read(names) if names else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame) -> None:
        """Store each micro-batch of ``rows`` in its own folder; one that is stored already stays as it is."""
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        (rows.select(*self.schema.names, F.col(self.batch).alias("batch")).repartition("batch")
             .write.partitionBy("batch").parquet(staged))
        held = frozenset().union(*self.current().values())
        for name in self._names(staged):
            if name.startswith("batch=") and int(name.partition("=")[2]) not in held:
                self._place(f"{staged}/{name}", name)

    def merge(self, size: int = PART_BATCHES, on_part: Callable[[str], None] = lambda name: None) -> None:
        """Merge folders of fewer than ``size`` micro-batches, in their order; ``on_part`` hears of each merged part.

        Merged folders stay until ``remove_merged``, as others may be reading them.
        """
        groups, filled = [[]], 0
        small = {name: held for name, held in self.current().items() if len(held) < size}
        for name in sorted(small, key=lambda x: min(small[x])):
            if filled >= size:
                groups.append([])
                filled = 0
            groups[-1].append(name)
            filled += len(small[name])
        for group in groups:
            if len(group) > 1:
                name = uuid.uuid4().hex
                staged = f"{self.root}/staged/{name}"
                self._read(group).coalesce(1).write.parquet(staged)
                out = self._fs.create(self._path(f"{staged}/_batches"))
                out.writeBytes(" ".join(str(x) for x in sorted(frozenset().union(*(small[x] for x in group)))))
                out.close()
                self._place(staged, f"merged={name}")
                on_part(name)

    def remove_merged(self) -> None:
        """Remove folders whose rows a merged part holds; call it when no reader from before the merge is left.

        Only folders that this object has written are removed.
        """
        current = self.current()
        for name in [x for x in self._made if x not in current]:
            self._fs.delete(self._path(f"{self.root}/parts/{name}"), True)
            self._made.discard(name)
