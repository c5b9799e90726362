"""Writing tables and text folders, and reading them back.

Written tables cut the lineage of a job: readers see exactly what was
committed, and a retried write with mode ``overwrite`` replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one column as a UTF-8 text folder, each value followed by LF."""
    df.select(column).write.mode(mode).option("lineSep", "\n").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder as lines; a line ends at LF, CRLF or a lone CR."""
    return spark.read.schema(TEXT_LINES).text(path)
