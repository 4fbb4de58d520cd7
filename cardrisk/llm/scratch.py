"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.session import work_folder


class Scratch:
    """Parquet tables of one run, under the session's checkpoint folder.

    A written table cuts the lineage: if an executor is lost, its tasks read
    the table again instead of repeating what led to it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint if its rows are few; else Spark shuffles it.

    Meant for narrow tables of ids that were written before, so that counting is cheap.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def crc32_mod(column: str, n: int):
    """Remainder that splits rows into stable folds by their id."""
    return F.crc32(F.col(column).cast("string")) % n
