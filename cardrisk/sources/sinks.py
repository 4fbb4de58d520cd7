"""Writers for stage outputs and result tables.

Jobs write into a folder they own for the run (see
:func:`cardrisk.session.work_folder`).  Overwrites only ever target paths the
same run created; logs are appended and keep earlier rows.  Table folders
are named ``<table>.parquet`` so a job's output folder reads like an input
folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the run's copy of table ``name`` and return its path."""
    path = table_path(folder, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_empty(spark: SparkSession, schema: T.StructType, folder: str, name: str) -> str:
    return write_table(spark.createDataFrame([], schema), folder, name)


def append_log(df: DataFrame, path: str) -> str:
    """Append rows to a log table; earlier rows stay."""
    df.write.mode("append").parquet(path)
    return path


def log_run(df: DataFrame, path: str, run_at: dt.datetime, run_id: str = "") -> str:
    """Write the log rows of one run and return where they lie; rows of other runs stay.

    A run that is resumed writes its rows again instead of adding to them.
    Runs that share a log and may start in the same second need a ``run_id``.
    """
    own = os.path.join(path, f"run={run_at:%Y%m%dT%H%M%S%f}{run_id}")
    df.write.mode("overwrite").parquet(own)
    return own


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("run")


def write_csv(df: DataFrame, path: str) -> str:
    """A CSV folder with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_back(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 10_000, mode: str = "append") -> None:
    """Write to a database table over JDBC in batches (the driver jar must be on the classpath)."""
    props = {**properties, "batchsize": str(batchsize)}
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)
