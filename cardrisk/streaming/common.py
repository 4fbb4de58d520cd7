"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder, or one file (its folder, filtered to its name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def epoch_path(out: str, name: str, epoch: int) -> str:
    return os.path.join(out, name, f"epoch={int(epoch)}")


def write_epoch(df: DataFrame, out: str, name: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows; a replay of the same epoch rewrites the same folder."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(epoch_path(out, name, epoch))


def run_once(query) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
