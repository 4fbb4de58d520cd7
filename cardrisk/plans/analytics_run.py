"""Analytical query set: run named queries, isolating failures, and report each one.

Each result is written under its name in ``out``; a query that raises is
reported as failed with its message and the rest still run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardrisk.plans import concurrent
from cardrisk.sources import sinks

RESULT_SCHEMA = "query_name string, status string, rows bigint, error string"


def run(
    spark: SparkSession,
    folder: str,
    queries: dict[str, Callable[[SparkSession, str], DataFrame]],
    out: str,
    workers: int = 4,
) -> DataFrame:
    """Run each query, store its result under its name in ``out`` and report status and size."""
    from cardrisk.session import checkpoint_root

    checkpoint_root(spark)

    def task(name, fn):
        def go():
            sinks.write_table(fn(spark, folder), out, name)
            return sinks.read_back(spark, out, name).count()

        return go

    results = concurrent.run_all({name: task(name, fn) for name, fn in queries.items()}, workers)
    rows = []
    for name, (ok, value) in results.items():
        if ok:
            rows.append((name, "ok", int(value), None))
        else:
            rows.append((name, "failed", None, f"{type(value).__name__}: {value}"))
    return spark.createDataFrame(rows, RESULT_SCHEMA)
