"""Dashboard export job: build the seven monitoring views and export each as CSV.

The views are registered as temporary views for ad-hoc SQL, then each is
written as a CSV folder with a header under ``out/<view>``.  With a store, the
folders lie in it and its latest commit names them, so a rerun replaces
the previous export for every reader at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import views as V
from cardrisk.plans import concurrent
from cardrisk.sources import sinks
from cardrisk.sources.store import TableStore


def run(spark: SparkSession, ledger: DataFrame, alerts: DataFrame, predictions: DataFrame, out: str) -> DataFrame:
    built = V.build_views(ledger, alerts, predictions)
    V.register_views(built)

    def task(name):
        def go():
            path = sinks.write_csv(built[name], os.path.join(out, name))
            return spark.read.option("header", True).csv(path).count()

        return go

    results = concurrent.run_all({name: task(name) for name in V.VIEW_NAMES})
    for name, (ok, value) in results.items():
        if not ok:
            raise RuntimeError(f"export of {name} failed") from value
    return spark.createDataFrame([(n, int(results[n][1])) for n in V.VIEW_NAMES], "view_name string, rows bigint")


def to_store(spark: SparkSession, store: TableStore, ledger: DataFrame, alerts: DataFrame, predictions: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Export into the store without making it current yet: (view_name, rows), and the folders to publish."""
    version = store.new_version()
    result = run(spark, ledger, alerts, predictions, os.path.join(store.root, version))
    return result, {name: os.path.join(version, name) for name in V.VIEW_NAMES}
