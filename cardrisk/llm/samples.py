"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """(doc_id, label) of about ``rows`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label are left out, and of a repeated id one stays.
    """
    known = _known(labels, label, usable)
    total = known.count()
    return known.where(_draw() < int(min(1.0, rows / max(total, 1)) * (1 << 30)))


def sample_of_each(labels: DataFrame, label: str, rows: int, least: int, usable: Column | None = None) -> DataFrame:
    """(doc_id, label) like ``labelled_sample``, with an equal share of ``rows``, or ``least`` if that is more, for each label.

    Labels with fewer documents keep all of them.
    """
    known = _known(labels, label, usable)
    sizes = known.groupBy("label").count().collect()
    share = max(least, rows // max(len(sizes), 1))
    rates = [(r["label"], int(min(1.0, share / r["count"]) * (1 << 30))) for r in sizes]
    rates = labels.sparkSession.createDataFrame(rates, "label string, rate long")
    return known.join(F.broadcast(rates), "label").where(_draw() < F.col("rate")).select("doc_id", "label")


def _known(labels: DataFrame, label: str, usable: Column | None) -> DataFrame:
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return (known if usable is None else known.where(usable)).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])


def _draw() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
