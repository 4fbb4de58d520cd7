"""Add a delivered feed to the stored ledger, and take over the labels that it corrects.

Stored transactions keep their numbers, so predictions and alerts that refer to
them stay valid.  A delivery can repeat what is stored, in any order and any
number of times; applying it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.sources import sinks, tables
from cardrisk.sources.store import TableStore

#: What makes two rows the same transaction, with the amount in whole cents.
IDENTITY = [S.TXN_TIME, *S.COMPONENTS, S.AMOUNT]


def rejection() -> Column:
    """Why a feed row cannot be loaded; null if it can."""
    amount, label = F.col(S.RAW_AMOUNT), F.col(S.RAW_LABEL)
    return (
        F.when(amount.isNull() | F.isnan(amount) | (F.abs(amount) == float("inf")), "amount_not_finite")
        .when(amount < 0, "amount_negative")
        .when(label.isNull() | ~label.isin(0, 1), "label_not_binary")
    )


def _identity() -> Column:
    """The identity as one value; in it, nulls equal nulls and NaN equals NaN."""
    return F.struct(*IDENTITY).alias("identity")


def delivered(valid: DataFrame) -> DataFrame:
    """(identity, new_class): each transaction of valid feed rows once, positive if any of its rows is."""
    cents = F.round(S.RAW_AMOUNT, 2).cast("decimal(18,2)")
    named = valid.select(
        F.col(S.RAW_TIME).alias(S.TXN_TIME), *[F.col(r).alias(c) for r, c in zip(S.RAW_COMPONENTS, S.COMPONENTS)], cents.alias(S.AMOUNT), S.RAW_LABEL
    )
    return named.groupBy(_identity()).agg(F.max(S.RAW_LABEL).cast("int").alias("new_class"))


def find_changes(ledger: DataFrame, valid: DataFrame, out: str) -> DataFrame:
    """Ledger rows as they will be, with ``change``: 'relabelled' or 'added'; new ones are numbered after the largest stored id.

    ``out`` takes what the comparison found, which is read twice.
    """
    stored = ledger.select(_identity(), S.TXN_ID, F.col(S.LABEL).alias("old_class"))
    met = delivered(valid).join(stored, "identity", "left").where(f"{S.TXN_ID} is null or not old_class <=> new_class")
    sinks.write_table(met.select(S.TXN_ID, "identity.*", F.col("new_class").alias(S.LABEL)), out, "differences")
    differences = sinks.read_back(ledger.sparkSession, out, "differences")
    largest = ledger.agg(F.max(S.TXN_ID)).first()[0] or 0
    new = ordering.with_row_number(differences.where(f"{S.TXN_ID} is null").drop(S.TXN_ID), IDENTITY, "rank")
    new = new.withColumn(S.TXN_ID, F.col("rank") + F.lit(largest)).withColumn("change", F.lit("added"))
    known = differences.where(f"{S.TXN_ID} is not null").withColumn("change", F.lit("relabelled"))
    return known.unionByName(new.drop("rank"))


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger with new labels taken over and new transactions added."""
    labels = changes.where("change = 'relabelled'").select(S.TXN_ID, F.col(S.LABEL).alias("new_class"))
    kept = ledger.join(labels, S.TXN_ID, "left").withColumn(S.LABEL, F.coalesce("new_class", S.LABEL))
    return kept.select(ledger.columns).union(changes.where("change = 'added'").select(ledger.columns))


def run(spark: SparkSession, store: TableStore, feed: DataFrame, out: str) -> DataFrame:
    """Load ``feed`` into the ledger of ``store`` and return the rows that changed.

    The new ledger and ``rejected_transactions`` (feed rows that can't be loaded, with
    the reason) become current together.  The store's other tables stay as they are.
    """
    ledger = tables.conform(spark.read.parquet(store.path("card_transactions")), tables.LEDGER_SCHEMA)
    tagged = tables.conform(feed, tables.RAW_SCHEMA).withColumn("reason", rejection())
    sinks.write_table(find_changes(ledger, tagged.where("reason is null"), out), out, "changes")
    changes = sinks.read_back(spark, out, "changes")
    store.publish({"card_transactions": apply_changes(ledger, changes), "rejected_transactions": tagged.where("reason is not null")})
    return changes.select(S.TXN_ID, "change", S.TXN_TIME, S.AMOUNT, S.LABEL)
