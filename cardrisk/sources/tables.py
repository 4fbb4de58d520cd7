"""Table readers.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select and cast columns by name, so a source with reordered or extra
columns still lines up, and Catalyst prunes the columns a query does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import settings as S

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(S.TXN_ID, T.LongType()),
        T.StructField(S.TXN_TIME, T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in S.COMPONENTS],
        T.StructField(S.AMOUNT, T.DecimalType(18, 2)),
        T.StructField(S.LABEL, T.IntegerType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(S.RAW_TIME, T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in S.RAW_COMPONENTS],
        T.StructField(S.RAW_AMOUNT, T.DoubleType()),
        T.StructField(S.RAW_LABEL, T.IntegerType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField(S.TXN_ID, T.LongType()),
        T.StructField("alert_source", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("risk_score", T.DecimalType(10, 4)),
        T.StructField("alert_status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField(S.TXN_ID, T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("fraud_probability", T.DecimalType(10, 8)),
        T.StructField("predicted_label", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("prediction_timestamp", T.TimestampNTZType()),
    ]
)

ANOMALY_SCHEMA = T.StructType(
    [T.StructField(S.TXN_ID, T.LongType()), T.StructField("anomaly_score", T.DoubleType())]
)

RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("risk_indicator", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("amount_quantile", T.DoubleType()),
        T.StructField("max_gap_sec", T.DoubleType()),
        T.StructField("max_hour_of_day", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

STATUS_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("alert_id", T.LongType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "card_transactions": LEDGER_SCHEMA,
    "raw_transactions": RAW_SCHEMA,
    "fraud_alerts": ALERT_SCHEMA,
    "alert_status_changes": STATUS_CHANGE_SCHEMA,
    "model_predictions": PREDICTION_SCHEMA,
    "anomaly_scores": ANOMALY_SCHEMA,
    "rule_catalog": RULE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, *, fill_missing: bool = False) -> DataFrame:
    """Select the schema's columns by name and cast them; optionally add absent ones as NULL."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif fill_missing:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"column {f.name!r} is missing; found {sorted(present)}")
    return df.select(*cols)


def conform_predictions(df: DataFrame) -> DataFrame:
    """Stored predictions with ``split`` defaulting to 'full' when the source has none."""
    if "split" not in df.columns:
        df = df.withColumn("split", F.lit("full"))
    return conform(df, PREDICTION_SCHEMA, fill_missing=True)


def conform_alerts(df: DataFrame) -> DataFrame:
    """Stored alerts with ``alert_status`` defaulting to 'New' when the source has none."""
    if "alert_status" not in df.columns:
        df = df.withColumn("alert_status", F.lit("New"))
    return conform(df, ALERT_SCHEMA, fill_missing=True)


def raw_to_ledger_names(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the stored names: Time -> transaction_time, the rest lower-cased."""
    return raw.select(*[F.col(c).alias(S.TXN_TIME if c == S.RAW_TIME else c.lower()) for c in raw.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, conformed to its schema when it is a known table.

    ``folder`` can also be a store that jobs update; then the current version is read.
    """
    from cardrisk.sources import store

    path = store.TableStore(spark, folder).path(name) if store.is_store(spark, folder) else table_path(folder, name)
    df = spark.read.parquet(path)
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw labelled feed exactly as it lands (columns kept as stored, matched by name later)."""
    return spark.read.parquet(table_path(folder, "raw_transactions"))


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fraud_alerts")


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_status_changes")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_predictions")


def read_predictions(spark: SparkSession, folder: str, model_name: str, split: str = "test") -> DataFrame:
    """One model's stored predictions for one split; both filters reach the Parquet scan."""
    p = predictions(spark, folder)
    return p.where((F.col("model_name") == model_name) & (F.col("split") == split))


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anomaly_scores")


def rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rules; see ``default_rule_catalog`` for a store without any."""
    return read_table(spark, folder, "rule_catalog")


def default_rule_catalog(spark: SparkSession) -> DataFrame:
    rows = [(*r, None) for r in S.DEFAULT_RULES]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV with a header; columns are bound by header name, then cast to ``schema``."""
    df = spark.read.option("header", True).csv(path)
    return conform(df, schema) if schema is not None else df
