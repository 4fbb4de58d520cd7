"""Ingest job: validate, deduplicate, number, enrich and load the raw feed.

Outputs in ``out`` (a folder owned by this run):

* ``quality_report``  -- the six checks and overall status, written first;
* ``extra_columns``   -- columns of the feed beyond the required ones;
* ``clean_audit``     -- what deduplication removed;
* ``quarantine``      -- distinct raw rows that break a loading rule, with the rule;
* ``card_transactions`` -- the loaded ledger (stored columns, features not stored);
* ``model_predictions`` and ``fraud_alerts`` -- empty, since they refer to the old ledger.

A FAIL status (where a WARN masks a FAIL, as the report defines) stops the
job before anything but the report is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.operators import prepare, quality
from cardrisk.sources import sinks, tables


@dataclass
class IngestResult:
    status: str
    rows: int
    outputs: dict[str, str] = field(default_factory=dict)


def ledger_with_features(ledger: DataFrame) -> DataFrame:
    return prepare.build_features(ledger)


def run(spark: SparkSession, raw: DataFrame, out: str, expected_rows: int | None = None) -> IngestResult:
    outputs: dict[str, str] = {}
    outputs["quality_report"] = sinks.write_table(quality.quality_report(raw), out, "quality_report")
    report = sinks.read_back(spark, out, "quality_report")
    outputs["extra_columns"] = sinks.write_table(quality.extra_columns(raw), out, "extra_columns")
    status = quality.overall_status(report)
    if status == "FAIL":
        return IngestResult(status, 0, outputs)
    outputs["clean_audit"] = sinks.write_table(prepare.clean_audit(raw, status=status), out, "clean_audit")

    distinct = tables.conform(raw, tables.RAW_SCHEMA).distinct()
    tagged = prepare.load_rule(distinct)
    # Written once and read twice: the distinct rows are the shuffle boundary.
    outputs["distinct_raw"] = sinks.write_table(tagged, out, "distinct_raw")
    tagged = sinks.read_back(spark, out, "distinct_raw")
    outputs["quarantine"] = sinks.write_table(tagged.where(F.col("failed_rule").isNotNull()), out, "quarantine")
    loadable = tagged.where(F.col("failed_rule").isNull()).drop("failed_rule")
    numbered = ordering.with_row_number(loadable, list(S.RAW_REQUIRED), S.TXN_ID)
    outputs["transaction_features"] = sinks.write_table(prepare.to_ledger(numbered), out, "transaction_features")
    ledger = sinks.read_back(spark, out, "transaction_features").select(*tables.LEDGER_SCHEMA.fieldNames())
    outputs["card_transactions"] = sinks.write_table(ledger, out, "card_transactions")
    outputs["model_predictions"] = sinks.write_empty(spark, tables.PREDICTION_SCHEMA, out, "model_predictions")
    outputs["fraud_alerts"] = sinks.write_empty(spark, tables.ALERT_SCHEMA, out, "fraud_alerts")

    stored = tables.ledger(spark, out)
    expected = expected_rows if expected_rows is not None else loadable.count()
    check = quality.verify_load(stored, expected)
    rows = int(check.collect()[0]["rows"])
    return IngestResult(status, rows, outputs)


def loaded_ledger(spark: SparkSession, result: IngestResult, out: str) -> DataFrame:
    """The loaded ledger with its derived features; empty when the job stopped."""
    if result.status == "FAIL":
        return spark.createDataFrame([], tables.LEDGER_SCHEMA).transform(ledger_with_features)
    columns = ledger_with_features(tables.ledger(spark, out)).columns
    return sinks.read_back(spark, out, "transaction_features").select(columns)
