"""Ledger preparation: derived features and the global time gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.functions import ordering


def build_features(ledger: DataFrame, time_col: str = S.TXN_TIME, amount_col: str = S.AMOUNT) -> DataFrame:
    """Keep every input column and add hour_of_day (fractional), day_index and amount_log. No scaling."""
    return ledger.withColumns(
        {
            S.HOUR_OF_DAY: C.hour_of_day(time_col),
            S.DAY_INDEX: C.day_index(time_col),
            S.AMOUNT_LOG: C.amount_log(amount_col),
        }
    )


def with_gap(
    ledger: DataFrame,
    name: str = "gap_sec",
    time_col: str = S.TXN_TIME,
    id_col: str = S.TXN_ID,
    rows: int | None = None,
) -> DataFrame:
    """Add seconds since the previous transaction in (time, id) order; NULL for the first row.

    Uses the bucketed global order, so no window holds the whole table.
    """
    prev = ordering.with_previous(ledger, [time_col, id_col], time_col, "_prev_time")
    return prev.withColumn(name, F.col(time_col) - F.col("_prev_time")).drop("_prev_time")


def time_gaps(ledger: DataFrame) -> DataFrame:
    """transaction_id, transaction_time, gap_sec for every ledger row."""
    base = ledger.select(S.TXN_ID, S.TXN_TIME)
    return with_gap(base).select(S.TXN_ID, S.TXN_TIME, F.col("gap_sec").cast("double"))


def time_features(df: DataFrame, time_col: str = S.TXN_TIME) -> DataFrame:
    """Add hour_of_day = (t mod 86400) / 3600 (fractional, never negative) and day_index = floor(t / 86400)."""
    return df.withColumns({S.HOUR_OF_DAY: C.hour_of_day(time_col), S.DAY_INDEX: C.day_index(time_col)})


def amount_features(df: DataFrame, amount_col: str = S.AMOUNT) -> DataFrame:
    """Add amount_log = ln(1 + amount)."""
    return df.withColumn(S.AMOUNT_LOG, C.amount_log(amount_col))


def deduplicate(raw: DataFrame) -> DataFrame:
    """Distinct raw rows: rows equal in every column (NULL = NULL, NaN = NaN) count once."""
    return raw.distinct()


def assign_ids(rows: DataFrame, order: list[str] | None = None, name: str = S.TXN_ID) -> DataFrame:
    """Dense ids 1..N in ascending ``order`` (default: the raw columns), as the first column."""
    order = order or list(S.RAW_REQUIRED)
    numbered = ordering.with_row_number(rows, order, name)
    return numbered.select(name, *[c for c in rows.columns])


def _raw_order() -> list[str]:
    """Ascending Time, V1..V28, Amount, Class (NULL first, NaN after every number)."""
    return list(S.RAW_REQUIRED)


def clean_transactions(raw: DataFrame, drop_duplicates: bool = True, check: bool = True) -> DataFrame:
    """Drop full-row copies and number the remaining rows 1..N in raw column order.

    Raises ValueError when the quality report's overall status is FAIL.
    """
    from cardrisk.operators import quality
    from cardrisk.sources.tables import RAW_SCHEMA, conform

    if check:
        status = quality.overall_status(quality.quality_report(raw))
        if status == "FAIL":
            raise ValueError("raw feed failed validation; fix the input before cleaning")
    rows = conform(raw, RAW_SCHEMA)
    if drop_duplicates:
        rows = rows.distinct()
    numbered = ordering.with_row_number(rows, _raw_order(), S.TXN_ID)
    return numbered.select(S.TXN_ID, *S.RAW_REQUIRED)


def clean_audit(raw: DataFrame, drop_duplicates: bool = True, status: str | None = None) -> DataFrame:
    """One row describing what cleaning does: rows in and out, copies dropped, positives before and after.

    ``status`` is the quality report's overall status when the caller already has it.
    """
    from cardrisk.operators import quality
    from cardrisk.sources.tables import RAW_SCHEMA, conform

    if status is None:
        status = quality.overall_status(quality.quality_report(raw))
    rows = conform(raw, RAW_SCHEMA)
    d = quality.duplicate_counts(rows, S.RAW_LABEL)
    spark = raw.sparkSession
    st = spark.createDataFrame([(status,)], "validation_status string")
    if drop_duplicates:
        out = d.select(
            F.col("rows").alias("input_rows"),
            F.col("surplus").alias("dropped_duplicates"),
            F.col("surplus_positive").alias("dropped_duplicate_fraud_rows"),
            F.col("distinct_rows").alias("output_rows"),
            F.col("positive_rows").alias("fraud_rows_before"),
            F.col("positive_distinct").alias("fraud_rows_after"),
        )
    else:
        out = d.select(
            F.col("rows").alias("input_rows"),
            F.lit(0).cast("bigint").alias("dropped_duplicates"),
            F.lit(0).cast("bigint").alias("dropped_duplicate_fraud_rows"),
            F.col("rows").alias("output_rows"),
            F.col("positive_rows").alias("fraud_rows_before"),
            F.col("positive_rows").alias("fraud_rows_after"),
        )
    return out.crossJoin(st).select(
        "input_rows",
        "validation_status",
        "dropped_duplicates",
        "dropped_duplicate_fraud_rows",
        "output_rows",
        "fraud_rows_before",
        "fraud_rows_after",
    )


def load_rule(rows: DataFrame) -> DataFrame:
    """Tag each distinct raw row with the first loading rule it breaks (NULL when it loads)."""
    amt, lab = F.col(S.RAW_AMOUNT), F.col(S.RAW_LABEL)
    reason = (
        F.when(F.col(S.RAW_TIME).isNull(), "time_missing")
        .when(amt.isNull() | F.isnan(amt), "amount_missing")
        .when(amt < 0, "amount_negative")
        .when(lab.isNull() | ~lab.isin(0, 1), "label_not_binary")
    )
    return rows.withColumn("failed_rule", reason)


def to_ledger(numbered: DataFrame) -> DataFrame:
    """Stored ledger columns from numbered raw rows: renamed, amount rounded to cents, features added."""
    t = F.col(S.RAW_TIME)
    return numbered.select(
        F.col(S.TXN_ID).cast("bigint"),
        t.alias(S.TXN_TIME),
        *[F.col(r).alias(c) for r, c in zip(S.RAW_COMPONENTS, S.COMPONENTS)],
        F.round(F.col(S.RAW_AMOUNT), 2).cast("decimal(18,2)").alias(S.AMOUNT),
        F.col(S.RAW_LABEL).cast("int").alias(S.LABEL),
        C.hour_of_day(t).alias(S.HOUR_OF_DAY),
        C.day_index(t).alias(S.DAY_INDEX),
        C.amount_log(F.col(S.RAW_AMOUNT)).alias(S.AMOUNT_LOG),
    )
