"""Data-quality checks on the raw feed and audits of the stored tables.

The raw-feed report runs six checks in a fixed order and combines them into
an overall status.  Column checks read only the schema; everything else
comes from three aggregates: one pass for cell counts and amount checks,
one shuffle for duplicate rows, and one grouped count of labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import settings as S
from cardrisk.functions import columns as C

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_no", T.IntegerType()),
        T.StructField("check", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("fraction", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)

CHECK_NAMES = ["required_columns", "column_dtypes", "missing_values", "duplicate_rows", "amount_range", "target_labels"]


def _dtype_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def missing_cells(df: DataFrame) -> list:
    """Per-column count of NULL (and NaN, for floating columns) cells, as aggregate expressions."""
    out = []
    for f in df.schema.fields:
        cond = F.col(f.name).isNull()
        if _is_float(f.dataType):
            cond = cond | F.isnan(F.col(f.name))
        out.append(C.count_if(cond).alias(f"_miss_{f.name}"))
    return out


def duplicate_counts(df: DataFrame, label: str | None = S.RAW_LABEL) -> DataFrame:
    """One row: rows, distinct rows, surplus copies and surplus copies with label 1.

    Grouping on every column treats NULL = NULL and NaN = NaN.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    pos = (F.expr(f"try_cast(`{label}` as double)") == 1) if label and label in df.columns else F.lit(False)
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("surplus"),
        F.coalesce(F.sum(F.when(pos, F.col("_c") - 1)), F.lit(0)).cast("bigint").alias("surplus_positive"),
        F.coalesce(F.sum(F.when(pos, F.col("_c"))), F.lit(0)).cast("bigint").alias("positive_rows"),
        C.count_if(pos).alias("positive_distinct"),
    )


def _frac(n, d):
    return None if not d else round(n / d, 6)


def check_columns(raw: DataFrame, required: Sequence[str] = S.RAW_REQUIRED) -> tuple:
    """(status, n, fraction, detail): required columns absent from the input; FAIL if any.

    Extra columns are allowed; :func:`extra_columns` lists them.  Reading the schema runs no job.
    """
    absent = [c for c in required if c not in raw.columns]
    return ("FAIL" if absent else "PASS", len(absent), None, ",".join(absent))


def extra_columns(raw: DataFrame, required: Sequence[str] = S.RAW_REQUIRED) -> DataFrame:
    """(column, dtype) of each column beyond the required ones, in column order."""
    rows = [(name, dtype) for name, dtype in raw.dtypes if name not in required]
    return raw.sparkSession.createDataFrame(rows, "column string, dtype string")


def check_dtypes(raw: DataFrame, required: Sequence[str] = S.RAW_REQUIRED) -> tuple:
    """Required columns whose type is not numeric; FAIL if any."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    bad = [c for c in required if c in fields and not isinstance(fields[c], T.NumericType)]
    return ("FAIL" if bad else "PASS", len(bad), None, ",".join(bad))


def _cell_counts(raw: DataFrame, amount: str) -> dict:
    fields = {f.name: f.dataType for f in raw.schema.fields}
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_rows"), *missing_cells(raw)]
    if amount in fields:
        bad = C.is_missing(amount, _dtype_name(fields[amount])) | (F.expr(f"try_cast(`{amount}` as double)") < 0)
        aggs.append(C.count_if(bad).alias("_bad_amount"))
    return raw.agg(*aggs).collect()[0].asDict()


def check_missing(raw: DataFrame, counts: dict | None = None) -> tuple:
    """Missing (NULL or NaN) cells, their share of all cells and 'name=count' per column; WARN if any."""
    counts = counts or _cell_counts(raw, S.RAW_AMOUNT)
    per_col = [(c, int(counts[f"_miss_{c}"])) for c in raw.columns]
    n = sum(v for _, v in per_col)
    return ("WARN" if n else "PASS", n, _frac(n, counts["_rows"] * len(raw.columns)), ",".join(f"{c}={v}" for c, v in per_col if v))


def check_duplicates(raw: DataFrame, rows: int | None = None, label: str = S.RAW_LABEL) -> tuple:
    """Surplus full-row copies and their share of rows; WARN if any."""
    d = duplicate_counts(raw, label if label in raw.columns else None).collect()[0]
    n = int(d["surplus"])
    return ("WARN" if n else "PASS", n, _frac(n, rows if rows is not None else int(d["rows"])), None)


def check_amounts(raw: DataFrame, counts: dict | None = None, amount: str = S.RAW_AMOUNT) -> tuple:
    """Missing or negative amounts; FAIL if any (and FAIL when the column is absent)."""
    if amount not in raw.columns:
        return ("FAIL", None, None, f"{amount} absent")
    counts = counts or _cell_counts(raw, amount)
    n = int(counts["_bad_amount"])
    return ("FAIL" if n else "PASS", n, None, None)


def label_counts(raw: DataFrame, label: str = S.RAW_LABEL) -> list[tuple]:
    """(label, rows) for each non-NULL label, ascending; one row per distinct label."""
    rows = raw.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(label).collect()
    return [(r[0], int(r[1])) for r in rows]


def check_labels(raw: DataFrame, counts: list[tuple] | None = None, label: str = S.RAW_LABEL) -> tuple:
    """Distinct non-NULL labels, ascending; FAIL unless all are 0 or 1."""
    if label not in raw.columns:
        return ("FAIL", None, None, f"{label} absent")
    counts = counts if counts is not None else label_counts(raw, label)
    labels = [v for v, _ in counts]
    return ("PASS" if all(v in (0, 1) for v in labels) else "FAIL", len(labels), None, ",".join(_fmt(v) for v in labels))


def combine_status(statuses: Sequence[str], warn_masks_fail: bool = True) -> str:
    """PASS when all pass; otherwise WARN if any warns, else FAIL (a WARN hides a FAIL).

    With ``warn_masks_fail`` False, a FAIL outranks a WARN.
    """
    if all(s == "PASS" for s in statuses):
        return "PASS"
    if warn_masks_fail:
        return "WARN" if "WARN" in statuses else "FAIL"
    return "FAIL" if "FAIL" in statuses else "WARN"


def quality_report(
    raw: DataFrame,
    required: Sequence[str] = S.RAW_REQUIRED,
    amount: str = S.RAW_AMOUNT,
    label: str = S.RAW_LABEL,
    warn_masks_fail: bool = True,
) -> DataFrame:
    """The six raw-feed checks and the overall status, one row per check.

    Three jobs: one pass for cell counts and amounts, one shuffle for
    duplicate rows, one grouped count of labels.  ``warn_masks_fail`` keeps
    the established combination rule (see :func:`combine_status`).
    """
    spark = raw.sparkSession
    counts = _cell_counts(raw, amount)
    rows = int(counts["_rows"])
    if rows == 0:
        return spark.createDataFrame([(7, "overall", "FAIL", 0, None, "empty input")], REPORT_SCHEMA)
    labels = label_counts(raw, label) if label in raw.columns else []
    checks = [
        check_columns(raw, required),
        check_dtypes(raw, required),
        check_missing(raw, counts),
        check_duplicates(raw, rows, label),
        check_amounts(raw, counts, amount),
        check_labels(raw, labels, label),
    ]
    overall = combine_status([c[0] for c in checks], warn_masks_fail)
    positives = sum(n for v, n in labels if v == 1)
    out = [(i + 1, CHECK_NAMES[i], *c) for i, c in enumerate(checks)]
    out.append((7, "overall", overall, rows, _frac(positives, rows), ",".join(f"{_fmt(v)}={n}" for v, n in labels)))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def _fmt(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def overall_status(report: DataFrame) -> str:
    return report.where(F.col("check_no") == 7).select("status").collect()[0][0]


# Stored-table checks.


def verify_load(ledger: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Rows, positives and amount range of the stored ledger; raises if rows differ from expected."""
    r = ledger.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        C.count_if(F.col(S.LABEL) == 1).alias("positives"),
        F.min(S.AMOUNT).cast("decimal(18,2)").alias("min_amount"),
        F.max(S.AMOUNT).cast("decimal(18,2)").alias("max_amount"),
    )
    if expected_rows is not None:
        got = r.collect()[0]["rows"]
        if got != expected_rows:
            raise ValueError(f"loaded row count {got} differs from expected {expected_rows}")
    return r


def table_counts(ledger: DataFrame, predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    return (
        ledger.agg(F.count(F.lit(1)).cast("bigint").alias("transactions"))
        .crossJoin(predictions.agg(F.count(F.lit(1)).cast("bigint").alias("predictions")))
        .crossJoin(alerts.agg(F.count(F.lit(1)).cast("bigint").alias("alerts")))
    )


def class_distribution(ledger: DataFrame) -> DataFrame:
    g = ledger.groupBy(S.LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return g.select(
        F.col(S.LABEL).cast("int").alias(S.LABEL),
        "n",
        C.round_half_away(C.pct("n", F.sum("n").over(Window.partitionBy())), 4).alias("share_pct"),
    )


def constraint_sanity(ledger: DataFrame) -> DataFrame:
    lab = F.col(S.LABEL)
    return ledger.agg(
        C.count_if(F.col(S.AMOUNT) < 0).alias("bad_amounts"),
        C.count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("bad_labels"),
        C.count_if(F.col(S.TXN_ID).isNull()).alias("null_ids"),
    )


def day_coverage(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(C.day_index().alias(S.DAY_INDEX)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(S.TXN_TIME).cast("double").alias("first_second"),
        F.max(S.TXN_TIME).cast("double").alias("last_second"),
    )


def amount_range_by_class(ledger: DataFrame) -> DataFrame:
    from cardrisk.operators.analytics import amount_profile

    p = amount_profile(ledger, [0.5], ["median_amount"])
    return p.select(F.col(S.LABEL).cast("int").alias(S.LABEL), "n", "min_amount", "median_amount", "max_amount")


def _any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def constraint_violations(
    ledger: DataFrame,
    predictions: DataFrame,
    alerts: DataFrame,
    allowed_days: Sequence[int] = (0, 1),
    statuses: Sequence[str] = S.ALERT_STATUSES,
) -> DataFrame:
    """Offending rows per (table, rule) for keys, references, NULLs, lengths and value sets.

    Key uniqueness is a distinct count (a distributed two-phase aggregate);
    references are left-anti joins against the ledger's ids.
    """
    ids = ledger.select(S.TXN_ID).where(F.col(S.TXN_ID).isNotNull()).distinct()
    lab = F.col(S.LABEL)
    led = ledger.agg(
        (F.count(F.lit(1)) - F.countDistinct(S.TXN_ID)).cast("bigint").alias("pk_unique"),
        C.count_if(F.col(S.TXN_ID).isNull() | F.col(S.TXN_TIME).isNull() | F.col(S.AMOUNT).isNull() | lab.isNull()).alias("not_null"),
        C.count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("class_binary"),
        C.count_if(F.col(S.AMOUNT) < 0).alias("amount_nonnegative"),
        C.count_if(F.col(S.TXN_TIME).isNotNull() & ~C.day_index().isin(*[int(d) for d in allowed_days])).alias("day_allowed"),
    )

    def fk(df: DataFrame) -> DataFrame:
        return df.where(F.col(S.TXN_ID).isNotNull()).join(ids, S.TXN_ID, "left_anti").agg(
            F.count(F.lit(1)).cast("bigint").alias("fk_transaction")
        )

    pl = F.col("predicted_label")
    pred = predictions.agg(
        (F.count(F.lit(1)) - F.countDistinct("prediction_id")).cast("bigint").alias("pk_unique"),
        C.count_if(_any_null(predictions.columns)).alias("not_null"),
        C.count_if(F.char_length("model_name") > 100).alias("model_name_length"),
        C.count_if(F.char_length("split") > 20).alias("split_length"),
        C.count_if(pl.isNotNull() & ~pl.isin(0, 1)).alias("label_binary"),
    ).crossJoin(fk(predictions))
    st = F.col("alert_status")
    al = alerts.agg(
        (F.count(F.lit(1)) - F.countDistinct("alert_id")).cast("bigint").alias("pk_unique"),
        C.count_if(_any_null([c for c in alerts.columns if c != "alert_type"])).alias("not_null"),
        C.count_if(F.char_length("alert_source") > 50).alias("alert_source_length"),
        C.count_if(F.char_length("alert_type") > 100).alias("alert_type_length"),
        C.count_if(st.isNotNull() & ~st.isin(*statuses)).alias("status_allowed"),
    ).crossJoin(fk(alerts))

    def long(df: DataFrame, table: str, order: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in order])
            ).alias("v")
        ).select("v.*")

    return (
        long(led, "card_transactions", ["pk_unique", "not_null", "class_binary", "amount_nonnegative", "day_allowed"])
        .unionByName(long(pred, "model_predictions", ["pk_unique", "fk_transaction", "not_null", "model_name_length", "split_length", "label_binary"]))
        .unionByName(long(al, "fraud_alerts", ["pk_unique", "fk_transaction", "not_null", "alert_source_length", "alert_type_length", "status_allowed"]))
    )


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
