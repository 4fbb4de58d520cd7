"""The whole flow from the raw feed to the dashboard export, as eight ordered stages.

1 validation, 2 cleaning, 3 features, 4 load, 5 rules, 6 supervised models,
7 anomaly detection, 8 dashboard export.  Each stage writes its outputs into
its own folder under ``out`` before the next starts and then drops a
completion marker.  Rules and supervised models both need only the loaded
ledger, so they run side by side.  A stage that raises is reported as failed; stages that
need its output are skipped, the others still run.

Rerunning with the same ``out`` resumes: stages with a marker are not run
again unless a stage that they read has run since, and the run time recorded on the first start is reused, so the tables
equal those of one clean run.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import ordering
from cardrisk.operators import prepare, quality
from cardrisk.plans import concurrent
from cardrisk.sources import sinks, tables
from cardrisk.sources.store import exists

STAGES = [
    (1, "validation", ()),
    (2, "cleaning", (1,)),
    (3, "features", (2,)),
    (4, "load", (3,)),
    (5, "rules", (4,)),
    (6, "supervised models", (4,)),
    (7, "anomaly detection", (4,)),
    (8, "dashboard export", (4,)),
]
# Stages in the same wave need only earlier waves and run side by side.
WAVES = [[1], [2], [3], [4], [5, 6], [7], [8]]
# Stages whose outputs a stage reads if they are there; it runs again when one of them has.
READS = {no: needs for no, _, needs in STAGES} | {7: (4, 5, 6), 8: (4, 5, 6, 7)}
MARKER = "stage_ok.parquet"


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end; a storage fault raises."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def _run_at(spark: SparkSession, out: str) -> dt.datetime:
    """The run time fixed on the first start of this run folder."""
    path = os.path.join(out, "run_info.parquet")
    if _complete(spark, path):
        return spark.read.parquet(path).collect()[0]["run_at"]
    run_at = dt.datetime.now().replace(microsecond=0)
    spark.createDataFrame([(run_at,)], "run_at timestamp_ntz").write.mode("overwrite").parquet(path)
    return run_at


def _token(spark: SparkSession, folder: str) -> str | None:
    """What names the stage's last complete run; null if it has none."""
    path = os.path.join(folder, MARKER)
    return spark.read.parquet(path).first()["token"] if _complete(spark, path) else None


def _mark(spark: SparkSession, folder: str, read: dict[str, str | None]) -> None:
    row = [(uuid.uuid4().hex, read)]
    spark.createDataFrame(row, "token string, read map<string,string>").write.mode("overwrite").parquet(os.path.join(folder, MARKER))


def run(
    spark: SparkSession,
    raw: DataFrame,
    out: str,
    catalog: DataFrame | None = None,
    stage_hook: Callable[[int], None] | None = None,
) -> DataFrame:
    """Run (or resume) the eight stages; returns stage_no, stage, status, seconds.

    Also writes ``run_summary`` with the failed stages and the exit status
    (0 when every stage is ok), and ``stage_errors``, empty when all is well.
    """
    from cardrisk.plans import detection, export, rule_scoring, training

    run_at = _run_at(spark, out)
    folder = {no: os.path.join(out, f"stage{no}") for no, _, _ in STAGES}
    catalog = catalog if catalog is not None else tables.default_rule_catalog(spark)

    def reads(no: int) -> dict[str, str | None]:
        return {str(k): _token(spark, folder[k]) for k in READS[no]}

    def done(no: int) -> bool:
        """Whether the stage is complete and has read what is there now."""
        return _token(spark, folder[no]) is not None and spark.read.parquet(os.path.join(folder[no], MARKER)).first()["read"] == reads(no)

    def ledger() -> DataFrame:
        return tables.ledger(spark, folder[4])

    def latest(name: str, schema, stages: list[int]) -> DataFrame:
        for no in stages:
            path = sinks.table_path(folder[no], name)
            if done(no) and _complete(spark, path):
                return tables.conform(spark.read.parquet(path), schema)
        return spark.createDataFrame([], schema)

    def validation():
        report = quality.quality_report(raw)
        sinks.write_table(report, folder[1], "quality_report")
        sinks.write_table(quality.extra_columns(raw), folder[1], "extra_columns")
        if quality.overall_status(report) == "FAIL":
            raise ValueError("raw feed failed validation")

    def cleaning():
        status = quality.overall_status(sinks.read_back(spark, folder[1], "quality_report"))
        sinks.write_table(prepare.clean_audit(raw, status=status), folder[2], "clean_audit")
        tagged = prepare.load_rule(tables.conform(raw, tables.RAW_SCHEMA).distinct())
        sinks.write_table(tagged, folder[2], "distinct_raw")
        tagged = sinks.read_back(spark, folder[2], "distinct_raw")
        sinks.write_table(tagged.where(F.col("failed_rule").isNotNull()), folder[2], "quarantine")
        loadable = tagged.where(F.col("failed_rule").isNull()).drop("failed_rule")
        numbered = ordering.with_row_number(loadable, list(S.RAW_REQUIRED), S.TXN_ID)
        sinks.write_table(numbered.select(S.TXN_ID, *S.RAW_REQUIRED), folder[2], "clean_transactions")

    def features():
        cleaned = sinks.read_back(spark, folder[2], "clean_transactions")
        sinks.write_table(prepare.to_ledger(cleaned), folder[3], "features")

    def load():
        feats = sinks.read_back(spark, folder[3], "features")
        sinks.write_table(feats.select(*tables.LEDGER_SCHEMA.fieldNames()), folder[4], "card_transactions")
        sinks.write_empty(spark, tables.PREDICTION_SCHEMA, folder[4], "model_predictions")
        sinks.write_empty(spark, tables.ALERT_SCHEMA, folder[4], "fraud_alerts")
        expected = sinks.read_back(spark, folder[3], "features").count()
        quality.verify_load(ledger(), expected)

    def rules():
        rule_scoring.run(spark, ledger(), catalog, latest("fraud_alerts", tables.ALERT_SCHEMA, [4]), folder[5], run_at)

    def supervised():
        training.run(spark, ledger(), folder[6], run_at, log_path=os.path.join(out, "experiment_log.parquet"))

    def anomaly():
        split_path = sinks.table_path(folder[6], "split")
        split_rows = spark.read.parquet(split_path) if done(6) else None
        detection.run(
            spark,
            ledger(),
            latest("fraud_alerts", tables.ALERT_SCHEMA, [5, 4]),
            latest("model_predictions", tables.PREDICTION_SCHEMA, [6, 4]),
            folder[7],
            run_at,
            split_rows=split_rows,
            log_path=os.path.join(out, "anomaly_log.parquet"),
        )

    def dashboard():
        export.run(
            spark,
            ledger(),
            latest("fraud_alerts", tables.ALERT_SCHEMA, [7, 5, 4]),
            latest("model_predictions", tables.PREDICTION_SCHEMA, [6, 4]),
            folder[8],
        )

    work = {1: validation, 2: cleaning, 3: features, 4: load, 5: rules, 6: supervised, 7: anomaly, 8: dashboard}
    status: dict[int, str] = {}
    seconds: dict[int, float] = {}
    errors: list[tuple[int, str]] = []
    needs = {no: deps for no, _, deps in STAGES}

    def stage(no: int):
        def go():
            start = time.perf_counter()
            try:
                if done(no):
                    return "ok", time.perf_counter() - start, None
                if stage_hook is not None:
                    stage_hook(no)
                before = reads(no)
                work[no]()
                _mark(spark, folder[no], before)
                return "ok", time.perf_counter() - start, None
            except Exception as exc:  # recorded; dependent stages are skipped
                return "failed", time.perf_counter() - start, f"{type(exc).__name__}: {exc}"

        return go

    for wave in WAVES:
        ready = [no for no in wave if all(status.get(d) == "ok" for d in needs[no])]
        for no in wave:
            if no not in ready:
                status[no], seconds[no] = "skipped", 0.0
        results = concurrent.run_all({str(no): stage(no) for no in ready}, workers=max(1, len(ready)))
        for no in ready:
            ok, value = results[str(no)]
            st, secs, err = value if ok else ("failed", 0.0, f"{type(value).__name__}: {value}")
            status[no], seconds[no] = st, max(0.0, secs)
            if err:
                errors.append((no, err))
    rows = [(no, name, status[no], seconds[no]) for no, name, _ in STAGES]
    result = spark.createDataFrame(rows, "stage_no int, stage string, status string, seconds double")
    failed = [name for no, name, _ in STAGES if status[no] != "ok"]
    summary = spark.createDataFrame(
        [(run_at, ",".join(failed), 0 if not failed else 1)], "run_at timestamp_ntz, not_ok_stages string, exit_status int"
    )
    sinks.write_table(summary, out, "run_summary")
    sinks.write_table(spark.createDataFrame(errors, "stage_no int, error string"), out, "stage_errors")
    return result
