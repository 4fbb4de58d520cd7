"""Every named query as a function of (spark, folder).

``folder`` holds the stored tables (``card_transactions``, ``raw_transactions``,
``fraud_alerts``, ``model_predictions``, ``anomaly_scores``, ``rule_catalog``),
one Parquet dataset each.  Each function reads what it needs, runs one
operator with its default parameters and returns the result DataFrame.
Jobs write their tables into a new folder under the session's checkpoint
directory and return their headline result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import columns as C
from cardrisk.operators import alert_status as AS
from cardrisk.operators import analytics as A
from cardrisk.operators import anomaly as AN
from cardrisk.operators import drift as D
from cardrisk.operators import evaluation as E
from cardrisk.operators import lookalikes as L
from cardrisk.operators import models as M
from cardrisk.operators import prepare as P
from cardrisk.operators import quality as DQ
from cardrisk.operators import rules as R
from cardrisk.operators import scorecard as SC
from cardrisk.operators import stats as ST
from cardrisk.operators import views as V
from cardrisk.session import log_folder, store_folder, work_folder
from cardrisk.sources import tables as T
from cardrisk.sources.store import TableStore, is_store


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _run_id() -> str:
    """Tells runs apart that start in the same second."""
    return uuid.uuid4().hex[:12]


def _store(spark, folder, job) -> TableStore:
    """``folder`` if it is a store itself; else the one that the job keeps for it, which starts from its tables."""
    return TableStore(spark, folder) if is_store(spark, folder) else TableStore(spark, store_folder(spark, job, folder), base=folder)


def _ledger(spark, folder):
    return T.ledger(spark, folder)


def _pairs(spark, folder):
    return E.stored_pairs(T.predictions(spark, folder), _ledger(spark, folder))


def _write_all(spark, tables: dict, out: str) -> list[tuple[str, int]]:
    """Write named results side by side and return (name, rows) in order; raises on a failure."""
    from cardrisk.plans import concurrent
    from cardrisk.sources import sinks

    def task(name, df):
        def go():
            sinks.write_table(df, out, name)
            return sinks.read_back(spark, out, name).count()

        return go

    done = concurrent.run_all({name: task(name, df) for name, df in tables.items()})
    for name, (ok, value) in done.items():
        if not ok:
            raise RuntimeError(f"writing {name} failed") from value
    return [(name, int(done[name][1])) for name in tables]


# Exploratory queries.


def fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.fraud_rate(_ledger(spark, folder))


def amount_distribution(spark, folder):
    return A.amount_distribution(_ledger(spark, folder))


def band_lift(spark, folder):
    return A.band_lift(_ledger(spark, folder))


def daily_rate(spark, folder):
    return A.daily_rate(_ledger(spark, folder))


def gap_stats(spark, folder):
    return A.gap_stats(_ledger(spark, folder))


def amount_ntile_rate(spark, folder):
    return A.amount_ntile_rate(_ledger(spark, folder))


def feature_separation(spark, folder):
    return A.feature_separation(_ledger(spark, folder))


def largest_fraud(spark, folder):
    return A.largest_fraud(_ledger(spark, folder))


def largest_legit(spark, folder):
    return A.largest_legit(_ledger(spark, folder))


def activity_density(spark, folder):
    return A.activity_density(_ledger(spark, folder))


def amount_extremes(spark, folder):
    return A.amount_extremes(_ledger(spark, folder))


def log_amount_skew(spark, folder):
    return A.log_amount_skew(_ledger(spark, folder))


def shortest_gaps(spark, folder):
    return A.shortest_gaps(_ledger(spark, folder))


# Investigation queries.


def high_value_baseline(spark, folder):
    return A.high_value_baseline(_ledger(spark, folder))


def precision_ladder(spark, folder):
    return A.precision_ladder(_ledger(spark, folder))


def suspicious_hours(spark, folder):
    return A.suspicious_hours(_ledger(spark, folder))


def rapid_summary(spark, folder):
    return A.rapid_summary(_ledger(spark, folder))


def fraud_proximity(spark, folder):
    return A.fraud_proximity(_ledger(spark, folder))


def legit_outliers(spark, folder):
    return A.legit_outliers(_ledger(spark, folder))


def fraud_amount_bands(spark, folder):
    return A.fraud_amount_bands(_ledger(spark, folder))


def model_worklist(spark, folder):
    return A.model_worklist(T.predictions(spark, folder), _ledger(spark, folder))


def alert_queue(spark, folder):
    return A.alert_queue(T.alerts(spark, folder))


def operating_point(spark, folder):
    return A.operating_point(_ledger(spark, folder))


# Validation and audits.


def quality_report(spark, folder):
    return DQ.quality_report(T.raw_feed(spark, folder))


def clean_transactions(spark, folder):
    return P.clean_transactions(T.raw_feed(spark, folder))


def clean_audit(spark, folder):
    return P.clean_audit(T.raw_feed(spark, folder))


def verify_load(spark, folder):
    return DQ.verify_load(_ledger(spark, folder))


def table_counts(spark, folder):
    return DQ.table_counts(_ledger(spark, folder), T.predictions(spark, folder), T.alerts(spark, folder))


def class_distribution(spark, folder):
    return DQ.class_distribution(_ledger(spark, folder))


def constraint_sanity(spark, folder):
    return DQ.constraint_sanity(_ledger(spark, folder))


def day_coverage(spark, folder):
    return DQ.day_coverage(_ledger(spark, folder))


def amount_range_by_class(spark, folder):
    return DQ.amount_range_by_class(_ledger(spark, folder))


def constraint_violations(spark, folder):
    return DQ.constraint_violations(_ledger(spark, folder), T.predictions(spark, folder), T.alerts(spark, folder))


# Features and rules.


def build_features(spark, folder):
    return P.build_features(_ledger(spark, folder))


def time_gaps(spark, folder):
    return P.time_gaps(_ledger(spark, folder))


def _flagged(spark, folder):
    rules = R.load_rules(T.rule_catalog(spark, folder))
    led = _ledger(spark, folder).select(S.TXN_ID, S.TXN_TIME, S.AMOUNT, S.LABEL)
    return R.flag(led, rules), rules


def rule_thresholds(spark, folder):
    return R.rule_thresholds(_ledger(spark, folder))


def approx_rule_thresholds(spark, folder):
    return R.approx_rule_thresholds(_ledger(spark, folder))


def rule_risk(spark, folder):
    flagged, rules = _flagged(spark, folder)
    return R.rule_risk(flagged, rules)


def rule_alerts(spark, folder):
    flagged, rules = _flagged(spark, folder)
    return R.rule_alerts(flagged, rules).drop("rule_order")


def rule_evaluation(spark, folder):
    flagged, rules = _flagged(spark, folder)
    return R.rule_evaluation(flagged, rules)


def describe_columns(spark, folder):
    return ST.describe_columns(_ledger(spark, folder), rule_risk(spark, folder))


# Monitoring views and dashboard figures.


def _views(spark, folder):
    return V.build_views(_ledger(spark, folder), T.alerts(spark, folder), T.predictions(spark, folder))


def vw_transaction_monitoring(spark, folder):
    return V.vw_transaction_monitoring(_ledger(spark, folder), T.alerts(spark, folder), T.predictions(spark, folder))


def vw_alert_overview(spark, folder):
    return V.vw_alert_overview(T.alerts(spark, folder))


def vw_class_overview(spark, folder):
    return V.vw_class_overview(_ledger(spark, folder))


def vw_hourly_analysis(spark, folder):
    return V.vw_hourly_analysis(_ledger(spark, folder))


def vw_amount_buckets(spark, folder):
    return V.vw_amount_buckets(_ledger(spark, folder))


def vw_model_test_confusion(spark, folder):
    return V.vw_model_test_confusion(T.predictions(spark, folder), _ledger(spark, folder))


def vw_alert_risk_buckets(spark, folder):
    return V.vw_alert_risk_buckets(T.alerts(spark, folder))


def kpi_class(spark, folder):
    return V.kpi_class(vw_class_overview(spark, folder))


def kpi_hourly(spark, folder):
    return V.kpi_hourly(vw_hourly_analysis(spark, folder))


def kpi_models(spark, folder):
    return V.kpi_models(vw_model_test_confusion(spark, folder))


def kpi_alerts(spark, folder):
    return V.kpi_alerts(vw_alert_overview(spark, folder), vw_alert_risk_buckets(spark, folder))


def alert_load_by_hour(spark, folder):
    return V.alert_load_by_hour(T.alerts(spark, folder), _ledger(spark, folder))


def detector_agreement_by_hour(spark, folder):
    return V.detector_agreement_by_hour(T.alerts(spark, folder), _ledger(spark, folder))


def alert_worklist(spark, folder):
    return V.alert_worklist(vw_transaction_monitoring(spark, folder))


# The life of alerts.


def alert_status_flow(spark, folder):
    return AS.status_flow(T.status_changes(spark, folder))


def alert_handling_times(spark, folder):
    return AS.handling_times(T.alerts(spark, folder), T.status_changes(spark, folder))


def alert_backlog(spark, folder):
    return AS.backlog(T.alerts(spark, folder), T.status_changes(spark, folder))


# Statistics.


def feed_drift(spark, folder):
    return D.feed_drift(_ledger(spark, folder), T.raw_feed(spark, folder))


def imbalance_summary(spark, folder):
    return ST.imbalance_summary(_ledger(spark, folder))


def amount_stats(spark, folder):
    return ST.amount_stats(_ledger(spark, folder))


def cohens_d_ranking(spark, folder):
    return ST.cohens_d_ranking(_ledger(spark, folder))


def time_patterns(spark, folder):
    return ST.time_patterns(_ledger(spark, folder))


def mann_whitney(spark, folder):
    return ST.mann_whitney(_ledger(spark, folder))


def class_histogram(spark, folder):
    return ST.class_histogram(_ledger(spark, folder))


def box_stats(spark, folder):
    return ST.box_stats(_ledger(spark, folder))


def quantile_bin_rate(spark, folder):
    return ST.quantile_bin_rate(_ledger(spark, folder))


def feature_correlation(spark, folder):
    return ST.feature_correlation(_ledger(spark, folder))


def run_profile(spark, folder):
    """Writes every profile table under a new folder; returns (result_name, rows)."""
    out = work_folder(spark, "run_profile")
    results = ST.run_profile(_ledger(spark, folder))
    rows = _write_all(spark, results, out)
    return spark.createDataFrame(rows, "result_name string, rows bigint")


# Evaluation of stored predictions.


def threshold_table(spark, folder):
    return E.threshold_table(_pairs(spark, folder))


def best_threshold(spark, folder):
    return E.best_threshold(E.threshold_table(_pairs(spark, folder)))


def confusion(spark, folder):
    return E.confusion(_pairs(spark, folder), 0.5)


def model_metrics(spark, folder):
    return E.model_metrics(_pairs(spark, folder))


def average_precision(spark, folder):
    return E.average_precision(_pairs(spark, folder))


def probability_calibration(spark, folder):
    return E.probability_calibration(T.predictions(spark, folder), _ledger(spark, folder))


def pr_curve_area(spark, folder):
    return E.pr_curve_area(_pairs(spark, folder))


def roc_auc(spark, folder):
    return E.roc_auc(_pairs(spark, folder))


def pr_curve(spark, folder):
    return E.pr_curve(_pairs(spark, folder))


def roc_curve(spark, folder):
    return E.roc_curve(_pairs(spark, folder))


def experiment_log(spark, folder):
    """Adds this run's records to the log under the checkpoint folder and returns them."""
    from cardrisk.functions import quantiles as Q
    from cardrisk.sources import sinks

    pairs = Q.materialize(E.reduced(_pairs(spark, folder)))
    now = _now()
    return spark.read.parquet(sinks.log_run(E.experiment_records(pairs, pairs, now), log_folder(spark, "experiment_log"), now, _run_id()))


def evaluation_report(spark, folder):
    """Writes curves, sweeps, metrics and confusion rows; returns (table_name, rows)."""
    out = work_folder(spark, "evaluation_report")
    rows = _write_all(spark, E.evaluation_tables(_pairs(spark, folder)), out)
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# Anomaly scores and detectors.


def anomaly_risk(spark, folder):
    return AN.anomaly_risk(T.anomaly_scores(spark, folder), _ledger(spark, folder))


def flag_top_fraction(spark, folder):
    scored = AN.anomaly_risk(T.anomaly_scores(spark, folder), _ledger(spark, folder))
    return AN.flag_top_fraction(scored).select(S.TXN_ID, "risk_score", S.LABEL)


def top_k_sweep(spark, folder):
    risk = AN.with_risk(T.anomaly_scores(spark, folder)).select(S.TXN_ID, "risk_score")
    scored = risk.join(_ledger(spark, folder).select(S.TXN_ID, S.LABEL), S.TXN_ID)
    return AN.top_k_sweep(scored)


def detector_overlap(spark, folder):
    flags = AN.detector_overlap_flags(T.anomaly_scores(spark, folder), T.predictions(spark, folder), _ledger(spark, folder))
    out = work_folder(spark, "detector_overlap")
    _write_all(spark, {"detector_overlap_ids": AN.overlap_categories(flags)}, out)
    return AN.detector_overlap(flags)


def fraud_lookalikes(spark, folder):
    return L.fraud_lookalikes(_ledger(spark, folder))


def detector_scorecard(spark, folder):
    return SC.detector_scorecard(_ledger(spark, folder), T.rule_catalog(spark, folder), T.anomaly_scores(spark, folder), T.predictions(spark, folder))


def anomaly_log(spark, folder):
    """Adds one run record to the log under the checkpoint folder and returns this run's."""
    from cardrisk.sources import sinks

    now = _now()
    rec = AN.anomaly_log_record(T.anomaly_scores(spark, folder), T.predictions(spark, folder), _ledger(spark, folder), now)
    return spark.read.parquet(sinks.log_run(rec, log_folder(spark, "anomaly_log"), now, _run_id()))


def replace_source_alerts(spark, folder):
    risk = AN.with_risk(T.anomaly_scores(spark, folder))
    new = AN.anomaly_alerts(AN.flag_top_fraction(risk))
    return AN.replace_source_alerts(T.alerts(spark, folder), new, _now())


def isolation_forest_fit(spark, folder):
    """Fits on all complete ledger rows, saves the node table and scores every row."""
    from cardrisk.sources import sinks

    out = work_folder(spark, "isolation_forest_fit")
    feats = AN.model_features(_ledger(spark, folder))
    fit = feats.where(C.all_present(S.MODEL_FEATURES))
    nodes, psi = AN.fit_isolation_forest(fit, S.MODEL_FEATURES)
    path = sinks.write_table(nodes, out, "isolation_forest_nodes")
    return AN.score_isolation_forest(feats, spark.read.parquet(path), psi, S.MODEL_FEATURES)


# Supervised models.


def stratified_split(spark, folder):
    return M.stratified_split(_ledger(spark, folder).select(S.TXN_ID, S.LABEL)).select(S.TXN_ID, "split", S.LABEL)


def standard_scale(spark, folder):
    return M.fit_scaler(AN.model_features(_ledger(spark, folder)))


def balanced_weights(spark, folder):
    return M.class_weights(_ledger(spark, folder))


def logistic_regression_fit(spark, folder):
    from cardrisk.plans import training

    return training.fitted_scores(spark, _ledger(spark, folder), S.LOGISTIC)


def random_forest_fit(spark, folder):
    from cardrisk.plans import training

    return training.fitted_scores(spark, _ledger(spark, folder), S.FOREST)


# Jobs.


def ingest_transactions_job(spark, folder):
    from cardrisk.plans import ingest

    out = work_folder(spark, "ingest_transactions_job")
    result = ingest.run(spark, T.raw_feed(spark, folder), out)
    return ingest.loaded_ledger(spark, result, out)


def rule_scoring_job(spark, folder):
    from cardrisk.plans import rule_scoring

    out = work_folder(spark, "rule_scoring_job")
    return rule_scoring.run(spark, _ledger(spark, folder), T.rule_catalog(spark, folder), T.alerts(spark, folder), out, _now())


def supervised_training_job(spark, folder):
    from cardrisk.plans import training

    out = work_folder(spark, "supervised_training_job")
    return training.run(spark, _ledger(spark, folder), out, _now())


def anomaly_detection_job(spark, folder):
    from cardrisk.plans import detection

    out = work_folder(spark, "anomaly_detection_job")
    return detection.run(spark, _ledger(spark, folder), T.alerts(spark, folder), T.predictions(spark, folder), out, _now())


def dashboard_export_job(spark, folder):
    """Exports the views into the job's store, where ``latest_export`` finds them."""
    from cardrisk.plans import export

    store = _store(spark, folder, "dashboard_export_job")
    result, exports = export.to_store(spark, store, _ledger(spark, folder), T.alerts(spark, folder), T.predictions(spark, folder))
    store.publish(exports=exports)
    return result


def latest_export(spark, folder, job="dashboard_export_job"):
    """(view_name, path): where the latest export of ``job`` for the tables of ``folder`` lies."""
    return spark.createDataFrame(sorted(_store(spark, folder, job).exports().items()), "view_name string, path string")


def monitoring_refresh_job(spark, folder):
    """Adds to the job's store what is flagged now and not stored yet; a second run adds nothing."""
    from cardrisk.plans import monitoring

    store = _store(spark, folder, "monitoring_refresh_job")
    return monitoring.run(spark, store, work_folder(spark, "monitoring_refresh_job"), log_folder(spark, "monitoring_refresh_log"), _now(), _run_id())


def alert_status_sync_job(spark, folder):
    """Replaces the alerts of the job's store by those with their latest status, and writes the rejected changes beside them."""
    store = _store(spark, folder, "alert_status_sync_job")
    alerts = T.conform(spark.read.parquet(store.path("fraud_alerts")), T.ALERT_SCHEMA)
    changes = T.status_changes(spark, store.base or folder)
    store.publish({"fraud_alerts": AS.apply_changes(alerts, changes), "rejected_status_changes": AS.rejected_changes(alerts, changes)})
    return spark.read.parquet(store.path("fraud_alerts"))


def feed_scoring_job(spark, folder):
    """Fits and saves the classifiers on the ledger, then scores the raw feed with what was saved."""
    from cardrisk.plans import scoring, training

    trained, now = work_folder(spark, "feed_scoring_models"), _now()
    training.run(spark, _ledger(spark, folder), trained, now)
    return scoring.run(spark, T.raw_feed(spark, folder), trained, work_folder(spark, "feed_scoring_job"), log_folder(spark, "feed_scores"), now, _run_id())


def rule_calibration_job(spark, folder):
    """Refits the rules' thresholds to the labels of the first day and compares old and new on later days."""
    from cardrisk.plans import rule_calibration

    return rule_calibration.run(spark, _ledger(spark, folder), T.rule_catalog(spark, folder), work_folder(spark, "rule_calibration_job"))


def score_calibration_job(spark, folder):
    """Calibrates the stored test scores and saves one curve for each model."""
    from cardrisk.plans import score_calibration

    return score_calibration.run(spark, T.predictions(spark, folder), _ledger(spark, folder), work_folder(spark, "score_calibration_job"))


def model_tuning_job(spark, folder):
    from cardrisk.plans import tuning

    return tuning.run(spark, _ledger(spark, folder), work_folder(spark, "model_tuning_job"))


def forward_backtest_job(spark, folder):
    from cardrisk.plans import backtest

    return backtest.run(spark, _ledger(spark, folder), work_folder(spark, "forward_backtest_job"))


ANALYTICS_QUERIES = {
    "fraud_rate": fraud_rate,
    "amount_distribution": amount_distribution,
    "band_lift": band_lift,
    "daily_rate": daily_rate,
    "gap_stats": gap_stats,
    "amount_ntile_rate": amount_ntile_rate,
    "feature_separation": feature_separation,
    "largest_fraud": largest_fraud,
    "largest_legit": largest_legit,
    "activity_density": activity_density,
    "amount_extremes": amount_extremes,
    "log_amount_skew": log_amount_skew,
    "shortest_gaps": shortest_gaps,
    "high_value_baseline": high_value_baseline,
    "precision_ladder": precision_ladder,
    "suspicious_hours": suspicious_hours,
    "rapid_summary": rapid_summary,
    "fraud_proximity": fraud_proximity,
    "legit_outliers": legit_outliers,
    "fraud_amount_bands": fraud_amount_bands,
    "model_worklist": model_worklist,
    "alert_queue": alert_queue,
    "operating_point": operating_point,
}


def sql_analytics_job(spark, folder):
    from cardrisk.plans import analytics_run

    out = work_folder(spark, "sql_analytics_job")
    return analytics_run.run(spark, folder, ANALYTICS_QUERIES, out)


def end_to_end_run(spark, folder):
    from cardrisk.plans import end_to_end

    out = work_folder(spark, "end_to_end_run")
    return end_to_end.run(spark, T.raw_feed(spark, folder), out, catalog=T.rule_catalog(spark, folder))


# Streaming.


def streaming_hourly_monitoring(spark, folder):
    from cardrisk.streaming import hourly

    return hourly.run_to_completion(spark, T.table_path(folder, "card_transactions"), work_folder(spark, "streaming_hourly_monitoring"))


def streaming_feed_quality(spark, folder):
    from cardrisk.streaming import feed_quality

    return feed_quality.run_to_completion(spark, T.table_path(folder, "raw_transactions"), work_folder(spark, "streaming_feed_quality"))


def streaming_rule_alerts(spark, folder):
    from cardrisk.streaming import rule_alerts as SRA

    led = _ledger(spark, folder)
    catalog = T.rule_catalog(spark, folder)
    return SRA.run_to_completion(spark, T.table_path(folder, "card_transactions"), led, catalog, work_folder(spark, "streaming_rule_alerts"))
