"""Readers bind columns by name; writers keep earlier log rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardrisk.sources import sinks, tables


def test_csv_columns_bound_by_header_name(spark, sf001, tmp_path):
    raw = tables.raw_feed(spark, sf001).limit(50)
    reordered = raw.select(*reversed(raw.columns))
    path = str(tmp_path / "raw_csv")
    reordered.write.option("header", True).csv(path)
    back = tables.read_csv(spark, path, tables.RAW_SCHEMA)
    assert back.columns == tables.RAW_SCHEMA.fieldNames()
    assert back.exceptAll(tables.conform(raw, tables.RAW_SCHEMA)).count() == 0


def test_store_defaults(spark):
    p = spark.createDataFrame([(1, 5, "m", 0.5, 1)], "prediction_id long, transaction_id long, model_name string, fraud_probability double, predicted_label int")
    got = tables.conform_predictions(p).collect()[0]
    assert got["split"] == "full" and got["prediction_timestamp"] is None
    a = spark.createDataFrame([(1, 5, "s", "t", 0.7)], "alert_id long, transaction_id long, alert_source string, alert_type string, risk_score double")
    assert tables.conform_alerts(a).collect()[0]["alert_status"] == "New"


def test_log_append_keeps_earlier_rows(spark, tmp_path):
    path = str(tmp_path / "log.parquet")
    sinks.append_log(spark.range(3).withColumn("run", F.lit(1)), path)
    sinks.append_log(spark.range(2).withColumn("run", F.lit(2)), path)
    counts = {r["run"]: r["count"] for r in spark.read.parquet(path).groupBy("run").count().collect()}
    assert counts == {1: 3, 2: 2}


def test_single_model_reader_pushes_filters(spark, sf001):
    df = tables.read_predictions(spark, sf001, "random_forest", "test")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(model_name), IsNotNull(split), EqualTo(model_name,random_forest), EqualTo(split,test)]" in plan
    assert df.where(F.col("model_name") != "random_forest").count() == 0
