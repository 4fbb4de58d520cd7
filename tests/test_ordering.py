"""The bucketed global order gives the same answers as Spark's single-partition windows."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.functions import ordering
from cardrisk.functions import quantiles as Q


@pytest.fixture(scope="module")
def ties(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1, 1201):
        if i % 3 == 0:
            t = 500.0  # one hot timestamp holding a third of the rows
        elif i % 50 == 0:
            t = None
        elif i % 97 == 0:
            t = float("nan")
        else:
            t = float(rng.randint(0, 300))
        rows.append((i, t, rng.randint(0, 1), rng.choice([1.0, 2.5, 2.5, 7.25, 100.0])))
    return spark.createDataFrame(rows, "id long, t double, label int, amount double")


@pytest.mark.parametrize("per_bucket", [5, 64, 5000])
def test_row_number_matches_window(spark, ties, per_bucket):
    got = ordering.with_row_number(ties, ["t", "id"], "rn", buckets=max(1, 1200 // per_bucket))
    want = ties.withColumn("rn", F.row_number().over(Window.orderBy("t", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


@pytest.mark.parametrize("per_bucket", [7, 100, 5000])
def test_previous_matches_lag(spark, ties, per_bucket):
    got = ordering.with_previous(ties, ["t", "id"], "t", "prev", buckets=max(1, 1200 // per_bucket))
    want = ties.withColumn("prev", F.lag("t").over(Window.orderBy("t", "id")))

    def norm(rows):
        return sorted((r["id"], "nan" if r["prev"] != r["prev"] else r["prev"]) for r in rows)

    assert norm(got.select("id", "prev").collect()) == norm(want.select("id", "prev").collect())


def test_running_sums_match_window(spark, ties):
    got = ordering.with_running_sums(ties, ["t", "id"], {"cum": F.col("label")}, buckets=109)
    w = Window.orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = ties.withColumn("cum", F.sum("label").over(w))
    assert sorted(got.select("id", "cum").collect()) == sorted(want.select("id", "cum").collect())


def test_percent_rank_matches_window(spark, ties, small_buckets):
    r = Q.ranked_values(ties.where(F.col("t").isNotNull()), "amount", groups=["label"], name="value")
    got = {(x["label"], x["value"]): x["pr"] for x in r.withColumn("pr", Q.percent_rank()).collect()}
    w = Window.partitionBy("label").orderBy("amount")
    want = ties.where(F.col("t").isNotNull()).withColumn("pr", F.percent_rank().over(w)).collect()
    for x in want:
        assert got[(x["label"], x["amount"])] == pytest.approx(x["pr"])


def test_quantiles_match_percentile(spark, ties):
    got = Q.quantiles(ties, "amount", [0.1, 0.5, 0.99], ["a", "b", "c"], ["label"]).collect()
    want = ties.groupBy("label").agg(F.percentile("amount", [0.1, 0.5, 0.99]).alias("q")).collect()
    w = {r["label"]: r["q"] for r in want}
    for r in got:
        assert [r["a"], r["b"], r["c"]] == pytest.approx(w[r["label"]])


def test_single_row_and_empty(spark):
    one = spark.createDataFrame([(1, 5.0)], "id long, t double")
    assert ordering.with_row_number(one, ["t", "id"], "rn").collect()[0]["rn"] == 1
    assert ordering.with_previous(one, ["t", "id"], "t", "p").collect()[0]["p"] is None
    empty = one.limit(0)
    assert ordering.with_row_number(empty, ["t", "id"], "rn").count() == 0


def test_hot_leading_value_spreads_over_buckets(spark, ties):
    b = ordering.bucketed(ties, ["t", "id"], buckets=24)
    sizes = [r["count"] for r in b.groupBy(ordering.BUCKET).count().collect()]
    hot_buckets = b.where("t = 500.0").select(ordering.BUCKET).distinct().count()
    assert hot_buckets >= 4
    assert max(sizes) <= 4 * 50


def test_two_leading_values_fill_all_buckets(spark, ties):
    b = ordering.bucketed(ties, ["label", "id"], buckets=40)
    sizes = [r["count"] for r in b.groupBy(ordering.BUCKET).count().collect()]
    assert len(sizes) >= 35 and max(sizes) <= 4 * 30
    got = ordering.with_row_number(ties, ["label", "id"], "rn", buckets=40)
    want = ties.withColumn("rn", F.row_number().over(Window.orderBy("label", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_bucket_never_decreases_along_order(spark, ties):
    b = ordering.bucketed(ties, ["t", "id"], buckets=60)
    w = Window.orderBy("t", "id")
    bad = b.withColumn("prev", F.lag(ordering.BUCKET).over(w)).where(F.col("prev") > F.col(ordering.BUCKET)).count()
    assert bad == 0


KEYS = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.0, 2.5, 7.0, float("nan")]), st.integers(-3, 40).map(float))


@settings(max_examples=15, deadline=None)
@given(keys=st.lists(KEYS, min_size=1, max_size=120), per_bucket=st.integers(1, 30))
def test_row_numbers_and_previous_on_random_keys(spark, keys, per_bucket):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, t double")
    got = ordering.with_row_number(df, ["t", "id"], "rn", buckets=max(1, len(keys) // per_bucket))
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("t", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())
    prev = ordering.with_previous(df, ["t", "id"], "t", "p", buckets=max(1, len(keys) // per_bucket))
    lag = df.withColumn("p", F.lag("t").over(Window.orderBy("t", "id")))

    def norm(rows):
        return sorted((r["id"], "nan" if r["p"] != r["p"] else r["p"]) for r in rows)

    assert norm(prev.select("id", "p").collect()) == norm(lag.select("id", "p").collect())
