"""The life of alerts, from the log of their status changes.

The log is delivered at least once and out of order, so every operator first drops
repeated rows and then orders an alert's changes by time and change id.  A change
to a status that the store doesn't allow never took effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk import settings as S
from cardrisk.functions import quantiles as Q


def allowed(changes: DataFrame) -> DataFrame:
    """Distinct changes to a status that exists, with ``order``: their time, then their id."""
    return changes.distinct().where(F.col("new_status").isin(*S.ALERT_STATUSES)).withColumn("order", F.struct("changed_at", "change_id"))


def rejected_changes(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change that cannot apply, once, with the first rule that it breaks."""
    known = alerts.select("alert_id").distinct().withColumn("known", F.lit(True))
    rule = F.when(~F.col("new_status").isin(*S.ALERT_STATUSES) | F.col("new_status").isNull(), "status_not_allowed").when(F.col("known").isNull(), "alert_unknown")
    out = changes.distinct().join(known, "alert_id", "left").withColumn("broken_rule", rule)
    return out.where("broken_rule is not null").select(*changes.columns, "broken_rule")


def apply_changes(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each alert once, with the status of its last valid change; without one it keeps its own."""
    last = allowed(changes).groupBy("alert_id").agg(F.max_by("new_status", "order").alias("last_status"))
    synced = alerts.distinct().join(last, "alert_id", "left")
    return synced.withColumn("alert_status", F.coalesce("last_status", "alert_status")).select(alerts.columns)


def status_flow(changes: DataFrame) -> DataFrame:
    """Transitions between two different statuses, and the alerts that made them, per day."""
    before = F.lag("new_status", 1, S.ALERT_STATUSES[0]).over(Window.partitionBy("alert_id").orderBy("order"))
    moves = allowed(changes).withColumn("from_status", before).where("from_status <> new_status")
    days = moves.groupBy(F.to_date("changed_at").alias("change_date"), "from_status", F.col("new_status").alias("to_status"))
    return days.agg(F.count("*").alias("transitions"), F.count_distinct("alert_id").alias("alerts"))


def hours(start: str, end: str) -> Column:
    """Hours between two times without a zone, fractional."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3.6e9)


def handling_times(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per source: alerts, those reviewed and closed, and how long that took.

    A closed alert was closed by the first change after its last other status.
    """
    new, closed = S.ALERT_STATUSES[0], S.ALERT_STATUSES[-1]
    of_alert = Window.partitionBy("alert_id")
    ordered = allowed(changes).withColumn("last_open", F.max(F.when(F.col("new_status") != closed, F.col("order"))).over(of_alert))
    since = F.when(F.col("last_open").isNull() | (F.col("order") > F.col("last_open")), F.col("order"))
    life = ordered.groupBy("alert_id").agg(
        F.min(F.when(F.col("new_status") != new, F.col("order")))["changed_at"].alias("reviewed_at"), F.min(since)["changed_at"].alias("closed_at")
    )
    each = alerts.distinct().join(life, "alert_id", "left").select("alert_source", hours("created_at", "reviewed_at").alias("review"), hours("created_at", "closed_at").alias("close"))
    out = each.groupBy("alert_source").agg(F.count("*").alias("alerts"), F.count("review").alias("reviewed"), F.count("close").alias("closed"))
    out = out.join(Q.quantiles(each, "review", [0.5], ["median_hours_to_review"], ["alert_source"]), "alert_source", "left")
    return out.join(Q.quantiles(each, "close", [0.5, 0.9], ["median_hours_to_close", "p90_hours_to_close"], ["alert_source"]), "alert_source", "left")


def backlog(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Alerts of each source still open at the end of each day, and their mean age.

    Every alert is open in spells: from its creation or a reopening until it is
    closed.  A spell adds to the days on which it begins and takes away from the
    one on which it ends, so an alert costs as much as it has changes, however many
    days it stays open; running sums over the days then give the backlog.
    """
    alerts = alerts.distinct().select("alert_id", "alert_source", "created_at")
    made = allowed(changes).join(alerts, "alert_id")
    # The last status of each alert and day; before its creation an alert counts on no day.
    day = F.greatest(F.to_date("changed_at"), F.to_date("created_at"))
    ends = made.groupBy("alert_id", "alert_source", "created_at", day.alias("day")).agg(F.max_by("new_status", "order").alias("status"))
    start = alerts.join(made.where(F.to_date("changed_at") <= F.to_date("created_at")).select("alert_id").distinct(), "alert_id", "left_anti")
    ends = ends.unionByName(start.select("*", F.to_date("created_at").alias("day"), F.lit(S.ALERT_STATUSES[0]).alias("status")))
    before = F.lag("status").over(Window.partitionBy("alert_id").orderBy("day"))
    steps = ends.withColumn("before", before)
    change = lambda test: F.coalesce(test(F.col("status")).cast("int"), F.lit(0)) - F.coalesce(test(F.col("before")).cast("int"), F.lit(0))
    is_open, is_escalated = (lambda s: s != S.ALERT_STATUSES[-1]), (lambda s: s == "Escalated")
    # Microseconds from a fixed day to the creation of all open alerts give their mean age on any later day.
    born = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at")).cast("decimal(38,0)")
    per_day = steps.groupBy("alert_source", "day").agg(F.sum(change(is_open)).alias("open"), F.sum(change(is_escalated)).alias("escalated"), F.sum(change(is_open) * born).alias("born"))
    days = made.select(F.to_date("changed_at").alias("day")).union(alerts.select(F.to_date("created_at"))).distinct()
    first = alerts.groupBy("alert_source").agg(F.min(F.to_date("created_at")).alias("first"))
    grid = days.join(F.broadcast(first), F.col("day") >= F.col("first")).select("alert_source", "day")
    so_far = Window.partitionBy("alert_source").orderBy("day")  # one row for each day
    full = grid.join(per_day, ["alert_source", "day"], "left").select("alert_source", "day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("open", "escalated", "born")])
    end = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")).cast("decimal(38,0)")
    age = F.when(F.col("open") > 0, (F.col("open") * end - F.col("born")).cast("double") / F.col("open") / F.lit(3.6e9))
    return full.select(F.col("day").alias("backlog_date"), "alert_source", F.col("open").cast("long").alias("open_alerts"), F.col("escalated").cast("long").alias("escalated_alerts"), age.alias("mean_age_hours"))
