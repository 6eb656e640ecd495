"""Failure streaks per runner host, without one task per host.

A host that keeps failing runs back to back is broken: its streak of
consecutive failed or lost runs (in finishing order) says so, and the streak
still open at its last run says it is broken now.

Longest runs of a property compose: a slice of the ordered runs is summed up
by its length, its leading and trailing failure runs, its longest inner run
and whether it failed throughout, and two adjacent slices combine from those
numbers alone. So runs are summarized per (host, day), where a window only
orders one host's runs of one day, and the days of a host are then stitched
in order over one small row per (host, day). A host with a large share of all
runs is spread over its days instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FINISHED = ("successful", "failed", "canceled", "lost")
FAILED = ("failed", "lost")
HOST = "runner_host_id"


def _day_summaries(runs: DataFrame) -> DataFrame:
    """Per (host, day): runs, failures, leading and trailing failure runs, the longest one."""
    done = (runs.filter(F.col(HOST).isNotNull() & F.col("state").isin(*FINISHED)
                        & F.col("finished_at").isNotNull())
            .select(HOST, "id", "finished_at", F.to_date("finished_at").alias("day"),
                    F.col("state").isin(*FAILED).alias("fail")))
    ordered = Window.partitionBy(HOST, "day").orderBy("finished_at", "id")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.row_number().over(ordered)
    marked = (done.withColumn("idx", idx)
              # Position of the latest success so far (0 before any): a failure's
              # streak runs from just after it.
              .withColumn("ok_at", F.coalesce(F.max(F.when(~F.col("fail"), F.col("idx"))).over(so_far),
                                              F.lit(0))))
    failing = F.col("fail")
    days = marked.groupBy(HOST, "day").agg(
        F.count("*").alias("n"), F.count_if(failing).alias("fails"),
        F.min("finished_at").alias("first_ts"), F.max("finished_at").alias("last_ts"),
        F.coalesce(F.max(F.when(failing, F.col("idx") - F.col("ok_at"))), F.lit(0)).alias("best"),
        F.min(F.when(~failing, F.col("idx"))).alias("first_ok"),
        F.coalesce(F.max(F.when(~failing, F.col("idx"))), F.lit(0)).alias("last_ok"),
        # The failure that opens the latest streak: the greatest ok_at, then the first position.
        F.max(F.when(failing, F.struct("ok_at", (-F.col("idx")).alias("back"), "finished_at")))
        .alias("_latest"))
    return days.select(
        HOST, "day", "n", "fails", "first_ts", "last_ts", "best",
        F.coalesce(F.col("first_ok") - 1, F.col("n")).alias("prefix"),
        (F.col("n") - F.col("last_ok")).alias("suffix"),
        F.when(F.col("_latest.ok_at") == F.col("last_ok"), F.col("_latest.finished_at")).alias("suffix_start"))


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Per runner host: runs, failures, longest failure streak, the open streak and its start."""
    days = _day_summaries(runs).withColumn("broken", F.col("fails") < F.col("n"))
    by_day = Window.partitionBy(HOST).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A group: a day with a success, then the all-failed days after it (group 0:
    # all-failed days before any success). Its trailing streak is the day's
    # trailing failures plus every run of the all-failed days.
    days = days.withColumn("gid", F.sum(F.col("broken").cast("int")).over(by_day))
    groups = days.groupBy(HOST, "gid").agg(
        F.sum(F.when(F.col("broken"), F.col("suffix")).otherwise(F.col("n"))).alias("trailing"),
        F.min(F.when(F.col("broken") & (F.col("suffix") > 0), F.col("suffix_start"))
              .when(~F.col("broken"), F.col("first_ts"))).alias("trailing_since"))
    entering = groups.select(HOST, (F.col("gid") + 1).alias("gid"), F.col("trailing").alias("entering"))
    crossing = (days.filter("broken").join(entering, [HOST, "gid"], "left")
                .select(HOST, (F.coalesce("entering", F.lit(0)) + F.col("prefix")).alias("across")))
    last_group = days.groupBy(HOST).agg(F.max("gid").alias("gid"))
    open_streak = last_group.join(groups, [HOST, "gid"]).select(
        HOST, F.col("trailing").alias("current_streak"),
        F.when(F.col("trailing") > 0, F.col("trailing_since")).alias("current_streak_since"))
    totals = days.groupBy(HOST).agg(
        F.sum("n").alias("runs"), F.sum("fails").alias("failures"),
        F.max("best").alias("best"), F.max("last_ts").alias("last_finished_at"))
    longest_across = crossing.groupBy(HOST).agg(F.max("across").alias("across"))
    return (totals.join(longest_across, HOST, "left").join(open_streak, HOST, "left")
            .select(HOST, F.col("runs").cast("long"), F.col("failures").cast("long"),
                    F.greatest("best", F.coalesce("across", F.lit(0)), "current_streak").cast("long")
                    .alias("longest_streak"),
                    F.col("current_streak").cast("long"), "current_streak_since", "last_finished_at"))
