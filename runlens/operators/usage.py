"""Run time: what each organization used per day, and when a template's runs changed their length."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, ts_lit, utc_date

ACTIVE = ["running", "reconciling"]
DAY_MICROS = 86_400_000_000
TIE = 1e-9  # gains closer than this share of the largest are equal


def organization_usage(runs: DataFrame, jobs: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per UTC day and organization: runs, their seconds on that day, and the share of the day's total.

    A run that is still going uses time up to ``as_of``; each day gets its own part of a run.
    """
    end = F.coalesce("finished_at", F.when(F.col("state").isin(*ACTIVE), ts_lit(as_of)))
    spans = runs.select("unified_job_id", "started_at", end.alias("ended_at")).filter("ended_at > started_at")
    daily = spans.withColumn("day", F.explode(F.sequence(utc_date(F.col("started_at")), utc_date(F.col("ended_at")))))
    midnight = F.unix_date("day").cast("long") * DAY_MICROS
    used = (F.least(F.unix_micros("ended_at"), midnight + DAY_MICROS)
            - F.greatest(F.unix_micros("started_at"), midnight))
    owners = jobs.select(F.col("id").alias("unified_job_id"), "organization_id")
    totals = (daily.withColumn("micros", used).filter("micros > 0").join(owners, "unified_job_id", "left")
              .groupBy("day", "organization_id").agg(F.count(F.lit(1)).alias("runs"), F.sum("micros").alias("micros")))
    return totals.select("day", "organization_id", "runs", (F.col("micros") / 1e6).alias("seconds"),
                         (F.col("micros") / F.sum("micros").over(Window.partitionBy("day"))).alias("share"))


def duration_shifts(runs: DataFrame, jobs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Per template: the start from which its successful runs took lastingly longer or shorter.

    Of all splits with ``min_runs`` on both sides, that one wins which explains most of the spread of durations.
    Sums before a run come from sums per day and a window within the day, so a
    template with a large share of all runs is never sorted in one task.
    """
    templates = jobs.filter(F.col("unified_job_template_id").isNotNull()).select(
        F.col("id").alias("unified_job_id"), F.col("unified_job_template_id").alias("template_id"))
    timed = (runs.filter((F.col("state") == "successful") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
             .join(templates, "unified_job_id")
             .select("template_id", "id", "started_at", utc_date(F.col("started_at")).alias("day"),
                     (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("decimal(20,0)").alias("micros")))
    days = timed.groupBy("template_id", "day").agg(F.count(F.lit(1)).alias("day_runs"), F.sum("micros").alias("day_micros"))
    earlier = Window.partitionBy("template_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("template_id", "day",
                       F.coalesce(F.sum("day_runs").over(earlier), F.lit(0)).alias("runs_before"),
                       F.coalesce(F.sum("day_micros").over(earlier), F.lit(0)).alias("micros_before"))
    seconds = F.col("micros").cast("double") / 1e6
    totals = (timed.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("micros").alias("all_micros"),
        (F.var_pop(seconds) * F.count(F.lit(1))).alias("spread"), (F.min("micros") < F.max("micros")).alias("varies"))
        .filter(F.col("varies") & (F.col("runs") >= 2 * min_runs)))

    within = Window.partitionBy("template_id", "day").orderBy("started_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    k, m = F.col("k"), F.col("runs") - F.col("k")
    before = F.col("s").cast("double") / k / 1e6
    after = (F.col("all_micros") - F.col("s")).cast("double") / m / 1e6
    splits = (timed.join(days, ["template_id", "day"]).join(totals, "template_id")
              .withColumn("k", F.col("runs_before") + F.count(F.lit(1)).over(within))
              .withColumn("s", F.col("micros_before") + F.coalesce(F.sum("micros").over(within), F.lit(0)))
              .filter((k >= min_runs) & (m >= min_runs))
              .withColumn("before_seconds", before).withColumn("after_seconds", after)
              .withColumn("gain", k * m / F.col("runs") * F.pow(F.col("before_seconds") - F.col("after_seconds"), 2)))
    best = splits.groupBy("template_id").agg(F.max("gain").alias("best"))
    columns = ["runs", "started_at", "id", "before_seconds", "after_seconds", "gain", "spread"]
    won = (splits.join(best, "template_id").filter(F.col("gain") >= F.col("best") * (1 - TIE))
           .groupBy("template_id").agg(F.min_by(F.struct(*columns), "k").alias("won")))
    return won.select("template_id", "won.runs", F.col("won.started_at").alias("shifted_at"),
                      F.col("won.id").alias("first_run_id"), "won.before_seconds", "won.after_seconds",
                      (F.col("won.gain") / F.col("won.spread")).alias("explained"))
