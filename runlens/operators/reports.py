"""Reporting aggregates over the job, run and event history.

All of these are hash aggregates with map-side partial aggregation, so a hot
template (one template runs a fifth of all jobs) or organization adds one
partial row per task, not a straggler. Per-row results that need group
statistics join the (small) statistics back instead of using a window over
the group.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, seconds_between, ts_lit, utc_date
from runlens.operators.events import KEY
from runlens.operators.health import TERMINAL_RUN_STATES
from runlens.operators.metrics import DURATION_BOUNDS, cumulative_histogram

FAILED = ["failed", "error"]

# Run states that agree with each job status.
EXPECTED_RUN_STATES = {
    "successful": ["successful"],
    "failed": ["failed", "lost"],
    "error": ["lost", "failed"],
    "canceled": ["canceled"],
    "running": ["running", "reconciling"],
    "queued": ["pending", "running", "reconciling"],
    "pending": ["pending", "running", "reconciling"],
}


def duration_histogram(jobs: DataFrame, bounds=DURATION_BOUNDS) -> DataFrame:
    """Cumulative histogram of finished job durations per template (NULL is a group)."""
    finished = jobs.filter(F.col("finished_at").isNotNull()).withColumnRenamed(
        "unified_job_template_id", "template_id")
    return cumulative_histogram(finished, seconds_between(F.col("finished_at"), F.col("created_at")),
                                ["template_id"], bounds)


def template_run_stats(jobs: DataFrame) -> DataFrame:
    """Launches, outcomes, failure rate and mean duration per template."""
    seconds = F.when(F.col("finished_at").isNotNull(),
                     seconds_between(F.col("finished_at"), F.col("created_at")))
    stats = jobs.groupBy(F.col("unified_job_template_id").alias("template_id")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("status") == "successful").alias("successful"),
        F.count_if(F.col("status").isin(*FAILED)).alias("failed"),
        F.count_if(F.col("status") == "canceled").alias("canceled"),
        F.count_if(F.col("finished_at").isNotNull()).alias("finished"),
        F.avg(seconds).alias("mean_seconds"))
    decided = F.col("successful") + F.col("failed")
    return stats.select("template_id", "jobs", "successful", "failed", "canceled", "finished",
                        F.when(decided > 0, F.col("failed") / decided).alias("failure_rate"),
                        "mean_seconds")


def top_failing_templates(jobs: DataFrame, templates: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                          days: int = 7, top: int = 10) -> DataFrame:
    """The templates with the most failed or errored jobs created in the last ``days``."""
    recent = jobs.filter(F.col("status").isin(*FAILED)
                         & (F.col("created_at") >= ts_lit(as_of - timedelta(days=days)))
                         & (F.col("created_at") < ts_lit(as_of))
                         & F.col("unified_job_template_id").isNotNull())
    counts = recent.groupBy(F.col("unified_job_template_id").alias("template_id")).agg(
        F.count(F.lit(1)).alias("failures"))
    order = [F.col("failures").desc(), F.col("template_id").asc()]
    best = counts.orderBy(*order).limit(top)
    names = templates.select(F.col("id").alias("template_id"), "name")
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .join(names, "template_id", "left")
            .select("rank", "template_id", "name", "failures"))


def daily_job_counts(jobs: DataFrame) -> DataFrame:
    """Jobs created per UTC day, organization and status, and how many have a run."""
    return jobs.groupBy(utc_date(F.col("created_at")).alias("day"), "organization_id", "status").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("current_run_id").isNotNull()).alias("with_run"))


def org_activity_rollup(jobs: DataFrame) -> DataFrame:
    """Job and failure counts by organization and launch type, with subtotals and a total."""
    rolled = jobs.rollup("organization_id", "launch_type").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("status").isin(*FAILED)).alias("failed"),
        (F.grouping("organization_id") + F.grouping("launch_type")).alias("level"))
    return rolled.select("organization_id", "launch_type", F.col("level").cast("int"), "jobs", "failed")


def job_retry_report(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Jobs that needed more than one run, with lost attempts and the current run's state."""
    per_job = runs.groupBy(F.col("unified_job_id").alias("job_id")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state") == "lost").alias("lost"))
    retried = per_job.filter(F.col("runs") >= 2)
    job_cols = jobs.select(F.col("id").alias("job_id"), "status", "current_run_id")
    current = runs.select(F.col("id").alias("current_run_id"), F.col("state").alias("current_state"))
    return (retried.join(job_cols, "job_id").join(current, "current_run_id", "left")
            .select("job_id", "status", "runs", "lost", "current_state"))


def run_job_consistency(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Jobs whose status contradicts their current run, and runs whose job is missing."""
    expected = F.lit(False)
    for status, states in EXPECTED_RUN_STATES.items():
        expected = expected | ((F.col("job_status") == status) & F.col("run_state").isin(*states))
    known = F.col("job_status").isin(*EXPECTED_RUN_STATES)
    with_run = jobs.filter(F.col("current_run_id").isNotNull()).select(
        F.col("id").alias("job_id"), F.col("current_run_id").alias("run_id"),
        F.col("status").alias("job_status"))
    run_cols = runs.select(F.col("id").alias("run_id"), F.col("state").alias("run_state"),
                           F.lit(True).alias("_found"))
    checked = with_run.join(run_cols, "run_id", "left")
    kind = (F.when(F.col("_found").isNull(), "missing_run")
            .when(known & ~F.coalesce(expected, F.lit(False)), "state_mismatch"))
    job_rows = (checked.withColumn("kind", kind).filter(F.col("kind").isNotNull())
                .select("kind", "job_id", "run_id", "job_status", "run_state"))
    orphans = (runs.join(jobs.select(F.col("id").alias("unified_job_id")), "unified_job_id", "left_anti")
               .select(F.lit("orphan_run").alias("kind"), F.col("unified_job_id").alias("job_id"),
                       F.col("id").alias("run_id"), F.lit(None).cast("string").alias("job_status"),
                       F.col("state").alias("run_state")))
    return job_rows.unionByName(orphans)


def template_duration_quantiles(runs: DataFrame, jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of run durations per job template."""
    timed = runs.filter(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()).select(
        "unified_job_id", seconds_between(F.col("finished_at"), F.col("started_at")).alias("seconds"))
    templates = jobs.select(F.col("id").alias("unified_job_id"),
                            F.col("unified_job_template_id").alias("template_id"))
    return (timed.join(templates, "unified_job_id", "left").groupBy("template_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("seconds", 0.95, accuracy).alias("p95_seconds")))


def queue_wait_quantiles(jobs: DataFrame, runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of queue wait per organization."""
    started = runs.filter(F.col("started_at").isNotNull()).select(
        F.col("id").alias("current_run_id"), "started_at")
    waits = jobs.select("organization_id", "current_run_id", "created_at").join(started, "current_run_id")
    wait = seconds_between(F.col("started_at"), F.col("created_at"))
    return waits.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx(wait, 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx(wait, 0.9, accuracy).alias("p90_seconds"),
        F.percentile_approx(wait, 0.99, accuracy).alias("p99_seconds"))


def distinct_hosts_per_template(job_events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct target hosts per job template (names trimmed and lower-cased).

    Counted exactly: events shrink to distinct (job, host) pairs, combined
    map-side, before they meet the jobs, then to distinct (template, host)
    pairs and a count per template. The last pairs are
    bounded by templates times hosts, which grow with the installation, not
    with the event history; a HyperLogLog sketch would save little here and
    can miss by a whole host on small templates.
    """
    hosts = job_events.filter(F.col("host_name").isNotNull()).select(
        "unified_job_id", F.lower(F.trim("host_name")).alias("host")).distinct()
    templates = jobs.filter(F.col("unified_job_template_id").isNotNull()).select(
        F.col("id").alias("unified_job_id"), F.col("unified_job_template_id").alias("template_id"))
    pairs = hosts.join(templates, "unified_job_id").select("template_id", "host").distinct()
    return pairs.groupBy("template_id").agg(F.count("*").cast("long").alias("hosts"))


def silent_run_anomalies(job_events: DataFrame, runs: DataFrame, jobs: DataFrame,
                         min_runs: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Finished runs whose distinct event count is far from their template's usual count."""
    counts = (job_events.groupBy(*KEY).agg(F.lit(1).alias("_one"))
              .groupBy("execution_run_id").agg(F.count(F.lit(1)).alias("events")))
    finished = runs.filter(F.col("finished_at").isNotNull()).select(
        F.col("id").alias("execution_run_id"), "unified_job_id")
    templates = jobs.filter(F.col("unified_job_template_id").isNotNull()).select(
        F.col("id").alias("unified_job_id"), F.col("unified_job_template_id").alias("template_id"))
    sample = (finished.join(templates, "unified_job_id").join(counts, "execution_run_id", "left")
              .withColumn("events", F.coalesce("events", F.lit(0)).cast("long")))
    stats = (sample.groupBy("template_id").agg(F.count(F.lit(1)).alias("n"), F.avg("events").alias("mean"),
                                               F.stddev_pop("events").alias("sd"))
             .filter((F.col("n") >= min_runs) & (F.col("sd") > 0)))
    z = (F.col("events") - F.col("mean")) / F.col("sd")
    return (sample.join(stats, "template_id")
            .filter(F.abs(F.col("events") - F.col("mean")) > F.lit(z_limit) * F.col("sd"))
            .select(F.col("execution_run_id").alias("run_id"), "template_id", "events", z.alias("z")))


def inventory_host_summary(inventories: DataFrame) -> DataFrame:
    """Host counts per inventory and names that repeat regardless of case.

    Counts use array functions on each row; name clashes explode hosts and
    group by (inventory, normalized name), so a huge inventory spreads out.
    """
    hosts = F.col("hosts")
    summary = inventories.select(
        F.col("id").alias("inventory_id"),
        F.size(hosts).cast("long").alias("hosts"),
        F.size(F.filter(hosts, lambda h: F.coalesce(h["enabled"], F.lit(False)))).cast("long").alias("enabled"),
        F.size(F.filter(hosts, lambda h: F.coalesce(h["is_runner_host"], F.lit(False)))).cast("long")
        .alias("runners"),
        F.size(F.filter(hosts, lambda h: F.coalesce(h["enabled"] & h["is_runner_host"], F.lit(False))))
        .cast("long").alias("enabled_runners"),
        F.size("sources").cast("long").alias("sources"))
    clashes = (inventories.select(F.col("id").alias("inventory_id"), F.explode("hosts").alias("h"))
               .select("inventory_id", F.lower(F.trim(F.col("h.name"))).alias("norm"))
               .filter(F.col("norm").isNotNull())
               .groupBy("inventory_id", "norm").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1)
               .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("case_clashes")))
    return (summary.join(clashes, "inventory_id", "left")
            .select("inventory_id", "hosts", "enabled", "runners", "enabled_runners",
                    F.coalesce("case_clashes", F.lit(0)).cast("long").alias("case_clashes"), "sources"))


def credential_grant_audit(runs: DataFrame, credentials: DataFrame) -> DataFrame:
    """Per credential: runs using it, grants left open, and invalid managed versions."""
    used = runs.filter(F.col("credential_id").isNotNull())
    open_binding = (F.col("state").isin(*TERMINAL_RUN_STATES)
                    & F.col("credential_binding_created_at").isNotNull()
                    & F.col("credential_binding_canceled_at").isNull()
                    & F.col("dispatch_id").isNotNull())
    bad_version = (F.col("secrets_credential_id").isNotNull()
                   & (F.col("secrets_credential_version").isNull()
                      | (F.col("secrets_credential_version") <= 0)))
    per = used.groupBy("credential_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(open_binding).alias("open_bindings"),
        F.count_if(bad_version).alias("bad_version"))
    known = credentials.select(F.col("id").alias("credential_id"), F.lit(True).alias("known"))
    return (per.join(known, "credential_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def dangling_references(t) -> DataFrame:
    """Every reference to a row that does not exist: (source_table, column, missing_id, refs).

    ``t`` is a table accessor (``runlens.sources.Tables``). Each check is an
    anti-join against the referenced keys, followed by one aggregation.
    """
    template_ids = t.job_templates.select(F.col("id").alias("ref"))
    inventory_ids = t.inventories.select(F.col("id").alias("ref"))
    credential_ids = t.credentials.select(F.col("id").alias("ref"))
    job_ids = t.unified_jobs.select(F.col("id").alias("ref"))
    source_ids = t.inventories.select(F.explode("sources").alias("s")).select(F.col("s.id").alias("ref"))
    user_ids = t.principals.filter(F.col("kind") == "user").select(F.col("id").alias("ref"))
    checks = [
        ("unified_jobs", t.unified_jobs, "unified_job_template_id", template_ids),
        ("job_templates", t.job_templates, "inventory_id", inventory_ids),
        ("job_templates", t.job_templates, "credential_id", credential_ids),
        ("execution_runs", t.execution_runs, "unified_job_id", job_ids),
        ("execution_runs", t.execution_runs, "credential_id", credential_ids),
        ("schedules", t.schedules, "unified_job_template_id", template_ids),
        ("schedules", t.schedules, "workflow_template_id", template_ids),
        ("schedules", t.schedules, "inventory_source_id", source_ids),
        ("schedules", t.schedules, "actor_user_id", user_ids),
        ("event_triggers", t.event_triggers, "source_ujt_id", template_ids),
        ("event_triggers", t.event_triggers, "workflow_template_id", template_ids),
        ("event_triggers", t.event_triggers, "unified_job_template_id", template_ids),
    ]
    missing = None
    for table, df, column, keys in checks:
        refs = df.select(F.col(column).alias("ref")).filter(F.col("ref").isNotNull())
        dangling = (refs.join(keys.distinct(), "ref", "left_anti")
                    .select(F.lit(table).alias("source_table"), F.lit(column).alias("column"),
                            F.col("ref").alias("missing_id")))
        missing = dangling if missing is None else missing.unionByName(dangling)
    return missing.groupBy("source_table", "column", "missing_id").agg(F.count(F.lit(1)).alias("refs"))
