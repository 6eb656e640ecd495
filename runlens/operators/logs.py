"""What the events of runs say: console output in order, and the causes behind failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.time import utc_date
from runlens.operators.events import FAILURE_EVENTS, clean_events

CHUNK_SIZE = 1000
CHUNK_COLUMNS = ["execution_run_id", "chunk", "first_seq", "last_seq", "entries", "log"]


def run_logs(job_events: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Each run's output in order of its events, in chunks of ``chunk_size`` sequence numbers.

    A chunk has at most that many lines, so the longest run is spread over many
    small groups. ``logged_on`` is the UTC date of its first event.
    """
    events = clean_events(job_events)[0].filter(F.col("stdout").isNotNull())
    chunk = F.floor((F.col("seq") - 1) / chunk_size)
    chunks = events.groupBy("execution_run_id", chunk.alias("chunk")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_list(F.struct("seq", "stdout"))).alias("lines"), F.min("ts").alias("first_ts"))
    return chunks.withColumn("log", F.array_join("lines.stdout", "\n")).select(
        *CHUNK_COLUMNS, utc_date(F.col("first_ts")).alias("logged_on"))


def chunk_fates(chunks: DataFrame, runs: DataFrame, expired: DataFrame) -> DataFrame:
    """``execution_run_id, chunk, job_id, purged, logged_on``: which archived chunks belong to ``expired`` jobs."""
    jobs = runs.select(F.col("id").alias("execution_run_id"), F.col("unified_job_id").alias("job_id")).join(
        expired.withColumn("_expired", F.lit(True)), "job_id", "left")
    return chunks.select("execution_run_id", "chunk", "logged_on").join(jobs, "execution_run_id", "left").select(
        "execution_run_id", "chunk", "job_id", F.col("_expired").isNotNull().alias("purged"), "logged_on")


def failure_signatures(job_events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Failed task results grouped by their message without host names and numbers."""
    failed = clean_events(job_events)[0].filter(F.col("event_type").isin(*FAILURE_EVENTS))
    text = F.coalesce("stdout", F.lit(""))
    text = F.when(F.length("host_name") > 0, F.replace(text, F.col("host_name"), F.lit("<host>"))).otherwise(text)
    text = F.trim(F.regexp_replace(F.regexp_replace(text, "[0-9]+", "#"), "[ \t\n\r]+", " "))
    # Counted per job, run and host first: a frequent message meets the job table in few rows.
    counted = failed.groupBy(text.alias("signature"), "unified_job_id", "execution_run_id",
                             F.lower(F.trim("host_name")).alias("host")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    templates = jobs.select(F.col("id").alias("unified_job_id"), "unified_job_template_id")
    return counted.join(templates, "unified_job_id", "left").groupBy("signature").agg(
        F.sum("failures").alias("failures"), F.count_distinct("execution_run_id").alias("runs"),
        F.count_distinct("host").alias("hosts"), F.count_distinct("unified_job_template_id").alias("templates"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
