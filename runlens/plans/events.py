"""Jobs over the run event feed."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, utc_date
from runlens.operators import events, logs, retention, summary
from runlens.plans.workspace import fresh_workspace
from runlens.sources.ledger import append_new
from runlens.sources.tables import Tables
from runlens.streaming.replay import land

AS_OF_SQL = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
EVENT_TABLE_SCHEMA = (
    "execution_run_id STRING, seq BIGINT, unified_job_id BIGINT, event_type STRING, ts TIMESTAMP, "
    "received_at TIMESTAMP, copies BIGINT, host_name STRING, stdout STRING, event_date DATE")


def write_event_table(clean: DataFrame, path: str) -> None:
    """Write the clean event table partitioned by UTC event date.

    Only the dates present in ``clean`` are replaced (dynamic partition
    overwrite), so re-ingesting the same feed replaces rows and never doubles
    them, and other dates stay untouched. Rows are range-partitioned on
    (date, run, seq): sampled boundaries split a busy day or a run with a huge
    share of events over many tasks, while each task writes into few date
    folders.
    """
    (clean.repartitionByRange("event_date", "execution_run_id", "seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def ingest_job_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean event table, one row per (run, seq), with invalid rows quarantined.

    Writes ``events`` (partitioned by ``event_date``) and ``quarantine`` under
    ``out_dir`` and returns the event table as written.
    """
    t = Tables(spark, tables_dir)
    clean, quarantine = events.clean_events(t.job_events)
    out = out_dir or fresh_workspace(spark, "ingest_job_events")
    write_event_table(clean, f"{out}/events")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(f"{out}/events")


# Columns of the earliest copy of each valid key, with the number of valid copies.
INGEST_JOB_EVENTS_SQL = """
SELECT execution_run_id, seq, unified_job_id, event_type, ts, received_at, copies, host_name, stdout,
       CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM (SELECT *, count(*) OVER (PARTITION BY execution_run_id, seq) AS copies
      FROM job_events WHERE seq >= 1 AND trim(event_type) <> '')
QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq
                           ORDER BY received_at, unified_job_id NULLS FIRST, event_type NULLS FIRST,
                                    ts NULLS FIRST, host_name NULLS FIRST, stdout NULLS FIRST) = 1
"""


def ledger_append(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Append every event key of the feed to a keyed ledger; returns the appended rows.

    The feed is first reduced to the earliest arrival per key (a hash
    aggregate), then only keys not already in the ledger are written.
    """
    feed = (Tables(spark, tables_dir).job_events
            .groupBy("execution_run_id", "seq").agg(F.min("received_at").alias("received_at")))
    path = ledger_path or f"{fresh_workspace(spark, 'ledger_append')}/ledger"
    return append_new(feed, path, ["execution_run_id", "seq"])


LEDGER_APPEND_SQL = """
SELECT execution_run_id, seq, min(received_at) AS received_at
FROM job_events GROUP BY execution_run_id, seq
"""


def event_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: holes and repeats in the sequence numbers of the feed."""
    t = Tables(spark, tables_dir)
    return events.sequence_gaps(t.job_events, t.execution_runs)


EVENT_SEQUENCE_GAPS_SQL = """
WITH k AS (SELECT execution_run_id, seq, count(*) AS n FROM job_events GROUP BY 1, 2),
     r AS (SELECT execution_run_id, min(seq) AS min_seq, max(seq) AS max_seq,
                  count(*) AS distinct_seq, sum(n) AS rows FROM k GROUP BY 1)
SELECT r.execution_run_id, min_seq, max_seq, distinct_seq,
       max_seq - min_seq + 1 - distinct_seq AS missing, rows - distinct_seq AS repeated,
       x.last_event_seq, coalesce(max_seq > x.last_event_seq, false) AS behind
FROM r LEFT JOIN execution_runs x ON x.id = r.execution_run_id
"""


def late_event_report(spark: SparkSession, tables_dir: str,
                      delay: timedelta = timedelta(minutes=10)) -> DataFrame:
    """First deliveries that reached the feed more than ``delay`` after they happened."""
    return events.late_events(Tables(spark, tables_dir).job_events, delay)


LATE_EVENT_REPORT_SQL = """
WITH k AS (SELECT execution_run_id, seq, event_type, ts, received_at FROM job_events
           QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq
                                      ORDER BY received_at, event_type NULLS FIRST, ts NULLS FIRST) = 1)
SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM k WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600
"""


def host_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target host: ok, changed, failed, skipped and unreachable results and runs."""
    return events.host_outcomes(Tables(spark, tables_dir).job_events)


HOST_OUTCOME_SUMMARY_SQL = """
WITH k AS (SELECT execution_run_id, seq, host_name, event_type FROM job_events
           QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq
                                      ORDER BY received_at, host_name NULLS FIRST, event_type NULLS FIRST) = 1)
SELECT lower(trim(host_name)) AS host,
       count(*) FILTER (WHERE event_type = 'runner_on_ok') AS ok,
       count(*) FILTER (WHERE event_type = 'runner_on_changed') AS changed,
       count(*) FILTER (WHERE event_type = 'runner_on_failed') AS failed,
       count(*) FILTER (WHERE event_type = 'runner_on_skipped') AS skipped,
       count(*) FILTER (WHERE event_type = 'runner_on_unreachable') AS unreachable,
       count(DISTINCT execution_run_id) AS runs
FROM k WHERE host_name IS NOT NULL GROUP BY 1
"""


def run_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: event counts, failures, time span and whether it closed normally."""
    t = Tables(spark, tables_dir)
    return events.run_event_summary(t.job_events, t.execution_runs)


RUN_EVENT_SUMMARY_SQL = """
WITH k AS (SELECT execution_run_id, seq, event_type, ts FROM job_events
           QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq
                                      ORDER BY received_at, event_type NULLS FIRST, ts NULLS FIRST) = 1),
     p AS (SELECT execution_run_id, count(*) AS events,
                  count(*) FILTER (WHERE event_type IN ('runner_on_failed', 'runner_on_unreachable')) AS failures,
                  min(ts) AS first_ts, max(ts) AS last_ts,
                  bool_or(event_type IN ('playbook_on_stats', 'JOB_FAILED')) AS closed
           FROM k GROUP BY 1)
SELECT r.id AS run_id, r.state, coalesce(p.events, 0) AS events, coalesce(p.failures, 0) AS failures,
       p.first_ts, p.last_ts, coalesce(p.closed, false) AS closed
FROM execution_runs r LEFT JOIN p ON p.execution_run_id = r.id
"""


def busiest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty runs with the most distinct events and their share of all events."""
    return events.busiest_runs(Tables(spark, tables_dir).job_events, 20)


BUSIEST_RUNS_SQL = """
WITH k AS (SELECT execution_run_id, seq, any_value(unified_job_id) AS unified_job_id
           FROM job_events GROUP BY 1, 2),
     p AS (SELECT execution_run_id, any_value(unified_job_id) AS unified_job_id, count(*) AS events
           FROM k GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, execution_run_id) AS INTEGER) AS rank,
       execution_run_id, unified_job_id, events, events / (SELECT sum(events) FROM p) AS share
FROM p ORDER BY events DESC, execution_run_id LIMIT 20
"""


def heartbeat_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the longest silence between events and gaps over the heartbeat grace."""
    return events.heartbeat_gaps(Tables(spark, tables_dir).job_events, 120.0)


HEARTBEAT_GAPS_SQL = """
WITH k AS (SELECT DISTINCT execution_run_id, seq FROM job_events),
     c AS (SELECT execution_run_id, count(*) AS events FROM k GROUP BY 1),
     t AS (SELECT DISTINCT execution_run_id, ts FROM job_events),
     g AS (SELECT execution_run_id, ts,
                  (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY execution_run_id ORDER BY ts))) / 1e6 AS gap
           FROM t)
SELECT c.execution_run_id, c.events, min(g.ts) AS first_ts, max(g.ts) AS last_ts,
       coalesce(max(g.gap), 0.0) AS max_gap_seconds, count(*) FILTER (WHERE g.gap > 120) AS gaps_over_grace
FROM c JOIN g ON g.execution_run_id = c.execution_run_id
GROUP BY c.execution_run_id, c.events
"""


def archive_run_logs(spark: SparkSession, tables_dir: str, chunk_size: int = logs.CHUNK_SIZE,
                     out_dir: str | None = None) -> DataFrame:
    """Store each run's console output in order, in chunks.

    The chunks lie by date and are sorted by run, so a filter on one run reads
    only the row groups that may hold it. A rerun into the same folder replaces them.
    """
    out = out_dir or fresh_workspace(spark, "archive_run_logs")
    chunks = logs.run_logs(Tables(spark, tables_dir).job_events, chunk_size)
    order = ["logged_on", "execution_run_id", "chunk"]
    (chunks.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("logged_on").parquet(f"{out}/logs"))
    return archived_logs(spark, out).select(*logs.CHUNK_COLUMNS)


def archived_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored chunks with the date they lie under."""
    schema = "execution_run_id STRING, chunk BIGINT, first_seq BIGINT, last_seq BIGINT, entries BIGINT, log STRING, logged_on DATE"
    return spark.read.schema(schema).parquet(f"{out_dir}/logs").filter(F.col("execution_run_id").isNotNull())


def purge_archived_logs(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        days: int = retention.DEFAULT_DAYS, out_dir: str | None = None) -> DataFrame:
    """Delete the archived output of expired jobs; one row per chunk says whether it went.

    Works on the archive in ``out_dir``, which is made first where there is none.
    Only dates that hold purged chunks are written anew; the files of all others
    stay as they are. Run it before the runs themselves are purged, since these
    tell which job a chunk belongs to. A second run finds nothing to purge.
    """
    out = out_dir or fresh_workspace(spark, "purge_archived_logs")
    try:
        chunks = archived_logs(spark, out)
    except AnalysisException:
        archive_run_logs(spark, tables_dir, out_dir=out)
        chunks = archived_logs(spark, out)
    t = Tables(spark, tables_dir)
    record = f"{out}/purges/{uuid.uuid4().hex}"
    logs.chunk_fates(chunks, t.execution_runs, retention.expired_jobs(t.unified_jobs, as_of, days)).write.parquet(record)
    fates = spark.read.parquet(record)
    purged = fates.filter("purged")
    touched = purged.select("logged_on").distinct()
    kept = chunks.join(touched, "logged_on", "left_semi").join(purged, ["execution_run_id", "chunk"], "left_anti")
    # Spark replaces only the dates that it writes rows to, so each gets one row without a run.
    (kept.unionByName(touched, allowMissingColumns=True).repartitionByRange("logged_on", "execution_run_id", "chunk")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("logged_on").parquet(f"{out}/logs"))
    return fates.drop("logged_on")


_CLEAN_EVENTS_SQL = """
  SELECT * FROM job_events WHERE seq >= 1 AND trim(event_type) <> ''
  QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY received_at) = 1"""

ARCHIVE_RUN_LOGS_SQL = f"""
WITH e AS ({_CLEAN_EVENTS_SQL})
SELECT execution_run_id, (seq - 1) // 1000 AS chunk, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS entries, string_agg(stdout, chr(10) ORDER BY seq) AS log
FROM e WHERE stdout IS NOT NULL GROUP BY 1, 2
"""

# Intervals in hours are exact elapsed time in any session time zone (days are not).
PURGE_ARCHIVED_LOGS_SQL = f"""
SELECT a.execution_run_id, a.chunk, r.unified_job_id AS job_id, j.id IS NOT NULL AS purged
FROM ({ARCHIVE_RUN_LOGS_SQL}) a LEFT JOIN execution_runs r ON r.id = a.execution_run_id
LEFT JOIN unified_jobs j ON j.id = r.unified_job_id AND j.status IN ('successful', 'failed', 'canceled', 'error')
  AND j.finished_at < {AS_OF_SQL} - INTERVAL 2160 HOUR
"""


def failure_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few causes behind many failed task results."""
    t = Tables(spark, tables_dir)
    return logs.failure_signatures(t.job_events, t.unified_jobs)


FAILURE_SIGNATURES_SQL = f"""
WITH e AS ({_CLEAN_EVENTS_SQL}),
f AS (SELECT *, CASE WHEN host_name <> '' THEN replace(coalesce(stdout, ''), host_name, '<host>')
                     ELSE coalesce(stdout, '') END AS text
      FROM e WHERE event_type IN ('runner_on_failed', 'runner_on_unreachable'))
SELECT trim(regexp_replace(regexp_replace(text, '[0-9]+', '#', 'g'), '[ \t\n\r]+', ' ', 'g'), ' ') AS signature,
       count(*) AS failures, count(DISTINCT execution_run_id) AS runs, count(DISTINCT lower(trim(host_name))) AS hosts,
       count(DISTINCT j.unified_job_template_id) AS templates, min(ts) AS first_ts, max(ts) AS last_ts
FROM f LEFT JOIN unified_jobs j ON j.id = f.unified_job_id GROUP BY 1
"""


def run_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored summary: one row per run, from all days applied so far."""
    return summary.run_summaries(spark.read.schema(summary.LOG_SCHEMA).parquet(f"{out_dir}/summary"))


def apply_event_day(new: DataFrame, day: date, out_dir: str) -> None:
    """Update the summary in ``out_dir`` from the events that arrived on ``day``.

    Only earlier days count as known, so a day that is applied again leaves the
    same summary. Days are applied in order.
    """
    log = new.sparkSession.read.schema(summary.LOG_SCHEMA).parquet(f"{out_dir}/summary")
    added = summary.news(new, summary.log_of_runs(log.filter(F.col("batch") < F.lit(day)), new))
    added.write.mode("overwrite").parquet(f"{out_dir}/summary/batch={day}")


def refresh_run_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, what its events so far say, updated day by day from the events that arrived on that day.

    Run again with the same ``out_dir``, it goes on with the first day that was not applied.
    """
    out = out_dir or fresh_workspace(spark, "refresh_run_summary")
    land(spark.createDataFrame([], summary.LOG_SCHEMA).drop("batch"), f"{out}/summary/batch=1970-01-01")
    arrived = Tables(spark, tables_dir).job_events.select(
        "execution_run_id", "seq", "event_type", "ts", "received_at", utc_date(F.col("received_at")).alias("day"))
    # Rebalancing splits a busy day over tasks without a pass over the feed to sample it first.
    land(arrived.hint("rebalance", "day"), f"{out}/arrived", "day")
    feed = spark.read.schema(arrived.schema).parquet(f"{out}/arrived")
    done = run_summary(spark, out).agg(F.max("updated_on")).first()[0]
    for day in sorted(r.day for r in feed.select("day").distinct().collect()):
        if done is None or day > done:
            apply_event_day(feed.filter(F.col("day") == F.lit(day)), day, out)
    return run_summary(spark, out)


# One calculation over the whole feed; a run's updates are the days on which first copies of its events arrived.
REFRESH_RUN_SUMMARY_SQL = """
WITH firsts AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM job_events
  WHERE seq >= 1 AND trim(event_type) <> ''
  QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY received_at) = 1)
SELECT execution_run_id, count(*) AS events, max(seq) AS last_seq, min(ts) AS first_ts, max(ts) AS last_ts,
       bool_or(event_type IN ('playbook_on_stats', 'JOB_FAILED')) AS closed,
       count(DISTINCT day) AS updates, max(day) AS updated_on
FROM firsts GROUP BY execution_run_id
"""
