"""Streaming jobs over recorded history: the feed is replayed in arrival order.

Each job replays a history table into a feed folder slice by slice (see
``runlens.streaming.replay``), lets its stream catch up after each, and returns
what the stream's sink holds. Pointing the same stream functions
at a live feed folder gives the live job; ``out_dir`` keeps the checkpoint,
so running again resumes where the last run stopped.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF
from runlens.operators import graphs
from runlens.operators.notifications import DELIVERY_COLUMNS
from runlens.plans.rules import record_fires
from runlens.plans.workspace import fresh_workspace
from runlens.sources.ledger import read_ledger
from runlens.sources.tables import SCHEMAS, Tables
from runlens.streaming.dedup import DELAY, dedup_feed
from runlens.streaming.feeds import read_feed
from runlens.streaming.liveness import ALERT_SCHEMA, SIGN_SCHEMA, STATE_PARTITIONS, ArrivalGate
from runlens.streaming.liveness import alerts as liveness_alerts
from runlens.streaming.notify import route_stream
from runlens.streaming.rates import EventRates
from runlens.streaming.replay import end_feed, replay_as_feed
from runlens.streaming.runner import run_available
from runlens.streaming.triggers import match_stream

EVENT_COLUMNS = ["execution_run_id", "seq", "unified_job_id", "event_type", "ts", "received_at",
                 "host_name", "stdout"]
MATCH_COLUMNS = ["trigger_id", "source_job_id", "launch_name", "target_kind", "target_id"]


def feed_of(spark: SparkSession, table: str, out: str) -> DataFrame:
    """The stream of a history table that is replayed into ``out``/feed."""
    return read_feed(spark, f"{out}/feed", SCHEMAS[table])


def stream_dedup_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        slices: int = 4) -> DataFrame:
    """Each run event once, from the at-least-once feed read as a stream.

    The earliest arrival of each (run, seq) lands in a keyed ledger once no earlier
    copy can come; later copies find their key taken.
    """
    out = out_dir or fresh_workspace(spark, "stream_dedup_events")
    events, ledger = Tables(spark, tables_dir).job_events, f"{out}/events"

    def catch_up() -> None:
        run_available(dedup_feed(feed_of(spark, "job_events", out), ledger), f"{out}/checkpoint")

    replay_as_feed(events, "received_at", f"{out}/feed", slices, catch_up)
    last = events.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    end_feed(spark, SCHEMAS["job_events"], "received_at", last + 3 * int(DELAY.total_seconds()) * 1_000_000,
             f"{out}/feed", catch_up)
    found = read_ledger(spark, ledger)
    return spark.createDataFrame([], SCHEMAS["job_events"]).select(*EVENT_COLUMNS) if found is None \
        else found.select(*EVENT_COLUMNS)


def stream_trigger_matches(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           slices: int = 4) -> DataFrame:
    """Trigger matches of jobs read as a stream, each (trigger, job) pair recorded once."""
    out = out_dir or fresh_workspace(spark, "stream_trigger_matches")
    t = Tables(spark, tables_dir)
    fires, requests = f"{out}/fires", f"{out}/launch_requests"

    def record(matches: DataFrame, batch_id: str) -> DataFrame:
        return record_fires(matches, fires, requests, batch_id=batch_id, distinct=True)

    def catch_up() -> None:
        run_available(match_stream(feed_of(spark, "unified_jobs", out), t.event_triggers, record), f"{out}/checkpoint")

    replay_as_feed(t.unified_jobs, "created_at", f"{out}/feed", slices, catch_up)
    return read_ledger(spark, fires).select(*MATCH_COLUMNS)


def stream_event_rates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       slices: int = 4) -> DataFrame:
    """Distinct run events per minute of event time and event type, late rows set aside.

    The feed is read as a stream in arrival order with a ten-minute lateness
    bound; each minute window is emitted once, when the watermark closes it,
    and the windows still open at the end of the feed are flushed.
    """
    out = out_dir or fresh_workspace(spark, "stream_event_rates")
    rates = EventRates(f"{out}/rates")
    replay_as_feed(Tables(spark, tables_dir).job_events, "received_at", f"{out}/feed", slices,
                   lambda: run_available(rates.writer(feed_of(spark, "job_events", out)), f"{out}/checkpoint"))
    rates.flush_open_windows(spark)
    return rates.windows(spark)


# Per distinct arrival time, the largest event time of all strictly earlier
# arrivals; a row older than that minus ten minutes is late.
STREAM_EVENT_RATES_SQL = """
WITH g AS (SELECT received_at, max(ts) AS m FROM job_events GROUP BY received_at),
p AS (SELECT received_at,
             max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM g),
k AS (SELECT e.* FROM job_events e JOIN p USING (received_at)
      WHERE p.prior IS NULL OR e.ts >= p.prior - INTERVAL 10 MINUTE)
SELECT date_trunc('minute', ts) AS window_start, event_type,
       count(DISTINCT (execution_run_id, seq)) AS events
FROM k GROUP BY 1, 2
"""


def stream_run_liveness(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        slices: int = 2) -> DataFrame:
    """Stale, revived and lost alerts per run from the event feed read as a stream.

    The feed is replayed in arrival order; a first stream drops rows that are
    late for their arrival watermark and writes each run's signs by the minute, and
    a second stream folds them per run with event-time timers. At the end of the
    feed the alerts due up to the final watermark are out.
    """
    out = out_dir or fresh_workspace(spark, "stream_run_liveness")
    t = Tables(spark, tables_dir)
    gate = ArrivalGate(f"{out}/gate", t.execution_runs)

    def catch_up() -> None:
        run_available(gate.writer(feed_of(spark, "job_events", out)), f"{out}/checkpoint-gate")
        alert()

    def alert() -> None:
        found = liveness_alerts(read_feed(spark, gate.signs_dir, SIGN_SCHEMA))
        usual = spark.conf.get("spark.sql.shuffle.partitions")
        # The number of state partitions is taken from this setting when the stream first starts.
        spark.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
        try:
            run_available(found.writeStream.format("parquet").option("path", f"{out}/alerts"), f"{out}/checkpoint-alerts")
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", usual)

    signs = t.job_events.select("execution_run_id", "event_type", "ts", "received_at")
    replay_as_feed(signs, "received_at", f"{out}/feed", slices, catch_up)
    gate.close_feed(spark)
    alert()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")


# Rows late for their arrival watermark are dropped; the remaining sign times
# per run are walked in order, each gap giving stale, lost and revived alerts,
# cut at the run's finish, its first loss and the final watermark.
STREAM_RUN_LIVENESS_SQL = """
WITH arrivals AS (SELECT DISTINCT received_at FROM job_events),
prior AS (SELECT received_at, lag(received_at) OVER (ORDER BY received_at) AS prev FROM arrivals),
kept AS (SELECT e.* FROM job_events e JOIN prior p USING (received_at)
         WHERE p.prev IS NULL OR e.ts >= p.prev - INTERVAL 10 MINUTE),
signs AS (SELECT execution_run_id AS run_id, ts,
                 bool_or(event_type IN ('playbook_on_stats', 'JOB_FAILED')) AS fin
          FROM kept GROUP BY 1, 2),
runs AS (SELECT s.*, coalesce(r.runner_host_id IS NULL, true) AS local,
                lead(s.ts) OVER (PARTITION BY s.run_id ORDER BY s.ts) AS nxt,
                min(CASE WHEN s.fin THEN s.ts END) OVER (PARTITION BY s.run_id) AS finish_at
         FROM signs s LEFT JOIN execution_runs r ON r.id = s.run_id),
gaps AS (SELECT run_id, local, nxt, finish_at, ts + INTERVAL 2 MINUTE AS stale_at,
                ts + INTERVAL 12 MINUTE AS lost_at
         FROM runs WHERE nxt IS NULL OR nxt >= ts + INTERVAL 2 MINUTE),
alerts AS (
  SELECT run_id, 'stale' AS alert, stale_at AS ts, finish_at FROM gaps
  UNION ALL
  SELECT run_id, 'lost', lost_at, finish_at FROM gaps WHERE local AND (nxt IS NULL OR nxt >= lost_at)
  UNION ALL
  SELECT run_id, 'revived', nxt, finish_at FROM gaps
  WHERE nxt IS NOT NULL AND NOT (local AND nxt >= lost_at)),
cut AS (SELECT *, min(CASE WHEN alert = 'lost' THEN ts END) OVER (PARTITION BY run_id) AS lost_first
        FROM alerts)
SELECT run_id, alert, ts FROM cut
WHERE (finish_at IS NULL OR ts < finish_at)
  AND (lost_first IS NULL OR ts <= lost_first)
  AND ts < (SELECT max(received_at) FROM job_events) - INTERVAL 10 MINUTE
"""


def stream_route_notifications(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """Deliveries owed for workflow events that are read as a stream, each recorded once.

    Running it again with the same ``out_dir`` feeds the events once more and
    adds no delivery.
    """
    out = out_dir or fresh_workspace(spark, "stream_route_notifications")
    t = Tables(spark, tables_dir)
    advanced = graphs.advance(t.workflow_jobs, t.workflow_job_nodes, t.unified_jobs, as_of)
    events = graphs.lifecycle_events(advanced, t.workflow_jobs, detailed=True)
    events.write.parquet(f"{out}/feed/{uuid.uuid4().hex}")
    feed = spark.readStream.schema(events.schema).parquet(f"{out}/feed/*")
    run_available(route_stream(feed, t.workflow_jobs, t.job_templates, f"{out}/deliveries", f"{out}/rejected"),
                  f"{out}/checkpoint")
    columns = [c for c in DELIVERY_COLUMNS if c != "reject_reason"]
    return read_ledger(spark, f"{out}/deliveries").select(*columns)


# The earliest arrival of every (run, seq) key, columns unchanged. Rows equal
# in run, seq and arrival time are copies, so the earliest arrival is one row.
STREAM_DEDUP_EVENTS_SQL = """
SELECT execution_run_id, seq, unified_job_id, event_type, ts, received_at, host_name, stdout
FROM job_events
QUALIFY row_number() OVER (PARTITION BY execution_run_id, seq ORDER BY received_at) = 1
"""
