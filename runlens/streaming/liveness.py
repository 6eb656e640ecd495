"""Stale, revived and lost alerts per run from the run event stream.

Any event of a run is a sign of life. From a run's first sign, if no sign
comes strictly before ``last sign + stale_after`` the run goes stale at that
time; a later sign revives it at its event time; a local run still silent
``lost_after`` past going stale is lost, and says nothing more. A finishing
event ends the run: no alert at or after it.

Two chained streams do the work:

1. ``ArrivalGate`` reads the raw feed in arrival order. A row whose event time
   is older than the arrival watermark when it arrives (the latest earlier
   arrival minus the delay) is dropped, exactly per row. Signs within one
   minute leave no gap, so each batch writes one row per run and minute,
   tagged local or remote, as one subfolder of the ``signs`` folder. The alert
   stream runs between batches of this one, so it takes them whole and in order.
2. ``alerts`` reads ``signs`` as a stream with a watermark on arrival time. The
   state holds, per run, its stretches of signs without a stale gap: the last
   one behind the watermark and those after it. An alert depends only on signs
   up to its own time, so it is out once the watermark has passed that time,
   and a timer waits for the next one. The alerts therefore do not depend on
   how the feed was cut into micro-batches, and they are stamped with the
   deadline (or the reviving sign's time), never with processing time.

Runs are dealt over ``SHARES`` shares, and each share folds all its runs at once:
a call per run would cost far more than the fold itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runlens.functions.prefix import with_prior_max
from runlens.streaming.replay import land

# Event types that close a run: the play's final statistics, or a failure
# event written when the run was declared lost.
FINISH_EVENTS = ("playbook_on_stats", "JOB_FAILED")
SIGN_SCHEMA = ("run_id STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, finish_ts TIMESTAMP, local BOOLEAN, "
               "received_at TIMESTAMP")
ALERT_SCHEMA = "run_id STRING, alert STRING, ts TIMESTAMP"
# One entry per stretch: its run, and its row of TIMES as eight-byte integers, which a share of many
# thousand runs stores and reads back at once. Alerts before ``due_us`` are out.
STATE_SCHEMA = "run_id ARRAY<STRING>, times BINARY, due_us BIGINT"
# First and last sign and finish of a stretch in microseconds, and whether its run is local (1 or 0).
TIMES = ["first", "last", "finish", "local"]
SHARES = 256
# Each partition of the state starts a Python worker in every micro-batch, so there are fewer of them than shares.
STATE_PARTITIONS = 32
NEVER = 1 << 62


class ArrivalGate:
    """First stream: drop late rows per arrival watermark, write the signs per run and minute."""

    def __init__(self, out_dir: str, runs: DataFrame, delay: timedelta = timedelta(minutes=10)):
        self.out = out_dir.rstrip("/")
        self.delay = delay
        self.hosts = runs.select(F.col("id").alias("run_id"), "runner_host_id")
        self._last = None  # (epoch, carried maximum) of the epoch just processed

    @property
    def signs_dir(self) -> str:
        return f"{self.out}/signs"

    def _carried(self, spark: SparkSession, epoch_id: int):
        try:
            prog = spark.read.parquet(f"{self.out}/progress/*")
        except AnalysisException:  # first epoch
            return None
        return prog.filter(F.col("epoch") < epoch_id).agg(F.max("max_received")).first()[0]

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Several actions read the batch: keep it rather than rescan the source files.
        batch = batch.select("execution_run_id", "event_type", "ts", "received_at").persist()
        if self._last is not None and self._last[0] == epoch_id - 1:
            carried = self._last[1]
        else:  # first epoch of this process, or a replayed one: read the progress table
            carried = self._carried(spark, epoch_id)
        seen = F.lit(carried).cast("timestamp") if carried is not None else None
        judged = with_prior_max(batch, "received_at", "received_at", "_prior", seen)
        bound = F.col("_prior") - F.expr(f"INTERVAL {int(self.delay.total_seconds())} SECONDS")
        kept = judged.filter(F.col("_prior").isNull() | (F.col("ts") >= bound))
        finish = F.when(F.col("event_type").isin(*FINISH_EVENTS), F.col("ts"))
        signs = (kept.groupBy(F.col("execution_run_id").alias("run_id"), F.floor(F.unix_micros("ts") / 60_000_000))
                 .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min(finish).alias("finish_ts"),
                      F.max("received_at").alias("received_at"))
                 .join(self.hosts, "run_id", "left")
                 .select("run_id", "first_ts", "last_ts", "finish_ts", F.col("runner_host_id").isNull().alias("local"),
                         "received_at"))
        signs.write.mode("overwrite").parquet(f"{self.signs_dir}/epoch-{epoch_id:09d}")
        batch_max = batch.agg(F.max("received_at")).first()[0]
        batch.unpersist()
        known = [x for x in (carried, batch_max) if x is not None]
        (spark.createDataFrame([(epoch_id, max(known) if known else None)],
                               "epoch BIGINT, max_received TIMESTAMP")
         .write.mode("overwrite").parquet(f"{self.out}/progress/epoch-{epoch_id:09d}"))
        self._last = (epoch_id, max(known) if known else None)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(self.process)

    def close_feed(self, spark: SparkSession) -> None:
        """Mark the end of a finite feed for the alert stream.

        A file stream runs no batch without new data, so the timers due at
        the final watermark would never fire. One marker sign without a run,
        arriving with the latest arrival time (so the watermark stays put),
        gives the alert stream one more batch at the final watermark.
        """
        last = self._carried(spark, 1 << 62)
        land(spark.createDataFrame([(None, last, last, None, True, last)], SIGN_SCHEMA), f"{self.signs_dir}/zz-end")


def _stretches(run: np.ndarray, times: np.ndarray, stale_after_us: int) -> tuple[np.ndarray, ...]:
    """Signs joined to stretches without a stale gap, in order per run.

    ``run`` numbers the runs from 0 without holes, ``times`` has a row for each of
    TIMES. Returns the place of a sign of each stretch, its run, its times and the
    start of the run's next stretch.
    """
    # The newest word on where a run executes counts.
    local = np.zeros(run.max() + 1, np.int64)
    local[run] = times[3]
    order = np.lexsort((times[0], run))
    run, (first, last, finish, _) = run[order], times[:, order]
    # The latest sign so far of each run: ranks above those of all earlier runs keep the runs apart.
    by_last = np.argsort(last, kind="stable")
    rank = np.empty(len(last), np.int64)
    rank[by_last] = np.arange(len(last))
    latest = last[by_last[np.maximum.accumulate(run * len(last) + rank) % len(last)]]
    begins = np.ones(len(run), bool)
    begins[1:] = (run[1:] != run[:-1]) | (first[1:] >= latest[:-1] + stale_after_us)
    at = np.flatnonzero(begins)
    last, finish = np.maximum.reduceat(last, at), np.minimum.reduceat(finish, at)
    first, run = first[at], run[at]
    following = np.full(len(at), NEVER)
    following[:-1] = np.where(run[1:] == run[:-1], first[1:], NEVER)
    return order[at], run, np.stack([first, last, _least_per_run(run, finish), local[run]]), following


def _least_per_run(run: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The least of ``values`` of each row's run; rows are in order of runs."""
    return np.minimum.reduceat(values, np.flatnonzero(np.diff(run, prepend=-1)))[run]


def _tracker(stale_after_us: int, lost_after_us: int):
    def track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names, times, due = state.get if state.exists else ([], b"", 0)
        ids, parts = [np.array(names, object)], [np.frombuffer(times, np.int64).reshape(len(TIMES), -1)]
        if not state.hasTimedOut:
            for signs in batches:
                signs = signs[signs["run_id"].notna()]
                ids.append(signs["run_id"].to_numpy(object))
                parts.append(signs[TIMES].to_numpy(np.int64).T)
        ids, times = np.concatenate(ids), np.concatenate(parts, axis=1)
        if not len(ids):
            return
        watermark = max(state.getCurrentWatermarkMs() * 1000, due)
        place, run, times, following = _stretches(pd.factorize(ids)[0], times, stale_after_us)
        ids, (_, last, finish, local) = ids[place], times

        stale_at = last + stale_after_us
        lost_at = stale_at + lost_after_us
        lost = (local == 1) & (following >= lost_at)
        lost_first = _least_per_run(run, np.where(lost, lost_at, NEVER))
        revived = ~lost & (following < NEVER)
        kinds = {"stale": (np.ones(len(run), bool), stale_at), "lost": (lost, lost_at), "revived": (revived, following)}
        found, later = [], NEVER
        for alert, (holds, at) in kinds.items():
            holds = holds & (at >= due) & (at < finish) & (at <= lost_first)
            out = holds & (at < watermark)
            later = min(later, at[holds & ~out].min(initial=NEVER))
            found.append(pd.DataFrame({"run_id": ids[out], "alert": alert, "ts": at[out].astype("datetime64[us]")}))

        kept = following >= watermark
        # A lost run says nothing more, like a finished one.
        times[2] = np.where(lost_first >= watermark, finish, np.minimum(finish, lost_first))
        state.update((ids[kept].tolist(), times[:, kept].tobytes(), watermark))
        if later < NEVER:
            state.setTimeoutTimestamp(max(int(later) // 1000, state.getCurrentWatermarkMs()))
        yield from (alerts for alerts in found if len(alerts))
    return track


def alerts(signs: DataFrame, delay: timedelta = timedelta(minutes=10),
           stale_after: timedelta = timedelta(minutes=2),
           lost_after: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Alert rows from a (streaming) sign table written by ``ArrivalGate``.

    ``stale_after`` is at least the minute that a row of signs covers.
    """
    track = _tracker(int(stale_after.total_seconds() * 1_000_000),
                     int(lost_after.total_seconds() * 1_000_000))
    finish = F.coalesce(F.unix_micros("finish_ts"), F.lit(NEVER))
    return (signs.withWatermark("received_at", f"{int(delay.total_seconds())} seconds")
            .select("run_id", F.unix_micros("first_ts").alias("first"), F.unix_micros("last_ts").alias("last"),
                    finish.alias("finish"), F.col("local").cast("long").alias("local"), "received_at",
                    F.pmod(F.xxhash64("run_id"), F.lit(SHARES)).alias("share")).groupBy("share")
            .applyInPandasWithState(track, ALERT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
