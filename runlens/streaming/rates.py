"""Per-minute event rates from the event feed, with a lateness bound.

Lateness is judged per row, exactly: a row's watermark is the largest event
time among rows that arrived strictly before it, minus the allowed delay,
and a row older than its watermark is late. Spark's own watermark moves only
between micro-batches, which would make the counts depend on batch sizes, so
each batch computes the per-row watermark itself and carries the largest
event time seen so far to the next batch in a small progress table.

Per batch: late rows go to a side output; each kept (run, seq) key lands
once in a key ledger with its minute and event type; minute windows that the
new watermark closes are counted from the ledger and appended to the output,
once each. ``flush_open_windows`` emits the windows still open when a
finite feed ends.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.functions.prefix import with_prior_max
from runlens.functions.time import utc_date
from runlens.sources.ledger import append_new, read_ledger

KEYS = ["execution_run_id", "seq"]
WINDOW = timedelta(minutes=1)


class EventRates:
    """Folders of one rate stream: progress, key ledger, late rows and window counts."""

    def __init__(self, out_dir: str, delay: timedelta = timedelta(minutes=10)):
        self.out = out_dir.rstrip("/")
        self.delay = delay
        self._last = None  # (epoch, carried maximum) of the epoch just processed

    @property
    def windows_dir(self) -> str:
        return f"{self.out}/windows"

    @property
    def late_dir(self) -> str:
        return f"{self.out}/late"

    def _progress(self, spark: SparkSession, before_epoch: int):
        """Largest event time of all epochs before ``before_epoch`` (None at the start)."""
        try:
            prog = spark.read.parquet(f"{self.out}/progress/*")
        except AnalysisException:  # nothing written yet: the first epoch
            return None
        return prog.filter(F.col("epoch") < before_epoch).agg(F.max("max_ts")).first()[0]

    def _emit(self, spark: SparkSession, lo, hi, label: str) -> None:
        """Count the key ledger's windows that end in (lo, hi] into the output."""
        keys = read_ledger(spark, f"{self.out}/keys")
        if keys is None:
            return
        end = F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
        cond = F.lit(True)
        # Date bounds on the partition column let the scan skip other dates; a day
        # of slack keeps them safe whatever zone the driver reports times in.
        day = timedelta(days=1)
        if lo is not None:
            cond = cond & (end > F.lit(lo)) & (F.col("event_date") >= F.lit((lo - day).date()))
        if hi is not None:
            cond = cond & (end <= F.lit(hi)) & (F.col("event_date") <= F.lit((hi + day).date()))
        (keys.filter(cond).groupBy("window_start", "event_type").agg(F.count("*").alias("events"))
         .write.mode("overwrite").parquet(f"{self.windows_dir}/{label}"))

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self._last is not None and self._last[0] == epoch_id - 1:
            carried = self._last[1]
        else:  # first epoch of this process, or a replayed one: read the progress table
            carried = self._progress(spark, epoch_id)
        seen = F.lit(carried).cast("timestamp") if carried is not None else None
        judged = with_prior_max(batch, "received_at", "ts", "_prior_ts", seen)
        late = F.col("ts") < F.col("_prior_ts") - F.expr(f"INTERVAL {int(self.delay.total_seconds())} SECONDS")
        # Several actions read the judged batch: keep it rather than rescan the source files.
        judged = judged.withColumn("_late", F.coalesce(late, F.lit(False))).persist()
        (judged.filter("_late").drop("_late", "_prior_ts").withColumn("reason", F.lit("late"))
         .write.mode("overwrite").parquet(f"{self.late_dir}/epoch-{epoch_id}"))
        kept = judged.filter(~F.col("_late")).select(
            *KEYS, F.date_trunc("minute", "ts").alias("window_start"), "event_type", "ts", "received_at",
            utc_date(F.col("ts")).alias("event_date"))
        # Copies share their event time, so the key ledger can be read by event date.
        append_new(kept, f"{self.out}/keys", KEYS, order_by=[F.col("received_at").asc()],
                   batch_id=f"epoch-{epoch_id}", partition_by="event_date")
        batch_max = judged.agg(F.max("ts")).first()[0]
        judged.unpersist()
        known = [x for x in (carried, batch_max) if x is not None]
        new_max = max(known) if known else None
        if new_max is not None:
            old_wm = carried - self.delay if carried is not None else None
            self._emit(spark, old_wm, new_max - self.delay, f"epoch-{epoch_id}")
        (spark.createDataFrame([(epoch_id, new_max)], "epoch BIGINT, max_ts TIMESTAMP")
         .write.mode("overwrite").parquet(f"{self.out}/progress/epoch-{epoch_id}"))
        self._last = (epoch_id, new_max)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(self.process)

    def flush_open_windows(self, spark: SparkSession) -> None:
        """Emit the windows the final watermark has not closed (end of a finite feed)."""
        last = self._progress(spark, 1 << 62)
        self._emit(spark, last - self.delay if last is not None else None, None, "final")

    def windows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("window_start TIMESTAMP, event_type STRING, events BIGINT").parquet(
            f"{self.windows_dir}/*")
