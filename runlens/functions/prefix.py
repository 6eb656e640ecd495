"""Running maxima over an arrival order, computed without one global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prior_max(rows: DataFrame, order: str, value: str, out: str,
                   carried: Column | None = None, bucket_seconds: int = 1) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a strictly smaller ``order``.

    A plain running window over the whole input would sort every row in one
    task. Instead rows are cut into buckets of ``bucket_seconds`` of
    ``order``: the maximum of all earlier buckets comes from a running window
    over one row per bucket (its size grows with the time span, not with the
    data), and the maximum within the row's own bucket from a window
    partitioned by bucket. ``carried`` (a literal) covers rows seen before
    this input; NULL where nothing came before.
    """
    micros = F.unix_micros(F.col(order))
    rows = rows.withColumn("_bucket", F.floor(micros / (bucket_seconds * 1_000_000)))
    per_bucket = rows.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("_bucket", F.max("_bucket_max").over(earlier).alias("_before"))
    within = (Window.partitionBy("_bucket").orderBy(micros)
              .rangeBetween(Window.unboundedPreceding, -1))
    parts = [F.col("_before"), F.max(value).over(within)]
    if carried is not None:
        parts.append(carried)
    return (rows.join(before, "_bucket", "left")
            .withColumn(out, F.greatest(*parts))
            .drop("_bucket", "_before"))
