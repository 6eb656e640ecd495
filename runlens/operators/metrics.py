"""Cumulative histograms in the Prometheus layout: one row per group and bound.

Every bound is a ``count_if`` in one aggregate, so the data is read once and
the shuffle carries one partial row per group and task, however skewed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default latency bounds in seconds (the usual Prometheus client defaults).
DEFAULT_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)

# Bounds for job durations: the defaults extended to one hour.
DURATION_BOUNDS = DEFAULT_BOUNDS + (30.0, 60.0, 300.0, 900.0, 3600.0)


def cumulative_histogram(df: DataFrame, value: Column, by: Sequence[str],
                         bounds: Sequence[float] = DEFAULT_BOUNDS) -> DataFrame:
    """``(<by>, le, cumulative_count, count, sum)`` with inclusive upper bounds.

    A final ``+Infinity`` bound is added when missing. Rows whose value is
    NULL are ignored.
    """
    les = [float(b) for b in bounds]
    if not les or not math.isinf(les[-1]):
        les.append(math.inf)
    v = df.select(*by, value.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    aggs = [F.count_if(F.col("_v") <= F.lit(le)).alias(f"_b{i}") for i, le in enumerate(les)]
    totals = v.groupBy(*by).agg(F.count(F.lit(1)).alias("count"), F.sum("_v").alias("sum"), *aggs)
    buckets = F.array(*[F.struct(F.lit(le).cast("double").alias("le"),
                                 F.col(f"_b{i}").cast("long").alias("cumulative_count"))
                        for i, le in enumerate(les)])
    return (totals.select(*by, "count", "sum", F.inline(buckets))
            .select(*by, "le", "cumulative_count", F.col("count").cast("long"),
                    F.col("sum").cast("double")))
