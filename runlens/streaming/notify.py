"""Routing lifecycle events to notification policies as they stream in.

Events arrive as a stream (at least once); the workflow and template tables
are static and joined to each micro-batch. Deliveries land in a ledger keyed
by their idempotency key, so a repeated event, a replayed epoch or a restart
never delivers twice; deliveries with an overlong target type land in a
separate reject ledger under the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.operators.notifications import route_notifications
from runlens.sources.ledger import append_new

KEY = ["idempotency_key"]


def route_stream(events: DataFrame, workflows: DataFrame, templates: DataFrame,
                 deliveries_path: str, rejects_path: str) -> DataStreamWriter:
    """A stream writer routing each batch of detailed lifecycle events into the two ledgers."""
    def land(batch: DataFrame, epoch_id: int) -> None:
        routed = route_notifications(batch, workflows, templates).persist()
        rejected = F.col("reject_reason").isNotNull()
        append_new(routed.filter(~rejected).drop("reject_reason"), deliveries_path, KEY,
                   batch_id=f"epoch-{epoch_id}")
        append_new(routed.filter(rejected), rejects_path, KEY, batch_id=f"epoch-{epoch_id}")
        routed.unpersist()

    return events.writeStream.foreachBatch(land)
