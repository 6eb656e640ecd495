"""Trigger rules matched against jobs as they stream in.

Jobs arrive as a stream; the rule table is static and joined to each
micro-batch. Matches go to the fires ledger keyed (trigger, job), so each
pair launches at most once across batches, retries and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from runlens.operators import rules


def match_stream(jobs: DataFrame, triggers: DataFrame,
                 record: Callable[[DataFrame, str], DataFrame]) -> DataStreamWriter:
    """A stream writer that matches each batch of jobs and hands the matches, each pair once, to ``record``.

    ``record(matches, batch_id)`` appends to the fires ledger; it receives the
    epoch as batch id so a replayed epoch is recognized.
    """
    def land(batch: DataFrame, epoch_id: int) -> None:
        record(rules.match_once(batch, triggers), f"epoch-{epoch_id}")

    return jobs.writeStream.foreachBatch(land)
