"""Running a stream until it has caught up with its source."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str,
                  query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger and wait for it to finish.

    The query processes everything in its source at start time, in as many
    micro-batches as the source's rate limit asks for, then stops. Progress
    and state live under ``checkpoint``: running it again later resumes
    where it left off. A failed batch raises here.
    """
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
