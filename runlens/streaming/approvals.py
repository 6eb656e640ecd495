"""Settling approval gates from a stream of gate signals.

A gate opens, and then either someone decides it or its timeout passes.
Signals carry event times; the job keeps one small state per gate and an
event-time timer at the gate's deadline. A decision strictly before the
deadline settles the gate with that decision; a gate whose deadline passes
first settles with its timeout action. A gate without a timeout (0) waits
for a decision indefinitely. Each gate yields at most one row.

Signals: ``node_id`` bigint, ``signal`` ('opened', 'approved', 'rejected'),
``ts`` timestamp, ``timeout_seconds`` int, ``timeout_action`` string. Other
signal names (end-of-feed markers) are ignored but still move the watermark.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTCOME_SCHEMA = "node_id BIGINT, status STRING, event STRING, ts TIMESTAMP"
STATE_SCHEMA = "opened_us BIGINT, deadline_us BIGINT, action STRING"
# Decision signal, and the event it reports.
DECISION_EVENTS = {"approved": "approved", "rejected": "denied"}


def _micros(ts: pd.Series) -> pd.Series:
    return ts.astype("datetime64[us]").astype("int64")


def _row(node_id, status, event, micros) -> pd.DataFrame:
    return pd.DataFrame({"node_id": [node_id], "status": [status], "event": [event],
                         "ts": [pd.Timestamp(micros, unit="us")]})


def _settle(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    node_id = key[0]
    if state.hasTimedOut:
        opened_us, deadline_us, action = state.get
        state.remove()
        yield _row(node_id, action, "timeout", deadline_us)
        return
    signals = pd.concat(list(batches), ignore_index=True)
    signals = signals.assign(us=_micros(signals["ts"])).sort_values("us", kind="stable")
    opened = state.get if state.exists else None
    for sig in signals.itertuples(index=False):
        if sig.signal == "opened" and opened is None:
            timeout = int(sig.timeout_seconds or 0)
            deadline = sig.us + timeout * 1_000_000 if timeout > 0 else None
            opened = (sig.us, deadline, sig.timeout_action)
        elif sig.signal in DECISION_EVENTS and opened is not None:
            _, deadline_us, action = opened
            state.remove()
            if deadline_us is not None and sig.us >= deadline_us:
                yield _row(node_id, action, "timeout", deadline_us)
            else:
                yield _row(node_id, sig.signal, DECISION_EVENTS[sig.signal], sig.us)
            return
    if opened is None:
        return
    state.update(opened)
    if opened[1] is not None:
        watermark_ms = state.getCurrentWatermarkMs()
        deadline_ms = opened[1] // 1000
        if deadline_ms < watermark_ms:
            state.remove()
            yield _row(node_id, opened[2], "timeout", opened[1])
        else:
            state.setTimeoutTimestamp(deadline_ms)


def settle_gates(signals: DataFrame, delay: timedelta = timedelta(minutes=10)) -> DataFrame:
    """One outcome row per settled gate, from a streaming (or static) signal table."""
    return (signals.withWatermark("ts", f"{int(delay.total_seconds())} seconds")
            .groupBy("node_id")
            .applyInPandasWithState(_settle, OUTCOME_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
