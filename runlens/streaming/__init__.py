"""Structured Streaming jobs: file feeds in, checkpointed state, ledgers out.

Every job here is a ``readStream`` query whose sink is either a keyed ledger
appended from ``foreachBatch`` (existing keys win, so a replayed epoch adds
nothing) or a stateful operator with event-time timers. Each takes a
checkpoint folder, so a stop and restart resumes without loss or repeats.
"""
