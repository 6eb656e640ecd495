"""Jobs: each function takes (spark, tables folder) and returns a DataFrame.

A job reads the history tables it needs, calls operators, and, where its
purpose is to produce a table (ledgers, change tables, envelopes), writes it
under a fresh folder of the session's checkpoint directory and returns what
it wrote. ``*_SQL`` constants state the same result in plain SQL over the
tables (used by the tests as an independent reference).
"""
