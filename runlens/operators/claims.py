"""Replaying executors' claim attempts against their runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRANT_HOURS = 24


def audit_claims(runs: DataFrame) -> DataFrame:
    """Every claim attempt labelled claimed, replay or conflict.

    A run's attempts live in its own row, so the first valid claimant is found
    with array functions on that row (no shuffle, however many runs): the
    earliest attempt by (ts, attempt_id) that names the run's dispatch id with
    a non-empty identity, provided the run's managed credential is usable.
    Later valid attempts replay it (same identity) or conflict.
    """
    dispatch = F.col("dispatch_id")

    def well_formed(a: Column) -> Column:
        return (F.coalesce(a["dispatch_id"], F.lit("")) != "") & (F.coalesce(a["executor_identity"], F.lit("")) != "")

    def matches(a: Column) -> Column:
        return well_formed(a) & dispatch.isNotNull() & (a["dispatch_id"] == dispatch)

    managed = F.col("secrets_credential_id").isNotNull()
    usable = ~managed | F.coalesce(F.col("secrets_credential_version") > 0, F.lit(False))
    candidates = F.transform(F.filter("claim_attempts", matches),
                             lambda a: F.struct(a["ts"], a["attempt_id"], a["executor_identity"]))
    claimant = F.when(usable, F.array_min(candidates))
    per_run = runs.select(F.col("id").alias("run_id"), "dispatch_id", managed.alias("_managed"),
                          claimant.alias("_claim"), F.explode("claim_attempts").alias("a"))
    a = F.col("a")
    c = F.col("_claim")
    earlier_claim = c.isNotNull() & ((c["ts"] < a["ts"]) | ((c["ts"] == a["ts"]) & (c["attempt_id"] < a["attempt_id"])))
    verdict = (F.when(~well_formed(a), "conflict")
               .when(~matches(a), "conflict")
               .when(earlier_claim & (a["executor_identity"] == c["executor_identity"]), "replay")
               .when(earlier_claim, "conflict")
               .when(c.isNotNull() & (c["attempt_id"] == a["attempt_id"]), "claimed")
               .otherwise("conflict"))
    staged = per_run.select(a["attempt_id"].alias("attempt_id"), "run_id", verdict.alias("verdict"),
                            a["ts"].alias("_ts"), "_managed")
    return staged.select("attempt_id", "run_id", "verdict",
                         F.when((F.col("verdict") == "claimed") & F.col("_managed"),
                                F.col("_ts") + F.expr(f"INTERVAL {GRANT_HOURS} HOURS")).alias("expires_at"))
