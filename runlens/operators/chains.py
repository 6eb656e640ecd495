"""Chains of jobs and of workflow nodes, followed by doubling.

Every row points to the one before it. A round replaces each pointer by two
steps of it, so a chain of any length settles in as many rounds as its length
has binary digits, and no task holds a whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.time import seconds_between
from runlens.session import checkpoint_dir

FINAL_STATES = ("successful", "failed", "canceled")


def trigger_chains(launches: DataFrame, jobs: DataFrame) -> DataFrame:
    """Depth, root and repeated triggers of the chain above each job that a trigger launched.

    Launches whose jobs are unknown, or whose source is not older than the
    launched job, do not count, so no chain closes into a circle.
    """
    checkpoint_dir(jobs.sparkSession)
    created = lambda key, name: jobs.select(F.col("id").alias(key), F.col("created_at").alias(name))
    links = (launches.join(created("unified_job_id", "_at"), "unified_job_id")
             .join(created("source_job_id", "_source_at"), "source_job_id").filter("_source_at < _at")
             .select(F.col("unified_job_id").alias("job_id"), "trigger_id", F.col("source_job_id").alias("to")))
    launched = links.select(F.col("job_id").alias("to"), F.lit(False).alias("at_root")).distinct()
    # ``seen`` holds the triggers of the jobs from this one up to, but without, ``to``.
    jumps = links.join(launched, "to", "left").select(
        "job_id", "trigger_id", "to", F.coalesce("at_root", F.lit(True)).alias("at_root"), F.lit(1).alias("depth"),
        F.array("trigger_id").alias("seen"), F.lit(False).alias("loop")).checkpoint()
    while not (open_jumps := jumps.filter("NOT at_root")).isEmpty():
        ahead = jumps.select(F.col("job_id").alias("to"), F.col("to").alias("_to"), F.col("at_root").alias("_at_root"),
                             F.col("depth").alias("_depth"), F.col("seen").alias("_seen"))
        moved = open_jumps.join(ahead, "to").select(
            "job_id", "trigger_id", F.col("_to").alias("to"), F.col("_at_root").alias("at_root"),
            (F.col("depth") + F.col("_depth")).alias("depth"), F.array_union("seen", "_seen").alias("seen"),
            (F.col("loop") | F.array_contains("_seen", F.col("trigger_id"))).alias("loop"))
        jumps = jumps.filter("at_root").unionByName(moved).checkpoint()
    return jumps.select("job_id", "trigger_id", "depth", F.col("to").alias("root_job_id"), "loop")


def critical_paths(workflows: DataFrame, nodes: DataFrame, node_times: DataFrame) -> DataFrame:
    """The nodes that made each finished workflow take as long as it did, in order.

    The path ends at the node that finished last; before each node comes the
    parent that it waited for, the last to finish of those that had started
    earlier. Ties go to the lowest node id.
    """
    checkpoint_dir(nodes.sparkSession)
    finished = workflows.filter(F.col("status").isin(*FINAL_STATES)).select(
        F.col("id").alias("workflow_job_id"), "created_at")
    timed = (nodes.select("workflow_job_id", F.col("id").alias("node_id"), "node_key", "edges")
             .join(node_times.filter("started_at IS NOT NULL AND finished_at IS NOT NULL"), "node_id")
             .join(finished, "workflow_job_id").checkpoint())
    rank = F.struct("finished_at", (-F.col("node_id")).alias("minus_id"))
    parents = timed.select("workflow_job_id", F.col("started_at").alias("_started"), rank.alias("_parent"),
                           F.explode("edges.child_key").alias("node_key"))
    before = (timed.join(parents, ["workflow_job_id", "node_key"]).filter("_started < started_at")
              .groupBy("node_id").agg(F.max("_parent").alias("_parent"))
              .select("node_id", F.col("_parent.finished_at").alias("ready_at"), (-F.col("_parent.minus_id")).alias("to")))
    before = before.checkpoint()
    path = timed.groupBy("workflow_job_id").agg((-F.max(rank)["minus_id"]).alias("node_id")).select(
        "workflow_job_id", "node_id", F.lit(0).alias("from_end")).checkpoint()
    jumps, reach = before.select("node_id", "to"), 1
    while not jumps.isEmpty():
        path = path.unionByName(path.join(jumps, "node_id").select(
            "workflow_job_id", F.col("to").alias("node_id"), (F.col("from_end") + reach).alias("from_end"))).checkpoint()
        ahead = jumps.select(F.col("node_id").alias("to"), F.col("to").alias("_to"))
        jumps, reach = jumps.join(ahead, "to").select("node_id", F.col("_to").alias("to")).checkpoint(), 2 * reach
    length = path.groupBy("workflow_job_id").agg(F.max("from_end").alias("_most"))
    steps = path.join(length, "workflow_job_id").join(timed.drop("workflow_job_id", "edges"), "node_id").join(
        before.drop("to"), "node_id", "left")
    return steps.select(
        "workflow_job_id", (F.col("_most") - F.col("from_end") + 1).cast("int").alias("step"), "node_id", "node_key",
        seconds_between(F.col("started_at"), F.coalesce("ready_at", "created_at")).alias("wait_seconds"),
        seconds_between(F.col("finished_at"), F.col("started_at")).alias("seconds"))
