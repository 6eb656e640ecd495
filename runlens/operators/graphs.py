"""Workflow graphs: every running workflow evaluated at once.

Nodes carry their outgoing edges (``edges``: child key and edge type), so
exploding them gives (workflow, parent, parent status, child, edge type)
without a join. Node keys are unique only within one workflow run, so every
grouping and join includes ``workflow_job_id``; groups are (workflow, node),
fine-grained even when one workflow is huge.

Iterative jobs (skip propagation, cycles, reachability) run one Spark job per
round, cut lineage with reliable ``checkpoint()`` every round, restrict each
round to what changed in the last one, and fail past a round limit rather
than return a partial answer.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, micros
from runlens.session import checkpoint_dir

WF = "workflow_job_id"
TERMINAL = ["successful", "failed", "canceled", "skipped", "approved", "rejected"]
NON_JOB_TYPES = ["approval", "webhook_in", "webhook_out"]

# Which parent statuses make each edge type fire. Unknown types never fire and
# nothing fires from a skipped parent.
EDGE_FIRES = {
    "success": ["successful", "approved"],
    "failure": ["failed", "canceled", "rejected"],
    "always": ["successful", "approved", "failed", "canceled", "rejected"],
}

# What a ready node does next, by node type; any other type is a job.
NEXT_ACTION = {"approval": "await_approval", "webhook_in": "await_event", "webhook_out": "call"}


class RoundLimitExceeded(RuntimeError):
    """An iterative graph job did not converge within its round limit."""


def running_nodes(nodes: DataFrame, workflows: DataFrame) -> DataFrame:
    """Nodes of workflow runs whose status is running."""
    running = workflows.filter(F.col("status") == "running").select(F.col("id").alias(WF))
    return nodes.join(running, WF, "left_semi")


def edge_list(nodes: DataFrame) -> DataFrame:
    """``(workflow_job_id, parent_key, parent_status, child_key, edge_type)``."""
    return (nodes.select(WF, F.col("node_key").alias("parent_key"),
                         F.col("status").alias("parent_status"), F.explode("edges").alias("e"))
            .select(WF, "parent_key", "parent_status",
                    F.col("e.child_key").alias("child_key"), F.col("e.edge_type").alias("edge_type"))
            .filter(F.col("child_key").isNotNull()))


def _fires(edge_type: Column, parent_status: Column) -> Column:
    cond = F.lit(False)
    for kind, statuses in EDGE_FIRES.items():
        cond = cond | ((edge_type == kind) & parent_status.isin(*statuses))
    return F.coalesce(cond, F.lit(False))


def node_outcomes(nodes: DataFrame, jobs: DataFrame) -> DataFrame:
    """The node table with finished jobs' results folded into running nodes.

    Adds ``changed``. Only running nodes with a job change: successful and
    canceled carry over, failed and error become failed.
    """
    results = jobs.select(F.col("id").alias("_job_id"), F.col("status").alias("_job_status"))
    joined = nodes.join(results, nodes.unified_job_id == results._job_id, "left")
    js = F.col("_job_status")
    new_status = (F.when((F.col("status") == "running") & js.isin("successful", "canceled"), js)
                  .when((F.col("status") == "running") & js.isin("failed", "error"), "failed")
                  .otherwise(F.col("status")))
    return (joined.withColumn("changed", new_status != F.col("status"))
            .withColumn("status", new_status).drop("_job_id", "_job_status"))


def expire_approvals(nodes: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Overdue approval gates take their timeout action and are marked timed out.

    A gate is overdue when ``awaiting_since + timeout <= as_of`` (inclusive).
    ``outcome_notified`` is left alone so the outcome is still reported.
    """
    timeout = F.col("approval_timeout_seconds")
    overdue = ((F.col("node_type") == "approval") & (F.col("status") == "awaiting_approval")
               & (timeout > 0) & F.col("awaiting_since").isNotNull()
               & (F.unix_micros("awaiting_since") + timeout.cast("long") * 1_000_000
                  <= F.lit(micros(as_of))))
    return (nodes.withColumn("_overdue", F.coalesce(overdue, F.lit(False)))
            .withColumn("status", F.when(F.col("_overdue"), F.col("approval_timeout_action"))
                        .otherwise(F.col("status")))
            .withColumn("timed_out", F.col("_overdue") | F.col("timed_out"))
            .drop("_overdue"))


def node_readiness(nodes: DataFrame) -> DataFrame:
    """Each pending node labelled blocked, ready or skipped from its parents.

    Blocked until every parent is terminal (a pending cycle blocks); then ready
    when it is a root or any incoming edge fires, else skipped. A job node that
    would be ready but has no template is skipped.
    """
    edges = edge_list(nodes)
    parents = edges.groupBy(WF, F.col("child_key").alias("node_key")).agg(
        F.bool_and(F.coalesce(F.col("parent_status").isin(*TERMINAL), F.lit(False))).alias("all_done"),
        F.bool_or(_fires(F.col("edge_type"), F.col("parent_status"))).alias("any_fires"))
    pending = nodes.filter(F.col("status") == "pending").select(
        WF, "node_key", "node_type", "job_template_id")
    joined = pending.join(parents, [WF, "node_key"], "left")
    has_parents = F.col("all_done").isNotNull()
    would_ready = ~has_parents | F.col("any_fires")
    is_job = ~F.col("node_type").isin(*NON_JOB_TYPES)
    verdict = (F.when(has_parents & ~F.col("all_done"), "blocked")
               .when(would_ready & is_job & F.col("job_template_id").isNull(), "skipped")
               .when(would_ready, "ready")
               .otherwise("skipped"))
    return joined.select(WF, "node_key", "node_type", verdict.alias("verdict"))


def settling_rounds(rows: DataFrame) -> int:
    """Rounds within which any fixpoint over these nodes or edges settles.

    Every round but the last settles at least one node or lengthens a path, so
    the rows of the largest workflow, and one round more, are enough.
    """
    largest = rows.groupBy(WF).count().agg(F.max("count")).first()[0]
    return (largest or 0) + 2


def propagate_skips(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """The node table with every dead branch marked skipped, transitively.

    Round k re-evaluates only workflows that gained a skipped node in round
    k-1. Only each round's (small) set of newly skipped keys is checkpointed;
    the skipped set is the union of those checkpoints, so its lineage stays
    one short union and nothing is rewritten. The node table itself is read
    once per round, never rewritten. The result does not depend on row order
    or on how many nodes a round settles.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    keys = [WF, "node_key"]
    rounds: list[DataFrame] = []

    def skipped_so_far() -> DataFrame:
        if not rounds:
            return spark.createDataFrame([], f"{WF} BIGINT, node_key STRING")
        return reduce(DataFrame.unionByName, rounds)

    affected = nodes
    max_rounds = max_rounds or settling_rounds(nodes)
    for _ in range(max_rounds):
        state = _with_skips(affected, skipped_so_far())
        newly = (node_readiness(state).filter(F.col("verdict") == "skipped").select(*keys)
                 .checkpoint(eager=True))
        if newly.isEmpty():
            return _with_skips(nodes, skipped_so_far())
        rounds.append(newly)
        affected = nodes.join(newly.select(WF).distinct(), WF, "left_semi")
    raise RoundLimitExceeded(f"skip propagation did not settle within {max_rounds} rounds")


def _with_skips(nodes: DataFrame, skipped: DataFrame) -> DataFrame:
    marked = skipped.withColumn("_skip", F.lit(True))
    return (nodes.join(marked, [WF, "node_key"], "left")
            .withColumn("status", F.when(F.col("_skip"), "skipped").otherwise(F.col("status")))
            .drop("_skip"))


def workflow_outcomes(workflows: DataFrame, nodes: DataFrame) -> DataFrame:
    """One status per workflow from its nodes' statuses.

    Running while any node is open; then canceled if any node is, else failed
    if any failed or was rejected, else successful (also with no nodes).
    """
    rollup = nodes.groupBy(WF).agg(
        F.count_if(~F.col("status").isin(*TERMINAL)).alias("open"),
        F.count_if(F.col("status") == "canceled").alias("canceled"),
        F.count_if(F.col("status").isin("failed", "rejected")).alias("failed"))
    status = (F.when(F.coalesce(F.col("open"), F.lit(0)) > 0, "running")
              .when(F.coalesce(F.col("canceled"), F.lit(0)) > 0, "canceled")
              .when(F.coalesce(F.col("failed"), F.lit(0)) > 0, "failed")
              .otherwise("successful"))
    return (workflows.select(F.col("id").alias(WF)).join(rollup, WF, "left")
            .select(WF, status.alias("status")))


def advance(workflows: DataFrame, nodes: DataFrame, jobs: DataFrame,
            as_of: datetime = DEFAULT_AS_OF, max_rounds: int | None = None) -> DataFrame:
    """One evaluation step of every running workflow.

    Order: job outcomes, approval expiry, skip propagation, then readiness and
    the workflow outcome on that state. Returns every node of a running
    workflow with its ``status``, ``timed_out``, ``next`` action (for ready
    nodes) and the workflow's ``workflow_status``, plus the node columns the
    notification jobs need.
    """
    checkpoint_dir(nodes.sparkSession)
    running = workflows.filter(F.col("status") == "running")
    base = running_nodes(nodes, running).select(
        "id", WF, "node_key", "node_type", "name", "status", "job_template_id", "unified_job_id",
        "approval_timeout_seconds", "approval_timeout_action", "awaiting_since", "timed_out",
        "outcome_notified", "edges")
    stepped = expire_approvals(node_outcomes(base, jobs).drop("changed"), as_of).checkpoint(eager=True)
    settled = propagate_skips(stepped, max_rounds).checkpoint(eager=True)
    verdicts = node_readiness(settled).select(WF, "node_key", "verdict")
    outcome = workflow_outcomes(running, settled).withColumnRenamed("status", "workflow_status")
    # Only ready nodes act; a node that is not pending has no verdict at all.
    next_action = F.when(~F.coalesce(F.col("verdict") == "ready", F.lit(False)), F.lit(None).cast("string"))
    for node_type, action in NEXT_ACTION.items():
        next_action = next_action.when(F.col("node_type") == node_type, action)
    next_action = next_action.otherwise("launch")
    return (settled.join(verdicts, [WF, "node_key"], "left").join(outcome, WF, "left")
            .withColumn("next", next_action)
            .select("id", WF, "node_key", "node_type", "name", "status", "timed_out",
                    "outcome_notified", "verdict", "next", "workflow_status"))


def lifecycle_events(advanced: DataFrame, workflows: DataFrame, detailed: bool = False) -> DataFrame:
    """Events implied by an advanced snapshot and not yet reported.

    Workflow level: started (not yet notified) and success / error once final.
    Node level (approval gates): approval when ready, then timeout, approved or
    denied once decided and not yet notified. ``detailed`` adds the subject
    (id and name) each event is about.
    """
    running = workflows.filter(F.col("status") == "running").select(
        F.col("id").alias(WF), "started_notified", F.col("name").alias("_wf_name"))
    final = advanced.select(WF, "workflow_status").distinct()
    # A workflow without nodes has no row in the snapshot and is successful.
    wf_events = (running.join(final, WF, "left")
                 .withColumn("workflow_status", F.coalesce("workflow_status", F.lit("successful")))
                 .select(WF, "_wf_name", F.explode(F.array_compact(F.array(
                     F.when(~F.col("started_notified"), F.lit("started")),
                     F.when(F.col("workflow_status") == "successful", F.lit("success"))
                     .when(F.col("workflow_status").isin("failed", "canceled"), F.lit("error"))
                 ))).alias("event"))
                 .select(WF, "event", F.lit("workflow_job").alias("occurrence_type"),
                         F.concat(F.col(WF).cast("string"), F.lit(":"), F.col("event")).alias("occurrence_id"),
                         F.lit("workflow").alias("subject_kind"),
                         F.col(WF).alias("subject_id"), F.col("_wf_name").alias("subject_name")))
    gates = advanced.filter(F.col("node_type") == "approval")
    decided = F.col("status").isin("approved", "rejected") & ~F.col("outcome_notified")
    node_event = (F.when((F.col("status") == "pending") & (F.col("verdict") == "ready"), "approval")
                  .when(decided & F.col("timed_out"), "timeout")
                  .when(decided & (F.col("status") == "approved"), "approved")
                  .when(decided, "denied"))
    node_events = (gates.select(WF, "id", "name", "node_key", node_event.alias("event"))
                   .filter(F.col("event").isNotNull())
                   .select(WF, "event", F.lit("workflow_node").alias("occurrence_type"),
                           F.concat(F.col("id").cast("string"), F.lit(":"), F.col("event"))
                           .alias("occurrence_id"),
                           F.lit("workflow approval").alias("subject_kind"),
                           F.col("id").alias("subject_id"),
                           F.coalesce(F.col("name"), F.col("node_key")).alias("subject_name")))
    events = wf_events.unionByName(node_events)
    if detailed:
        return events
    return events.drop("subject_id", "subject_name")


def approval_backlog(nodes: DataFrame, workflows: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open approval gates per approval team: count, oldest wait and overdue gates."""
    running = workflows.filter(F.col("status") == "running").select(
        F.col("id").alias(WF), F.col("approval_team_id").alias("team_id"))
    gates = nodes.filter((F.col("node_type") == "approval") & (F.col("status") == "awaiting_approval"))
    timeout = F.col("approval_timeout_seconds")
    overdue = F.coalesce((timeout > 0) & (F.unix_micros("awaiting_since") + timeout.cast("long") * 1_000_000
                                          <= F.lit(micros(as_of))), F.lit(False))
    return (gates.join(running, WF).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("gates"), F.min("awaiting_since").alias("oldest"),
        F.count_if(overdue).alias("overdue")))


def _graph_edges(nodes: DataFrame) -> DataFrame:
    """Distinct (workflow, src, dst) edges whose child exists, any edge type."""
    keys = nodes.select(WF, F.col("node_key").alias("dst"))
    return (edge_list(nodes)
            .select(WF, F.col("parent_key").alias("src"), F.col("child_key").alias("dst"))
            .join(keys, [WF, "dst"], "left_semi").distinct())


def reachable_pairs(sources: DataFrame, edges: DataFrame,
                    max_rounds: int | None = None) -> DataFrame:
    """``(workflow_job_id, origin, node)`` for every node reachable by a non-empty path.

    Semi-naive breadth-first search: each round extends only the pairs found
    in the previous round, then removes pairs already known. Work is bounded
    by the reachable pairs of the given origins, never by all pairs of a
    workflow. ``sources`` has ``(workflow_job_id, origin)``.
    """
    checkpoint_dir(edges.sparkSession)
    step = edges.select(WF, F.col("src").alias("node"), F.col("dst").alias("next"))
    frontier = (sources.join(step.withColumnRenamed("node", "origin"), [WF, "origin"])
                .select(WF, "origin", F.col("next").alias("node")).distinct()
                .checkpoint(eager=True))
    # Each round's new pairs are checkpointed once; the pairs seen so far are
    # their union, whose lineage is one short union of checkpoints.
    found = [frontier]
    max_rounds = max_rounds or settling_rounds(edges)
    for _ in range(max_rounds):
        seen = reduce(DataFrame.unionByName, found)
        if frontier.isEmpty():
            return seen
        grown = (frontier.join(step, [WF, "node"]).select(WF, "origin", F.col("next").alias("node"))
                 .distinct().join(seen, [WF, "origin", "node"], "left_anti").checkpoint(eager=True))
        found.append(grown)
        frontier = grown
    raise RoundLimitExceeded(f"reachability did not settle within {max_rounds} rounds")


def _cycle_core(nodes: DataFrame, edges: DataFrame, max_rounds: int | None) -> tuple[DataFrame, DataFrame]:
    """Peel nodes without an in-edge or out-edge until none is left to peel.

    What remains contains every node on a cycle (and possibly paths between
    cycles); returns the remaining nodes and the edges among them.
    """
    checkpoint_dir(nodes.sparkSession)
    core = nodes.select(WF, "node_key").checkpoint(eager=True)
    live = edges
    max_rounds = max_rounds or settling_rounds(nodes)
    for _ in range(max_rounds):
        live = (edges.join(core.withColumnRenamed("node_key", "src"), [WF, "src"], "left_semi")
                .join(core.withColumnRenamed("node_key", "dst"), [WF, "dst"], "left_semi"))
        has_out = live.select(WF, F.col("src").alias("node_key")).distinct()
        has_in = live.select(WF, F.col("dst").alias("node_key")).distinct()
        kept = core.join(has_out, [WF, "node_key"], "left_semi").join(has_in, [WF, "node_key"], "left_semi")
        kept = kept.checkpoint(eager=True)
        if kept.count() == core.count():
            return core, live.checkpoint(eager=True)
        core = kept
    raise RoundLimitExceeded(f"cycle peeling did not settle within {max_rounds} rounds")


def workflow_cycles(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Nodes that lie on a directed cycle (a self loop included), any workflow status."""
    edges = _graph_edges(nodes).checkpoint(eager=True)
    core, core_edges = _cycle_core(nodes, edges, max_rounds)
    pairs = reachable_pairs(core.select(WF, F.col("node_key").alias("origin")), core_edges, max_rounds)
    return (pairs.filter(F.col("origin") == F.col("node"))
            .select(WF, F.col("node").alias("node_key")).distinct())


def downstream_impact(nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """For each failed or canceled node: other nodes reachable from it, and how many are pending."""
    edges = _graph_edges(nodes).checkpoint(eager=True)
    origins = nodes.filter(F.col("status").isin("failed", "canceled")).select(
        WF, F.col("node_key").alias("origin"))
    pairs = reachable_pairs(origins, edges, max_rounds).filter(F.col("origin") != F.col("node"))
    status = nodes.select(WF, F.col("node_key").alias("node"), F.col("status").alias("node_status"))
    counted = (pairs.join(status, [WF, "node"], "left").groupBy(WF, "origin").agg(
        F.count(F.lit(1)).alias("reachable"),
        F.count_if(F.col("node_status") == "pending").alias("pending")))
    return (origins.join(counted, [WF, "origin"], "left")
            .select(WF, F.col("origin").alias("node_key"),
                    F.coalesce("reachable", F.lit(0)).cast("long").alias("reachable"),
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))
