"""Workflow advance and lifecycle events against a plain walk of each graph.

The walk below follows the rules one workflow at a time in Python, with no
joins or fixpoint tricks: fold finished jobs into running nodes, expire
overdue approval gates, mark skipped nodes until nothing changes, then label
readiness, roll up the outcome and list the unreported events.
"""

from datetime import datetime, timedelta, timezone

import pytest
from tests.helpers import duck, scale_dir

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
TERMINAL = {"successful", "failed", "canceled", "skipped", "approved", "rejected"}
FIRES = {"success": {"successful", "approved"},
         "failure": {"failed", "canceled", "rejected"},
         "always": {"successful", "approved", "failed", "canceled", "rejected"}}
NEXT = {"approval": "await_approval", "webhook_in": "await_event", "webhook_out": "call"}
JOB_RESULT = {"successful": "successful", "canceled": "canceled", "failed": "failed", "error": "failed"}


def _utc(ts):
    return None if ts is None else (ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc))


def _verdicts(nodes):
    parents = {}
    for n in nodes.values():
        for child, edge_type in {(e["child_key"], e["edge_type"]) for e in (n["edges"] or [])}:
            if child in nodes:
                parents.setdefault(child, []).append((n["status"], edge_type))
    out = {}
    for key, n in nodes.items():
        if n["status"] != "pending":
            continue
        ps = parents.get(key, [])
        if any(status not in TERMINAL for status, _ in ps):
            out[key] = "blocked"
            continue
        ready = not ps or any(status in FIRES.get(edge, set()) for status, edge in ps)
        if ready and n["node_type"] not in NEXT and n["job_template_id"] is None:
            ready = False
        out[key] = "ready" if ready else "skipped"
    return out


def walk(tables_dir):
    con = duck(tables_dir)
    jobs = dict(con.execute("SELECT id, status FROM unified_jobs").fetchall())
    wfs = {r[0]: r for r in con.execute(
        "SELECT id, status, started_notified, name FROM workflow_jobs WHERE status = 'running'").fetchall()}
    cols = ["id", "workflow_job_id", "node_key", "node_type", "name", "status", "job_template_id", "unified_job_id",
            "approval_timeout_seconds", "approval_timeout_action", "awaiting_since", "timed_out",
            "outcome_notified", "edges"]
    graphs_by_wf = {wf: {} for wf in wfs}
    for row in con.execute(f"SELECT {', '.join(cols)} FROM workflow_job_nodes").fetchall():
        n = dict(zip(cols, row))
        if n["workflow_job_id"] in graphs_by_wf:
            graphs_by_wf[n["workflow_job_id"]][n["node_key"]] = n
    advanced, events, subjects = {}, set(), {}
    for wf, nodes in graphs_by_wf.items():
        for n in nodes.values():
            if n["status"] == "running" and jobs.get(n["unified_job_id"]) in JOB_RESULT:
                n["status"] = JOB_RESULT[jobs[n["unified_job_id"]]]
            since = _utc(n["awaiting_since"])
            if (n["node_type"] == "approval" and n["status"] == "awaiting_approval"
                    and n["approval_timeout_seconds"] > 0 and since is not None
                    and since + timedelta(seconds=n["approval_timeout_seconds"]) <= AS_OF):
                n["status"], n["timed_out"] = n["approval_timeout_action"], True
        while True:
            newly = [k for k, v in _verdicts(nodes).items() if v == "skipped"]
            if not newly:
                break
            for k in newly:
                nodes[k]["status"] = "skipped"
        verdicts = _verdicts(nodes)
        statuses = [n["status"] for n in nodes.values()]
        if any(s not in TERMINAL for s in statuses):
            outcome = "running"
        elif "canceled" in statuses:
            outcome = "canceled"
        elif any(s in ("failed", "rejected") for s in statuses):
            outcome = "failed"
        else:
            outcome = "successful"
        for key, n in nodes.items():
            ready = verdicts.get(key) == "ready"
            advanced[(wf, key)] = (n["status"], n["timed_out"],
                                   NEXT.get(n["node_type"], "launch") if ready else None, outcome)
            if n["node_type"] == "approval":
                if n["status"] == "pending" and ready:
                    events.add((wf, "approval", f"{n['id']}:approval"))
                elif n["status"] in ("approved", "rejected") and not n["outcome_notified"]:
                    event = "timeout" if n["timed_out"] else ("approved" if n["status"] == "approved" else "denied")
                    events.add((wf, event, f"{n['id']}:{event}"))
                subjects[n["id"]] = ("workflow_node", n["name"] if n["name"] is not None else key,
                                     "workflow approval")
        if not wfs[wf][2]:
            events.add((wf, "started", f"{wf}:started"))
        if outcome != "running":
            event = "success" if outcome == "successful" else "error"
            events.add((wf, event, f"{wf}:{event}"))
    walk.subjects = subjects
    walk.workflow_names = {wf: r[3] for wf, r in wfs.items()}
    return advanced, events


TEAM_EVENTS = {"approval", "approved", "denied", "timeout"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_routing_matches_a_plain_walk(spark, scale):
    from runlens.plans import notify

    tables = scale_dir(scale)
    _, events = walk(tables)
    con = duck(tables)
    wf_rows = {r[0]: r for r in con.execute(
        "SELECT id, workflow_template_id, approval_team_id FROM workflow_jobs").fetchall()}
    templates = {r[0]: r for r in con.execute(
        "SELECT id, organization_id, notification_policies FROM job_templates").fetchall()}
    want = {}
    for wf, event, occurrence_id in events:
        _, template_id, team = wf_rows[wf]
        if template_id not in templates:
            continue
        subject_id = int(occurrence_id.split(":")[0])
        if subject_id in walk.subjects and event in TEAM_EVENTS:
            occurrence_type, subject_name, subject_kind = walk.subjects[subject_id]
        else:
            occurrence_type, subject_name, subject_kind = "workflow_job", walk.workflow_names[wf], "workflow"
        for p in templates[template_id][2] or []:
            if p["event"] != event:
                continue
            if (p["team_id"] != team or team is None) if event in TEAM_EVENTS else p["team_id"] is not None:
                continue
            key = f"workflow:{occurrence_type}:{occurrence_id}:{event}:policy:{p['policy_id']}"[:255]
            want[key] = (templates[template_id][1], p["team_id"], p["policy_id"], p["notification_template_id"],
                         p["target_name"], p["target_type"], "workflow_template", template_id, event,
                         occurrence_type, occurrence_id[:255], subject_id,
                         subject_name[:255] if subject_name is not None else None, subject_kind,
                         "target_type_too_long" if p["target_type"] is not None and len(p["target_type"]) > 64
                         else None)
    rows = notify.route_notifications(spark, tables).collect()
    got = {r.idempotency_key: (r.organization_id, r.team_id, r.notification_policy_id,
                               r.notification_template_id, r.target_name, r.target_type, r.resource_type,
                               r.resource_id, r.event, r.occurrence_type, r.occurrence_id, r.subject_id,
                               r.subject_name, r.subject_kind, r.reject_reason) for r in rows}
    assert want, "the tables should route at least one delivery"
    assert len(rows) == len(got)
    assert got == want
