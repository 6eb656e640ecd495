"""Enrichment jobs against a row-by-row reading of the same tables with Python's json module."""

import json

import pytest

from runlens.plans import enrich
from tests.helpers import duck, scale_dir

NON_JOB_TYPES = {"approval", "webhook_in", "webhook_out"}


def _object(text):
    """The JSON object in ``text``, or None when it is not one."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _params(defaults, overrides, limit, default_limit):
    merged = dict(defaults or {})
    merged.update(overrides or {})
    host_limit = limit if isinstance(limit, str) and limit != "" else default_limit
    return merged, host_limit


def expected_params(tables_dir):
    con = duck(tables_dir)
    templates = {r[0]: (_object(r[1]), r[2]) for r in con.execute(
        "SELECT id, extra_vars, job_limit FROM job_templates").fetchall()}
    out = {}
    for job_id, name, template_id, args_text in con.execute(
            "SELECT id, name, unified_job_template_id, job_args FROM unified_jobs").fetchall():
        args = _object(args_text) or {}
        overrides = args.get("extra_vars") if isinstance(args.get("extra_vars"), dict) else None
        defaults, default_limit = templates.get(template_id, (None, None))
        out[("job", job_id)] = (name, *_params(defaults, overrides, args.get("limit"), default_limit))
    for sid, name, template_id, text in con.execute(
            "SELECT id, name, unified_job_template_id, extra_vars FROM schedules").fetchall():
        defaults, default_limit = templates.get(template_id, (None, None))
        out[("schedule", sid)] = (name, *_params(defaults, _object(text), None, default_limit))
    workflows = {r[0]: (r[1], _object(r[2]) or {}) for r in con.execute(
        "SELECT id, name, launch_args FROM workflow_jobs").fetchall()}
    for nid, wf, node_type, name, key, template_id in con.execute(
            "SELECT id, workflow_job_id, node_type, name, node_key, job_template_id "
            "FROM workflow_job_nodes").fetchall():
        if node_type in NON_JOB_TYPES or wf not in workflows:
            continue
        wf_name, args = workflows[wf]
        overrides = args.get("extra_vars") if isinstance(args.get("extra_vars"), dict) else None
        defaults, default_limit = templates.get(template_id, (None, None))
        label = f"{wf_name} #{wf} / {name if name is not None else key}"
        out[("workflow_node", nid)] = (label, *_params(defaults, overrides, args.get("limit"), default_limit))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_effective_params_match_a_row_by_row_merge(spark, scale):
    tables = scale_dir(scale)
    want = expected_params(tables)
    rows = enrich.effective_params(spark, tables).collect()
    got = {(r.launch_kind, r.launch_id): (r.name, json.loads(r.extra_vars), r.host_limit) for r in rows}
    assert len(rows) == len(got)
    assert set(got) == set(want)
    wrong = [k for k in want if got[k] != want[k]]
    assert not wrong, [(k, got[k], want[k]) for k in wrong[:3]]


def _preferred_hosts(con):
    best = {}
    for inv_id, hosts in con.execute("SELECT id, hosts FROM inventories").fetchall():
        enabled = [h for h in hosts or [] if h["enabled"] and h["id"] is not None]
        if enabled:
            pick = min(enabled, key=lambda h: (not h["is_runner_host"], h["id"]))
            best[inv_id] = (pick["name"], pick["id"])
    return best


def expected_manifests(tables_dir):
    con = duck(tables_dir)
    params = expected_params(tables_dir)
    hosts = _preferred_hosts(con)
    inventories = {r[0] for r in con.execute("SELECT id FROM inventories").fetchall()}
    cols = ["id", "kind", "inventory_id", "scm_url", "scm_branch", "playbook", "forks", "verbosity",
            "use_fact_cache", "credential_id", "execution_pack_name"]
    templates = {r[0]: dict(zip(cols, r)) for r in con.execute(
        f"SELECT {', '.join(cols)} FROM job_templates").fetchall()}
    out = {}
    for job_id, template_id, args_text in con.execute(
            "SELECT id, unified_job_template_id, job_args FROM unified_jobs "
            "WHERE status = 'pending' AND NOT cancel_requested AND current_run_id IS NULL").fetchall():
        args = _object(args_text) or {}
        source = args.get("inventory_source_id")
        if isinstance(source, int) and not isinstance(source, bool) and source > 0:
            continue
        t = templates.get(template_id)
        if template_id is None:
            reason = "no_template"
        elif t is None or t["kind"] != "job":
            reason = "unknown_template"
        elif t["inventory_id"] is not None and t["inventory_id"] not in inventories:
            reason = "unknown_inventory"
        else:
            reason = None
        if reason:
            out[job_id] = (reason,) + (None,) * 13
            continue
        host_name, host_id = hosts.get(t["inventory_id"], (None, None))
        _, extra_vars, host_limit = params[("job", job_id)]
        out[job_id] = (None, t["inventory_id"], t["scm_url"], t["scm_branch"], t["playbook"], t["forks"],
                       t["verbosity"], t["use_fact_cache"], t["credential_id"], t["execution_pack_name"],
                       host_name, host_id, extra_vars, host_limit)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_manifests_match_a_row_by_row_build(spark, scale):
    tables = scale_dir(scale)
    want = expected_manifests(tables)
    rows = enrich.job_manifests(spark, tables).collect()
    got = {r.job_id: (r.reject_reason, r.inventory_id, r.project_url, r.project_ref, r.playbook, r.forks,
                      r.verbosity, r.use_fact_cache, r.credential_id, r.execution_pack, r.runner_host,
                      r.runner_host_id, json.loads(r.extra_vars) if r.extra_vars is not None else None,
                      r.host_limit) for r in rows}
    assert len(rows) == len(got) and want
    assert set(got) == set(want)
    wrong = [k for k in want if got[k] != want[k]]
    assert not wrong, [(k, got[k], want[k]) for k in wrong[:3]]


def test_export_envelopes_cover_exactly_the_dispatchable_runs(spark):
    tables = scale_dir("sf0.01")
    con = duck(tables)
    sources = {}
    for inv_id, inv_sources in con.execute("SELECT id, sources FROM inventories ORDER BY id").fetchall():
        for src in inv_sources or []:
            if src["id"] is not None and src["id"] not in sources:
                sources[src["id"]] = (src["source"], src["source_kind"], inv_id, src["credential_id"])
    templates = {r[0]: r[1:] for r in con.execute("SELECT id, kind, inventory_id FROM job_templates").fetchall()}
    inventories = {r[0] for r in con.execute("SELECT id FROM inventories").fetchall()}
    want = {}
    for run_id, job_id, template_id, args_text in con.execute("""
            SELECT r.id, j.id, j.unified_job_template_id, j.job_args
            FROM execution_runs r JOIN unified_jobs j ON j.current_run_id = r.id AND j.id = r.unified_job_id
            WHERE r.state = 'pending' AND j.status = 'pending' AND NOT j.cancel_requested""").fetchall():
        args = _object(args_text) or {}
        source = args.get("inventory_source_id")
        if isinstance(source, int) and not isinstance(source, bool) and source > 0:
            if source in sources:
                want[run_id] = (job_id, "sync", sources[source][0], sources[source][2])
            continue
        t = templates.get(template_id)
        if t is None or t[0] != "job" or (t[1] is not None and t[1] not in inventories):
            continue
        want[run_id] = (job_id, "job", None, None)
    rows = enrich.export_execution_requests(spark, tables).collect()
    got = {}
    for r in rows:
        manifest = json.loads(r.payload)["job_manifest"]
        got[r.execution_run_id] = (r.unified_job_id, r.kind,
                                   manifest["source"] if r.kind == "sync" else None,
                                   manifest["sync_inventory_id"] if r.kind == "sync" else None)
    assert want and len(rows) == len(got)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_payloads_hold_the_whole_manifest(spark, scale):
    tables = scale_dir(scale)
    manifests = {kind: {r.job_id: {k: v for k, v in r.asDict().items() if k not in ("job_id", "reject_reason")}
                        for r in build(spark, tables, pending_only=False).collect()}
                 for kind, build in (("job", enrich.job_manifests), ("sync", enrich.sync_manifests))}
    for r in enrich.export_execution_requests(spark, tables).collect():
        payload = json.loads(r.payload)
        assert payload.pop("created_at").startswith("2024-01-31T00:00:00")
        assert payload == {"manifest_version": "1", "execution_run_id": r.execution_run_id,
                           "dispatch_id": r.dispatch_id, "unified_job_id": r.unified_job_id,
                           "job_manifest": manifests[r.kind][r.unified_job_id]}
