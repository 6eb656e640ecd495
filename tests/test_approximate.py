"""Approximate reports stay within their stated error of the exact answers."""

import bisect
import math

import pytest

from runlens.plans import reports
from tests.helpers import duck, scale_dir


def _within_rank(sorted_values, value, q):
    """True when some rank of ``value`` lies within 1% of the group size of q's nearest rank."""
    n = len(sorted_values)
    exact = max(1, math.ceil(q * n))
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    slack = 0.01 * n
    return lo <= hi and lo <= exact + slack and hi >= exact - slack


def _groups(con, sql):
    groups = {}
    for key, value in con.execute(sql).fetchall():
        groups.setdefault(key, []).append(round(value, 6))  # whole microseconds, as stored
    return {k: sorted(v) for k, v in groups.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_duration_quantiles_are_within_one_percent_of_rank(spark, scale):
    tables = scale_dir(scale)
    exact = _groups(duck(tables), """
        SELECT j.unified_job_template_id, epoch(r.finished_at) - epoch(r.started_at)
        FROM execution_runs r JOIN unified_jobs j ON j.id = r.unified_job_id
        WHERE r.started_at IS NOT NULL AND r.finished_at IS NOT NULL""")
    rows = reports.template_duration_quantiles(spark, tables).collect()
    assert {r.template_id for r in rows} == set(exact)
    for r in rows:
        values = exact[r.template_id]
        assert r.runs == len(values)
        assert _within_rank(values, round(r.p50_seconds, 6), 0.5)
        assert _within_rank(values, round(r.p95_seconds, 6), 0.95)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_queue_wait_quantiles_are_within_one_percent_of_rank(spark, scale):
    tables = scale_dir(scale)
    exact = _groups(duck(tables), """
        SELECT j.organization_id, epoch(r.started_at) - epoch(j.created_at)
        FROM unified_jobs j JOIN execution_runs r ON r.id = j.current_run_id
        WHERE r.started_at IS NOT NULL""")
    rows = reports.queue_wait_quantiles(spark, tables).collect()
    assert {r.organization_id for r in rows} == set(exact)
    for r in rows:
        values = exact[r.organization_id]
        assert r.jobs == len(values)
        for q, got in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _within_rank(values, round(got, 6), q), (r.organization_id, q, got)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_hosts_are_within_error_bounds(spark, scale):
    tables = scale_dir(scale)
    exact = dict(duck(tables).execute("""
        SELECT j.unified_job_template_id, count(DISTINCT lower(trim(e.host_name)))
        FROM job_events e JOIN unified_jobs j ON j.id = e.unified_job_id
        WHERE e.host_name IS NOT NULL AND j.unified_job_template_id IS NOT NULL
        GROUP BY 1""").fetchall())
    rows = reports.distinct_hosts_per_template(spark, tables).collect()
    assert {r.template_id for r in rows} == set(exact)
    errors = [abs(r.hosts - exact[r.template_id]) / exact[r.template_id] for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
