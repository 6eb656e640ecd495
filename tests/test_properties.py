"""Summary-and-stitch algorithms against brute force on random inputs built to hit their edges.

Each algorithm cuts ordered data into buckets (seconds, hours, days) and
stitches per-bucket summaries. Random inputs here cluster around bucket
boundaries and repeat values, so ties and boundary crossings are common.
"""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from runlens.functions.prefix import with_prior_max
from runlens.operators.sequences import gap_profile
from runlens.operators.streaks import failure_streaks

T0 = datetime(2024, 1, 10, 23, 59, 0)


def _times(rng, n, spread_seconds):
    """Timestamps near T0, many on the same second or just across a boundary."""
    picks = []
    for _ in range(n):
        base = T0 + timedelta(seconds=rng.choice([0, 59, 60, 61, 3599, 3600, rng.randrange(spread_seconds)]))
        picks.append(base + timedelta(microseconds=rng.choice([0, 0, 1, 999_999, rng.randrange(1_000_000)])))
    return picks


@pytest.mark.parametrize("seed", range(4))
def test_prior_max_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    arrivals = _times(rng, 60, 7200)
    values = [rng.randrange(1000) for _ in arrivals]
    carried = rng.choice([None, 500])
    df = spark.createDataFrame(list(zip(range(60), arrivals, values)), "i INT, arrived TIMESTAMP, v INT")
    got = {r.i: r.prior for r in with_prior_max(
        df, "arrived", "v", "prior", F.lit(carried) if carried is not None else None).collect()}
    for i, (a, v) in enumerate(zip(arrivals, values)):
        earlier = [w for b, w in zip(arrivals, values) if b < a]
        if carried is not None:
            earlier.append(carried)
        assert got[i] == (max(earlier) if earlier else None), (i, a)


@pytest.mark.parametrize("seed", range(4))
def test_gap_profile_matches_brute_force(spark, seed):
    rng = random.Random(100 + seed)
    rows = [(rng.choice(["a", "b", "c"]), t) for t in _times(rng, 80, 4 * 3600)]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP")
    got = {r.k: (r.distinct_ts, r.first_ts, r.last_ts, r.max_gap_seconds, r.gaps_over)
           for r in gap_profile(df, "k", "ts", 120.0).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        ts = sorted({t for key, t in rows if key == k})
        gaps = [(b - a) / timedelta(microseconds=1) for a, b in zip(ts, ts[1:])]
        want[k] = (len(ts), ts[0], ts[-1], max(gaps, default=0) / 1e6, sum(g > 120e6 for g in gaps))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3] and got[k][4] == want[k][4]
        assert abs(got[k][3] - want[k][3]) < 1e-6


@pytest.mark.parametrize("seed", range(4))
def test_failure_streaks_match_brute_force(spark, seed):
    rng = random.Random(200 + seed)
    states = ["successful", "failed", "lost", "canceled"]
    rows = []
    for i in range(120):
        host = rng.choice([1, 2, 3])
        when = T0 + timedelta(hours=rng.choice([0, 1, 23, 24, 25, 48, rng.randrange(96)]),
                              seconds=rng.choice([0, 0, rng.randrange(60)]))
        rows.append((f"run-{i:03d}", host, rng.choice(states + ["failed", "failed"]), when))
    df = spark.createDataFrame(rows, "id STRING, runner_host_id BIGINT, state STRING, finished_at TIMESTAMP")
    got = {r.runner_host_id: (r.runs, r.failures, r.longest_streak, r.current_streak, r.current_streak_since)
           for r in failure_streaks(df).collect()}
    want = {}
    for host in {h for _, h, _, _ in rows}:
        ordered = sorted((t, i, s) for i, h, s, t in rows if h == host)
        longest = current = 0
        since = None
        for t, _, s in ordered:
            if s in ("failed", "lost"):
                current += 1
                since = since if current > 1 else t
                longest = max(longest, current)
            else:
                current, since = 0, None
        fails = sum(s in ("failed", "lost") for _, _, s in ordered)
        want[host] = (len(ordered), fails, longest, current, since if current else None)
    assert got == want
