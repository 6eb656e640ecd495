"""Run time split at midnight, and shifts of durations, on rows made up for the test."""

import datetime as dt

import pytest

from runlens.operators import usage

UTC = dt.timezone.utc
JOBS = "id BIGINT, organization_id BIGINT, unified_job_template_id BIGINT"
RUNS = "id STRING, unified_job_id BIGINT, state STRING, started_at TIMESTAMP, finished_at TIMESTAMP"


def at(day, hour=0, second=0):
    return dt.datetime(2024, 1, day, hour, 0, second, tzinfo=UTC)


def test_each_day_gets_its_part_of_a_long_run(spark):
    jobs = spark.createDataFrame([(1, 10, 1), (2, None, 1)], JOBS)
    runs = spark.createDataFrame([
        ("long", 1, "successful", at(1, 18), at(3, 6)),
        ("ends at midnight", 2, "failed", at(1, 12), at(2)),
        ("goes on", 3, "running", at(30, 23), None),
        ("never ended", 1, "failed", at(5), None),
        ("backwards", 1, "failed", at(6), at(5)),
        ("never began", 1, "failed", None, at(5)),
    ], RUNS)
    found = {(r.day.day, r.organization_id): (r.runs, r.seconds / 3600, r.share)
             for r in usage.organization_usage(runs, jobs).collect()}
    assert found == {(1, 10): (1, 6, 6 / 18), (1, None): (1, 12, 12 / 18), (2, 10): (1, 24, 1), (3, 10): (1, 6, 1),
                     (30, None): (1, 1, 1)}
    assert usage.organization_usage(runs.limit(0), jobs).isEmpty()


def test_a_shift_is_found_where_it_was_put(spark):
    jobs = spark.createDataFrame([(1, 10, 1), (2, 10, 2), (3, 10, 3)], JOBS)
    shifted = [(f"a{i:02}", 1, "successful", at(1 + i // 5, i % 5), at(1 + i // 5, i % 5, 20 + i % 2 + 30 * (i >= 13)))
               for i in range(30)]
    constant = [(f"b{i:02}", 2, "successful", at(1 + i), at(1 + i, 0, 9)) for i in range(25)]
    few = [(f"c{i:02}", 3, "successful", at(1 + i), at(1 + i, 0, i)) for i in range(19)]
    runs = spark.createDataFrame(shifted + constant + few, RUNS)
    row, = usage.duration_shifts(runs, jobs).collect()
    assert (row.template_id, row.runs, row.first_run_id) == (1, 30, "a13")
    assert row.before_seconds == pytest.approx(20 + 6 / 13) and row.after_seconds == pytest.approx(50 + 9 / 17)
    assert 0.99 < row.explained < 1
