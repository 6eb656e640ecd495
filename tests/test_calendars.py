"""Recurrence rules in columns give what a plain walk through each rule gives."""

import time
from datetime import datetime, timedelta, timezone

import pytest
from dateutil.rrule import rrulestr

from runlens.operators.calendars import launches_per_hour, missed_occurrences, next_occurrences

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
STARTS = ["20231103T051500Z", "20231231T235959Z", "20200229T120000Z", "20240131T000000Z", "20240315T070000Z"]
RULES = [
    "FREQ=MINUTELY;INTERVAL=15", "FREQ=HOURLY;INTERVAL=7;COUNT=100", "FREQ=DAILY", "FREQ=DAILY;COUNT=3",
    "FREQ=DAILY;UNTIL=20240210T000000Z", "FREQ=DAILY;INTERVAL=3;BYHOUR=2,14;BYMINUTE=0,30", "FREQ=DAILY;BYMONTH=3",
    "FREQ=WEEKLY;INTERVAL=2", "FREQ=WEEKLY;BYDAY=MO,FR", "FREQ=WEEKLY;INTERVAL=2;BYDAY=SU,MO;WKST=SU",
    "FREQ=WEEKLY;INTERVAL=3;BYDAY=TU,SU;COUNT=9", "FREQ=WEEKLY;BYMONTH=2,6", "FREQ=MONTHLY", "FREQ=MONTHLY;INTERVAL=5",
    "FREQ=MONTHLY;BYMONTHDAY=-1,15", "FREQ=MONTHLY;BYDAY=2TU,-1FR", "FREQ=MONTHLY;BYDAY=FR;BYMONTHDAY=13",
    "FREQ=MONTHLY;BYDAY=MO,TU,WE,TH,FR;BYSETPOS=-1", "FREQ=MONTHLY;BYDAY=MO,TU,WE,TH,FR;BYSETPOS=1,-2;COUNT=6",
    "FREQ=YEARLY", "FREQ=YEARLY;BYMONTH=2;BYMONTHDAY=29", "FREQ=YEARLY;BYMONTH=2;BYMONTHDAY=30", "FREQ=YEARLY;BYMONTH=4,11",
    "FREQ=YEARLY;BYDAY=10MO", "FREQ=YEARLY;BYMONTH=3;BYDAY=-1SU", "FREQ=YEARLY;BYYEARDAY=1,100,-1", "FREQ=YEARLY;INTERVAL=3",
    "FREQ=YEARLY;BYWEEKNO=1,20;BYDAY=MO", "FREQ=YEARLY;BYDAY=TH;BYSETPOS=5", "FREQ=HOURLY;BYMONTH=2;BYMINUTE=5,50",
    "FREQ=HOURLY;INTERVAL=5;BYHOUR=1,2,3", "FREQ=MINUTELY;INTERVAL=20;BYDAY=SA", "FREQ=MINUTELY;BYHOUR=4;BYSECOND=7",
    "FREQ=DAILY;BYHOUR=1,5,9;BYSETPOS=2",
]


def schedule_rows(spark, texts, next_run, enabled=True):
    rows = [(i, enabled, next_run, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "id BIGINT, enabled BOOLEAN, next_run TIMESTAMP, rrule STRING")


@pytest.fixture(scope="module")
def texts():
    return [f"DTSTART:{start} RRULE:{rule}" for start in STARTS for rule in RULES]


def utc(value):
    return None if value is None else value.astimezone(timezone.utc)


def walk(text, low, high):
    return rrulestr(text).between(low, high, inc=True)


def test_next_occurrence_equals_a_walk(spark, texts):
    got = {r.schedule_id: r for r in next_occurrences(schedule_rows(spark, texts, AS_OF), AS_OF).collect()}
    wrong = []
    for i, text in enumerate(texts):
        expected = None if "BYMONTHDAY=30" in text else rrulestr(text).after(AS_OF)
        if (utc(got[i].next_run), got[i].rule_status) != (expected, "ok" if expected else "exhausted"):
            wrong.append((text, got[i], expected))
    assert not wrong, wrong[:5]


def test_missed_occurrences_equal_a_walk(spark, texts):
    due = AS_OF - timedelta(days=40, hours=3)
    got = {r.schedule_id: r for r in missed_occurrences(schedule_rows(spark, texts, due, enabled=False), AS_OF).collect()}
    wrong = []
    for i, text in enumerate(texts):
        hits = walk(text, due, AS_OF)
        row = got.get(i)
        found = row and (row.reason, row.missed, utc(row.first_missed), utc(row.last_missed))
        if found != (("disabled", len(hits), hits[0], hits[-1]) if hits else None):
            wrong.append((text, row, hits[:1], len(hits)))
    assert not wrong, wrong[:5]


def test_launches_per_hour_equal_a_walk(spark, texts):
    got: dict = {}
    for r in launches_per_hour(schedule_rows(spark, texts, AS_OF - timedelta(days=1)), AS_OF).collect():
        got.setdefault(r.schedule_id, {})[r.hour_us // 3_600_000_000] = r.launches
    for i, text in enumerate(texts):
        hits = [AS_OF, *(x for x in walk(text, AS_OF, AS_OF + timedelta(days=7)) if x > AS_OF)]
        hours = [int(x.timestamp()) // 3600 for x in hits]
        assert got[i] == {h: hours.count(h) for h in set(hours)}, text


def test_a_rule_of_seconds_from_long_ago_answers_at_once(spark):
    rows = schedule_rows(spark, ["DTSTART:20030101T000000Z RRULE:FREQ=SECONDLY;INTERVAL=7"], AS_OF)
    found = next_occurrences(rows, AS_OF).first()
    assert found.rule_status == "ok" and 0 < (utc(found.next_run) - AS_OF).total_seconds() <= 7


@pytest.mark.parametrize("rule", ["BYDAY=MO,TU,WE,TH,FR", "BYDAY=MO,TU,WE,TH,FR;COUNT=50", "BYMONTH=12;BYMONTHDAY=24"])
def test_dense_rules_are_not_expanded_for_a_year(spark, rule):
    """A rule that fires every second on some days; expanded for a year it has millions of occurrences."""
    text = f"DTSTART:20230131T061500Z RRULE:FREQ=SECONDLY;{rule}"
    begin = time.monotonic()
    found = next_occurrences(schedule_rows(spark, [text], AS_OF), AS_OF).first()
    assert time.monotonic() - begin < 40
    assert utc(found.next_run) == {"BYDAY=MO,TU,WE,TH,FR": AS_OF + timedelta(seconds=1),
                                   "BYMONTH=12;BYMONTHDAY=24": datetime(2024, 12, 24, tzinfo=timezone.utc)}.get(rule)


def test_texts_that_are_no_rule_are_invalid(spark):
    wrong = [None, "", "RRULE:", "nonsense", "FREQ=FORTNIGHTLY", "FREQ=DAILY;INTERVAL=0", "FREQ=DAILY;BYHOUR=25",
             "INTERVAL=2", "FREQ=DAILY;BYDAY=XX", "DTSTART:20231301T000000Z RRULE:FREQ=DAILY", "DTSTART:20240101T000000Z"]
    schedules = schedule_rows(spark, wrong, AS_OF - timedelta(days=9))
    found = next_occurrences(schedules, AS_OF).collect()
    assert len(found) == len(wrong) and {(r.next_run, r.rule_status) for r in found} == {(None, "invalid")}
    assert missed_occurrences(schedules, AS_OF).isEmpty()


def test_a_rule_without_start_begins_at_the_next_run(spark):
    found = next_occurrences(schedule_rows(spark, ["FREQ=DAILY;COUNT=3"], AS_OF - timedelta(days=1)), AS_OF).first()
    assert utc(found.next_run) == AS_OF + timedelta(days=1)
