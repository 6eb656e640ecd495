"""Recurrence rules (RFC 5545, in UTC) as columns, for whole schedule tables.

A rule without BY parts whose step has a fixed length is arithmetic: its k-th
occurrence is the start plus k steps, so the next one, or how many lie in a
span, costs the same for a rule that fires every second as for a weekly one.
All other rules are a choice among days: the months of a span become rows, the
aligned ones become days, days are filtered by the BY parts and get their
times. Only the span asked for is expanded, or the time since the rule's start
where COUNT must be counted.

Week numbers (BYWEEKNO) are those of ISO weeks. A part that is not in RFC 5545
makes a rule invalid.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import DEFAULT_AS_OF, micros
from runlens.session import checkpoint_dir

SECOND = 1_000_000
DAY = 86_400 * SECOND
# Step lengths of the frequencies that have a fixed one.
STEPS = {"SECONDLY": SECOND, "MINUTELY": 60 * SECOND, "HOURLY": 3_600 * SECOND, "DAILY": DAY, "WEEKLY": 7 * DAY}
WEEKDAYS = ("MO", "TU", "WE", "TH", "FR", "SA", "SU")
END_OF_TIME = micros(datetime(9999, 12, 31))

_TIME = r"\d{8}(?:T\d{6}Z?)?"
_DAY = f"(?:{'|'.join(WEEKDAYS)})"
# The form of every part that a rule may have.
PARTS = {
    "FREQ": "SECONDLY|MINUTELY|HOURLY|DAILY|WEEKLY|MONTHLY|YEARLY",
    "INTERVAL": r"\+?0*[1-9]\d{0,8}",
    "COUNT": r"\d{1,9}",
    "UNTIL": _TIME,
    "WKST": _DAY,
    "BYMONTH": "0?[1-9]|1[0-2]",
    "BYWEEKNO": r"[+-]?(?:0?[1-9]|[1-4]\d|5[0-3])",
    "BYYEARDAY": r"[+-]?[0-9]{1,3}",
    "BYMONTHDAY": r"[+-]?(?:0?[1-9]|[12]\d|3[01])",
    "BYDAY": rf"(?:[+-]?\d{{1,2}})?{_DAY}",
    "BYHOUR": r"[01]?\d|2[0-3]",
    "BYMINUTE": r"[0-5]?\d",
    "BYSECOND": r"[0-5]?\d",
    "BYSETPOS": r"[+-]?[0-9]{1,3}",
}
LISTS = [name for name in PARTS if name.startswith("BY")]
_ITEM = "|".join(f"{name}=(?:{form})" + (f"(?:,(?:{form}))*" if name in LISTS else "") for name, form in PARTS.items())
_RULE = rf"^(?:{_ITEM})(?:;(?:{_ITEM}))*;?$"


def _instant(text: Column) -> Column:
    """Microseconds of a time such as 20240131T000000Z, or a date; NULL if it is none."""
    digits = F.rpad(F.regexp_replace(text, "[TZ]", ""), 14, "0")
    iso = F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    return F.unix_micros(iso.try_cast("timestamp"))


def _absent(*parts: str) -> Column:
    return F.greatest(*[F.col(part).isNotNull() for part in parts]) == F.lit(False)


def read_rules(schedules: DataFrame) -> DataFrame:
    """``schedule_id``, ``valid`` and the parts of each schedule's rule as columns.

    A rule without DTSTART starts at the schedule's ``next_run``. ``step`` is
    set for the rules that are arithmetic. The parts are checkpointed: later
    expressions name them often, and would repeat the parsing each time.
    """
    checkpoint_dir(schedules.sparkSession)
    text = F.upper(F.trim(F.regexp_replace("rrule", r"\s+", " ")))
    own_start = F.regexp_extract(text, rf"DTSTART[^: ]*:({_TIME})(?: |$)", 1)
    body = F.when(text.contains("RRULE:"), F.regexp_extract(text, "RRULE:([^ ]*)", 1)).when(
        ~text.contains("DTSTART"), text)
    part = lambda name: F.nullif(F.regexp_extract("_body", f"(?:^|;){name}=([^;]*)", 1), F.lit(""))
    rows = schedules.select(
        F.col("id").alias("schedule_id"), body.alias("_body"),
        F.when(text.contains("DTSTART"), _instant(own_start)).otherwise(F.unix_micros("next_run")).alias("_start"))
    rows = rows.select(
        "schedule_id", "_body", (F.floor(F.col("_start") / SECOND) * SECOND).alias("start"),
        part("FREQ").alias("freq"), F.coalesce(part("INTERVAL").try_cast("bigint"), F.lit(1)).alias("every"),
        part("COUNT").try_cast("bigint").alias("count"), part("UNTIL").alias("_until"),
        F.coalesce(F.array_position(F.array(*map(F.lit, WEEKDAYS)), part("WKST")) - 1, F.lit(0)).alias("wkst"),
        *[F.split(part(name), ",").alias(name.lower()) for name in LISTS])
    valid = (F.col("_body").rlike(_RULE) & F.col("freq").isNotNull() & F.col("start").isNotNull()
             & (F.col("_until").isNull() | _instant(F.col("_until")).isNotNull()))
    numbers = [F.col(x.lower()).cast("array<int>").alias(x.lower()) for x in LISTS if x != "BYDAY"]
    plain = _absent(*[x.lower() for x in LISTS])
    steps = F.create_map(*[F.lit(x) for pair in STEPS.items() for x in pair])
    return (rows.withColumn("valid", F.coalesce(valid, F.lit(False)))
            # Parts of invalid rules may not be numbers.
            .withColumns({x.lower(): F.when(F.col("valid"), F.col(x.lower())) for x in LISTS})
            .select("schedule_id", "valid", "start", "freq", "every", "count",
                    F.coalesce(_instant(F.col("_until")), F.lit(END_OF_TIME)).alias("until"), "wkst",
                    "byday", *numbers,
                    F.when(F.col("valid") & plain, steps[F.col("freq")] * F.col("every")).alias("step"))
            .checkpoint())


def _last_index() -> Column:
    """Number of the last occurrence of an arithmetic rule, from 0; below 0 if it has none."""
    by_time = F.floor((F.col("until") - F.col("start")) / F.col("step"))
    return F.least(by_time, F.col("count") - 1)


def span_of_steps(low: Column, high: Column) -> Column:
    """``first, last, n`` of an arithmetic rule's occurrences from ``low`` to ``high``, both inclusive.

    All in microseconds; ``n`` is 0 where there is none.
    """
    first = F.greatest(F.ceil((low - F.col("start")) / F.col("step")), F.lit(0))
    last = F.least(F.floor((high - F.col("start")) / F.col("step")), _last_index())
    at = lambda k: F.col("start") + k * F.col("step")
    return F.struct(at(first).alias("first"), at(last).alias("last"), F.greatest(last - first + 1, F.lit(0)).alias("n"))


def _within(part: str, *values: Column) -> Column:
    """True if a part is absent or lists one of the values."""
    return F.col(part).isNull() | F.arrays_overlap(part, F.array(*[v.cast("int") for v in values]))


def _days(rules: DataFrame) -> DataFrame:
    """One row per day between the columns ``from_us`` and ``to_us`` on which a rule may fire."""
    month_of = lambda us: F.trunc(F.date_from_unix_date(F.floor(us / DAY).cast("int")), "month")
    months = F.sequence(month_of(F.col("from_us")), month_of(F.col("to_us")), F.expr("INTERVAL 1 MONTH"))
    index = lambda day: F.year(day) * 12 + F.month(day)
    start_day = F.date_from_unix_date(F.floor(F.col("start") / DAY).cast("int"))
    rows = rules.filter("from_us <= to_us").withColumn("start_day", start_day).withColumn("month", F.explode(months))
    apart = index(F.col("month")) - index(F.col("start_day"))
    years = F.year("month") - F.year("start_day")
    no_day = _absent("byday", "bymonthday", "byyearday", "byweekno")
    rows = rows.filter(
        F.when(F.col("freq") == "MONTHLY", F.pmod(apart, "every") == 0)
        .when(F.col("freq") == "YEARLY", (F.pmod(years, "every") == 0)
              & (~(no_day & F.col("bymonth").isNull()) | (F.month("month") == F.month("start_day"))))
        .otherwise(F.lit(True)) & _within("bymonth", F.month("month")))
    rows = rows.withColumn("day", F.explode(F.sequence("month", F.last_day("month")))).drop("month")

    number, first_number = F.unix_date("day"), F.unix_date("start_day")
    weekday = F.pmod(number + 3, F.lit(7))
    week = lambda n: F.floor((n + 3 - F.col("wkst")) / 7)
    name = F.array(*map(F.lit, WEEKDAYS))[weekday]
    month_length = F.dayofmonth(F.last_day("day"))
    year_length = F.dayofyear(F.make_date(F.year("day"), F.lit(12), F.lit(31)))
    # The nth weekday counts within the month, or within the year for a yearly rule that names no month.
    yearly = (F.col("freq") == "YEARLY") & F.col("bymonth").isNull()
    at = F.when(yearly, F.dayofyear("day")).otherwise(F.dayofmonth("day"))
    length = F.when(yearly, year_length).otherwise(month_length)
    nth, nth_last = F.ceil(at / 7).cast("int"), F.ceil((length - at + 1) / 7).cast("int")
    # Ordinals have a meaning for months and years only.
    listed = F.exists("byday", lambda x: (F.right(x, F.lit(2)) == name) & (
        (F.length(x) == 2) | ~F.col("freq").isin("MONTHLY", "YEARLY")
        | F.regexp_replace(x, "[A-Z]", "").try_cast("int").isin(nth, -nth_last)))
    weeks = F.weekofyear(F.make_date(F.extract(F.lit("YEAROFWEEK"), "day"), F.lit(12), F.lit(28)))
    start_fits = (F.when(~no_day | ~F.col("freq").isin("WEEKLY", "MONTHLY", "YEARLY"), F.lit(True))
                  .when(F.col("freq") == "WEEKLY", F.pmod(number - first_number, F.lit(7)) == 0)
                  .otherwise(F.dayofmonth("day") == F.dayofmonth("start_day")))
    aligned = (F.when(F.col("freq") == "DAILY", F.pmod(number - first_number, "every") == 0)
               .when(F.col("freq") == "WEEKLY", F.pmod(week(number) - week(first_number), "every") == 0)
               .otherwise(F.lit(True)))
    period = (F.when(F.col("freq") == "YEARLY", F.year("day")).when(F.col("freq") == "MONTHLY", index(F.col("day")))
              .when(F.col("freq") == "WEEKLY", week(number)).otherwise(number))
    return rows.filter(
        aligned & start_fits & (F.col("byday").isNull() | listed)
        & _within("bymonthday", F.dayofmonth("day"), F.dayofmonth("day") - month_length - 1)
        & _within("byyearday", F.dayofyear("day"), F.dayofyear("day") - year_length - 1)
        & _within("byweekno", F.weekofyear("day"), F.weekofyear("day") - weeks - 1)
    ).withColumn("period", period.cast("bigint")).withColumn("midnight", number.cast("bigint") * DAY).drop("start_day", "day")


def _times(days: DataFrame) -> DataFrame:
    """One row ``us`` per time of each day at which the rule may fire."""
    second = F.col("start") / SECOND
    own = {"byhour": F.floor(second / 3600) % 24, "byminute": F.floor(second / 60) % 60, "bysecond": second % 60}
    hours, minutes, seconds = (F.coalesce(x, F.array(value.cast("int"))) for x, value in own.items())
    listed = F.flatten(F.flatten(F.transform(hours, lambda h: F.transform(minutes, lambda m: F.transform(
        seconds, lambda s: F.col("midnight") + (h.cast("bigint") * 3600 + m * 60 + s) * SECOND)))))
    # Rules with steps below a day: the steps that fall on this day, filtered, with the finer parts listed.
    unit = F.create_map(*[F.lit(x) for pair in STEPS.items() for x in pair])[F.col("freq")]
    step, base = unit * F.col("every"), F.floor(F.col("start") / unit) * unit
    first = base + F.ceil((F.col("midnight") - base) / step) * step
    steps = F.when(first < F.col("midnight") + DAY, F.sequence(first, F.col("midnight") + DAY - 1, step)).otherwise(
        F.array().cast("array<bigint>"))
    fits = lambda part, value: F.col(part).isNull() | F.array_contains(part, value.cast("int"))
    clock = lambda us, length, size: F.floor(us / (length * SECOND)) % size
    steps = F.filter(steps, lambda us: fits("byhour", clock(us, 3600, 24))
                     & ((F.col("freq") == "HOURLY") | fits("byminute", clock(us, 60, 60)))
                     & ((F.col("freq") != "SECONDLY") | fits("bysecond", clock(us, 1, 60))))
    fine_minutes = F.when(F.col("freq") == "HOURLY", minutes).otherwise(F.array(F.lit(0)))
    fine_seconds = F.when(F.col("freq") != "SECONDLY", seconds).otherwise(F.array(F.lit(0)))
    finer = F.flatten(F.flatten(F.transform(steps, lambda us: F.transform(fine_minutes, lambda m: F.transform(
        fine_seconds, lambda s: us + (m.cast("bigint") * 60 + s) * SECOND)))))
    below_day = F.col("freq").isin("HOURLY", "MINUTELY", "SECONDLY")
    timed = days.withColumn("us", F.explode(F.array_distinct(F.when(below_day, finer).otherwise(listed))))
    length = F.when(below_day, unit).otherwise(F.lit(DAY))
    return timed.withColumn("period", F.when(below_day, F.floor(F.col("us") / length)).otherwise(F.col("period")))


def calendar_occurrences(rules: DataFrame, low: Column, high: Column) -> DataFrame:
    """``schedule_id, us`` of the rules that are not arithmetic, from ``low`` to ``high``, both inclusive."""
    # Positions and counts need whole periods, or all occurrences so far.
    period = F.when(F.col("freq") == "YEARLY", 366).when(F.col("freq") == "MONTHLY", 31).when(
        F.col("freq") == "WEEKLY", 7).otherwise(1)
    slack = F.when(F.col("bysetpos").isNotNull(), period * F.lit(DAY)).otherwise(F.lit(0))
    begin = F.when(F.col("count").isNotNull(), F.col("start")).otherwise(F.greatest(low, F.col("start")))
    open_rules = rules.filter(F.col("valid") & F.col("step").isNull()).withColumns({"_low": low, "_high": high})
    spans = open_rules.withColumns({
        "from_us": begin - slack, "to_us": F.least(F.least(F.col("_high"), F.col("until")) + slack, F.lit(END_OF_TIME))})
    timed = _times(_days(spans))
    listed = timed.filter(F.col("bysetpos").isNull())
    in_period = Window.partitionBy("schedule_id", "period")
    placed = (timed.filter(F.col("bysetpos").isNotNull())
              .withColumn("_at", F.row_number().over(in_period.orderBy("us")))
              .withColumn("_of", F.count(F.lit(1)).over(in_period))
              .filter(_within("bysetpos", F.col("_at"), F.col("_at") - F.col("_of") - 1)).drop("_at", "_of"))
    real = listed.unionByName(placed).filter("us >= start AND us <= until")
    counted = real.filter(F.col("count").isNotNull()).withColumn(
        "_nth", F.row_number().over(Window.partitionBy("schedule_id").orderBy("us"))).filter("_nth <= count").drop("_nth")
    return (real.filter(F.col("count").isNull()).unionByName(counted)
            .filter("us >= _low AND us <= _high").select("schedule_id", "us"))


def _first_after(rules: DataFrame, after: int) -> DataFrame:
    """``schedule_id, _next``: the first occurrence from ``after`` on of the rules that are not arithmetic.

    The search gallops: it looks at a short span first, and only rules without a
    hit go on with a much longer one. Rules that fire by the minute or second
    start with days, since each day may hold thousands of occurrences.
    """
    dense = F.when(F.col("freq") == "SECONDLY", 4).when(F.col("freq") == "MINUTELY", 32)
    # A rule with COUNT tells from its start on whether it is spent.
    since = F.when(F.col("count").isNotNull(), F.col("start")).otherwise(F.greatest(F.lit(after), F.col("start")))
    # The calendar repeats every 400 years, so a rule that fires at all does so within that many of its intervals.
    cycle = F.greatest(F.col("_from"), F.lit(after)) + F.least("every", F.lit(25)) * F.lit(146_097 * DAY)
    waiting = rules.filter(F.col("valid") & F.col("step").isNull()).withColumn("_from", since).withColumns({
        "_span": F.coalesce(dense, F.lit(400)).cast("bigint") * DAY, "_growth": F.when(dense.isNull(), 64).otherwise(8),
        "_end": F.least(cycle, F.col("until"), F.lit(END_OF_TIME))})
    found = rules.select("schedule_id", F.lit(None).cast("bigint").alias("_next")).limit(0)
    while True:
        waiting = waiting.withColumn("_to", F.least(F.col("_from") + F.col("_span"), "_end"))
        hits = calendar_occurrences(waiting, F.col("_from"), F.col("_to")).groupBy("schedule_id").agg(
            F.min(F.when(F.col("us") >= after, F.col("us"))).alias("_next"), F.count(F.lit(1)).alias("_fired"))
        seen = waiting.join(hits, "schedule_id", "left").checkpoint()
        found = found.unionByName(seen.filter("_next IS NOT NULL").select("schedule_id", "_next"))
        spent = F.coalesce(F.col("_fired") >= F.col("count"), F.lit(False))
        waiting = seen.filter(F.col("_next").isNull() & ~spent & (F.col("_to") < F.col("_end"))).withColumns({
            "_from": F.when(F.col("count").isNotNull(), F.col("_from")).otherwise(F.col("_to") + 1),
            "_span": F.least(F.col("_span") * F.col("_growth"), F.lit(END_OF_TIME // 3))}).drop("_next", "_fired", "_to")
        if waiting.isEmpty():
            return found


def next_occurrences(schedules: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """``(schedule_id, next_run, rule_status)`` for every schedule.

    ``next_run`` is the first occurrence strictly after ``as_of``; the status is
    ok, exhausted (nothing follows) or invalid.
    """
    rules, after = read_rules(schedules), micros(as_of) + 1
    steps = span_of_steps(F.lit(after), F.lit(END_OF_TIME))
    upcoming = F.when(F.col("valid"), F.coalesce("_next", F.when(steps["n"] > 0, steps["first"])))
    return rules.join(_first_after(rules, after), "schedule_id", "left").select(
        "schedule_id", F.timestamp_micros(upcoming).alias("next_run"),
        F.when(~F.col("valid"), "invalid").when(upcoming.isNull(), "exhausted").otherwise("ok").alias("rule_status"))


def missed_occurrences(schedules: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Occurrences from each schedule's ``next_run`` to ``as_of`` that never ran, if there are any.

    ``next_run`` is the first occurrence not handled yet: it stands still while
    a schedule is disabled or overdue.
    """
    waiting = schedules.select(F.col("id").alias("schedule_id"), "enabled", F.unix_micros("next_run").alias("_due"))
    rules = read_rules(schedules).filter("valid").join(waiting, "schedule_id").filter(F.col("_due") <= micros(as_of))
    high = F.lit(micros(as_of))
    steps = rules.filter(F.col("step").isNotNull()).select(
        "schedule_id", span_of_steps(F.col("_due"), high).alias("s")).filter("s.n > 0").select(
        "schedule_id", F.col("s.n").alias("missed"), F.col("s.first").alias("first"), F.col("s.last").alias("last"))
    dates = calendar_occurrences(rules, F.col("_due"), high).groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("missed"), F.min("us").alias("first"), F.max("us").alias("last"))
    return steps.unionByName(dates).join(waiting, "schedule_id").select(
        "schedule_id", F.when(~F.col("enabled"), "disabled").otherwise("overdue").alias("reason"), "missed",
        F.timestamp_micros("first").alias("first_missed"), F.timestamp_micros("last").alias("last_missed"))


def launches_per_hour(schedules: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """``schedule_id, hour_us, launches`` that the rules of ``schedules`` bring within ``days`` after ``as_of``.

    A schedule launches at its ``next_run``, or at ``as_of`` if that has passed,
    and then at every later occurrence of its rule.
    """
    now, end, hour = micros(as_of), micros(as_of + timedelta(days=days)), 3_600 * SECOND
    first = schedules.select(F.col("id").alias("schedule_id"),
                             F.greatest(F.unix_micros("next_run"), F.lit(now)).alias("_first")).filter(
        F.col("_first") <= end)
    rules = read_rules(schedules).filter("valid").join(first, "schedule_id")
    start_of = lambda us: F.floor(us / hour) * hour
    hours = rules.filter(F.col("step").isNotNull()).withColumn(
        "hour_us", F.explode(F.sequence(start_of(F.col("_first")), start_of(F.lit(end)), F.lit(hour))))
    inside = span_of_steps(F.greatest(F.col("hour_us"), F.col("_first") + 1),
                           F.least(F.col("hour_us") + hour - 1, F.lit(end)))
    steps = hours.select("schedule_id", "hour_us", inside["n"].alias("launches"))
    dates = calendar_occurrences(rules, F.col("_first") + 1, F.lit(end)).select(
        "schedule_id", start_of(F.col("us")).alias("hour_us"), F.lit(1).cast("bigint").alias("launches"))
    firsts = first.select("schedule_id", start_of(F.col("_first")).alias("hour_us"), F.lit(1).cast("bigint").alias("launches"))
    return firsts.unionByName(steps).unionByName(dates).groupBy("schedule_id", "hour_us").agg(
        F.sum("launches").alias("launches")).filter("launches > 0")
