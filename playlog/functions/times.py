"""Timestamp parsing and calendar fields for play times.

Play times are wall-clock values with no zone (``timestamp_ntz``). The lenient
parser takes the first six integers of ``yyyy-MM-dd HH:mm:ss`` text, ignores
anything after the seconds (fractions, offsets) and rolls out-of-range values
into the next unit, so hour 24 is midnight of the next day and 29 February of
a common year is 1 March. The strict parser accepts only exact, valid text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)"
_EXACT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_USUAL = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
"""Exact text that a cast reads alike, if it is a valid time."""
_LIMITS = (9_999, 120_000, 3_700_000, 90_000_000, 5_400_000_000, 320_000_000_000)
"""Largest year, and more months, days, hours, minutes and seconds than 9999 years have."""


def _part(raw: Column, index: int) -> Column:
    """The ``index``-th digit run (0-based) of the leading date-time shape.

    The shape is matched once per row: every part splits the same matched
    prefix, a common subexpression that code generation evaluates once.
    """
    matched = F.regexp_extract(raw, _SHAPE, 0)
    return F.get(F.split(matched, "[-: ]", -1), index).try_cast("bigint")


def _rolled_over(raw: Column, noon_as_midnight: bool = False) -> Column:
    """The time of the first six digit runs, each out-of-range value carried into the next unit."""
    parts = [_part(raw, i) for i in range(len(_LIMITS))]
    in_range = F.regexp_extract(raw, _SHAPE, 0) != ""
    for part, limit in zip(parts, _LIMITS):
        in_range = in_range & (part <= limit)
    year, month, day, hour, minute, second = parts
    if noon_as_midnight:
        hour = F.when(hour == 12, F.lit(0)).otherwise(hour)
    months = month - 1
    first_of_month = F.try_make_timestamp_ntz(
        (year + F.floor(months / 12)).cast("int"),
        (F.pmod(months, F.lit(12)) + 1).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0),
    )
    offset = F.make_dt_interval(
        (day - 1).cast("int"), hour.cast("int"), F.lit(0), (minute * 60 + second).cast("decimal(18,6)")
    )
    moved = F.when(in_range, first_of_month + offset)
    return F.when(F.year(moved).between(1, 9999), moved)


def parse_timestamp(raw: Column, lenient: bool = True, noon_as_midnight: bool = False) -> Column:
    """Parse log timestamp text into ``timestamp_ntz`` in whole seconds.

    ``lenient=True`` reads the first six digit runs with rollover and ignores
    trailing text; ``lenient=False`` returns a time only for exact, valid
    ``yyyy-MM-dd HH:mm:ss`` text with hours 00-23. ``noon_as_midnight=True``
    reads an hour written as 12 as 0 of the same day, as a 12-hour clock
    pattern without a marker does. Unparseable text gives null, as does a time
    outside the years 1 to 9999.
    """
    if lenient and not noon_as_midnight:
        # Most lines need no digit runs, which cost far more than a cast. In a lambda their long
        # expression stays out of the generated code, which the JVM compiles only while it is short.
        others = F.get(F.transform(F.array(raw), lambda text: _rolled_over(text)), 0)
        return F.coalesce(F.when(raw.rlike(_USUAL), raw.try_cast("timestamp_ntz")), others)
    lenient_value = _rolled_over(raw, noon_as_midnight)
    if lenient:
        return lenient_value
    _, month, day, hour, minute, second = (_part(raw, i) for i in range(len(_LIMITS)))
    exact = (
        raw.rlike(_EXACT)
        & month.between(1, 12)
        & (hour <= 23) & (minute <= 59) & (second <= 59)
        & (F.month(lenient_value) == month)
        & (F.dayofmonth(lenient_value) == day)
    )
    return F.when(F.coalesce(exact, F.lit(False)), lenient_value)


def weekday(ts: Column) -> Column:
    """Day of week with Sunday 0, Monday 1, ..., Saturday 6."""
    return F.dayofweek(ts) - 1


def is_weekend(ts: Column) -> Column:
    """True from 00:00:00 Saturday to 23:59:59 Sunday, wall clock."""
    return F.dayofweek(ts).isin(1, 7)


def calendar_columns(ts_name: str = "created_at") -> list[Column]:
    """Day of month, hour, minute and weekday (Sunday 0) of a play time."""
    ts = F.col(ts_name)
    return [
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        weekday(ts).alias("weekday"),
    ]
