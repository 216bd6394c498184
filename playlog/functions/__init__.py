"""Column expressions shared by the jobs: fields, ids, timestamps, calendar."""

from playlog.functions.fields import field, is_header, parse_id, split_value, unquote
from playlog.functions.times import calendar_columns, is_weekend, parse_timestamp, weekday

__all__ = [
    "calendar_columns",
    "field",
    "is_header",
    "is_weekend",
    "parse_id",
    "parse_timestamp",
    "split_value",
    "unquote",
    "weekday",
]
