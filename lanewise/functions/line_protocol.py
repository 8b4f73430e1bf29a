"""Serialize rows as line-protocol points for time-series stores such as InfluxDB."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape(text: Column, special_characters: str) -> Column:
    escaped = F.regexp_replace(text, f"[{special_characters}]", r"\\$0")
    return F.replace(escaped, F.lit("\n"), F.lit(r"\n"))


def tag(name: str, value: Column) -> Column:
    """Format a tag as `name=value`. Return null for an empty value, since the protocol disallows empty tags."""
    text = value.cast("string")
    return F.when(text != "", F.concat(F.lit(f"{name}="), _escape(text, ", =")))


def float_field(name: str, value: Column) -> Column:
    """Format a float field as `name=value`, or return null for a null value."""
    return F.concat(F.lit(f"{name}="), value.cast("string"))


def integer_field(name: str, value: Column) -> Column:
    """Format an integer field as `name=value` with the `i` suffix, or return null for a null value."""
    return F.concat(float_field(name, value), F.lit("i"))


def text_field(name: str, value: Column) -> Column:
    """Format a string field as `name="value"`, or return null for a null value."""
    return F.concat(F.lit(f'{name}="'), _escape(value, r'"\\'), F.lit('"'))


def point(
    measurement: str,
    tags: Sequence[Column],
    fields: Sequence[Column],
    timestamp_ns: Column,
) -> Column:
    """Build one line-protocol point, omitting null tags and fields."""
    series_key = F.concat_ws(",", F.lit(measurement), *tags)
    return F.concat_ws(
        " ", series_key, F.concat_ws(",", *fields), timestamp_ns.cast("string")
    )
