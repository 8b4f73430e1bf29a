"""Strict numeric parsing and rounding down to a multiple."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast is too lenient for telemetry: it also accepts "NaN", "Infinity", "1d", "0x1p3" and tabs.
# Rejecting strings that match these patterns first restricts the cast to decimal numbers.
NON_NUMERIC_PATTERN = "[^0-9.eE+ -]"
NON_INTEGER_PATTERN = "[^0-9+ -]"


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double, ignoring surrounding spaces. Return null for invalid input."""
    value = F.when(~text.rlike(NON_NUMERIC_PATTERN), text).try_cast("double")
    # "1e999" overflows. Modulo infinity leaves finite values unchanged and turns infinite ones into NaN,
    # avoiding a comparison that would parse the text twice.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_integer(text: Column) -> Column:
    """Parse `text` as a 32-bit integer, ignoring surrounding spaces. Return null for invalid input."""
    return F.when(~text.rlike(NON_INTEGER_PATTERN), text).try_cast("int")


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return F.floor(value / step) * step
