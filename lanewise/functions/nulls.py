"""Null-handling helpers."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this filter is pushed down to the file scan."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )


def or_zero(value: Column | str) -> Column:
    """Return `value`, replacing null with zero."""
    return F.coalesce(value, F.lit(0))
