"""Aggregates that select one row per group. Partial aggregation before the shuffle supports groups of any size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_by(value: Column | str, *order_by: Column | str) -> Column:
    """Return ``value`` from the first row when sorted by ``order_by``."""
    return F.min_by(value, F.struct(*order_by))


def last_by(value: Column | str, *order_by: Column | str) -> Column:
    """Return ``value`` from the last row when sorted by ``order_by``."""
    return F.max_by(value, F.struct(*order_by))
