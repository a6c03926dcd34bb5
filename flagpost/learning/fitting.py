"""Shared training utilities: the holdout cutoff and the partitioning of examples for iterative fitting."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from flagpost.functions.instants import at_micros, shift_timestamp
from flagpost.sources.tables import get_time_range_micros

HOLDOUT_HORIZON = timedelta(hours=336)

# Training stops when the loss or gradient changes by less than tol. The iteration limit is effectively disabled.
CONVERGENCE_PARAMS = {"tol": 1e-5, "maxIter": 2**31 - 1}

_MIN_ROWS_PER_TASK = 50_000


def holdout_cutoff(comments: DataFrame, horizon: timedelta = HOLDOUT_HORIZON) -> Column:
    """Return the latest ``received_at`` minus ``horizon``. Rows received at or after this cutoff are held out."""
    _, latest_micros = get_time_range_micros(comments, "received_at")
    return shift_timestamp(at_micros(latest_micros), -horizon)


def cache_for_training(examples: DataFrame) -> DataFrame:
    """Coalesce cached ``examples`` to at most one partition per core, as each sends a full gradient per iteration."""
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    return examples.coalesce(min(num_cores, examples.count() // _MIN_ROWS_PER_TASK + 1))


def aggregation_depth(examples: DataFrame) -> int:
    """Return a tree aggregation depth that limits the fan-in of each step to about ten gradients."""
    return max(
        2, math.ceil(math.log10(examples.sparkSession.sparkContext.defaultParallelism))
    )
