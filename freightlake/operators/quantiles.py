"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all of a group's values in one task's memory. This module counts the
values, ranks them across many tasks and selects the target ranks with a regular aggregation:

>>> ranked = rank_values(steps, ["warehouse"], "wait")
>>> ranked.groupBy("warehouse").agg(quantile("wait", 0.5), F.sum(OCCURRENCES))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from freightlake.operators.ordered import OrderedGroups, group_sum, sum_before
from freightlake.runtime.scratch import materialize

OCCURRENCES = "occurrences"


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with cumulative counts for :func:`quantile`.

    ``OCCURRENCES`` is the value's frequency; it is 0 for null, so quantiles ignore nulls.
    ``extra_aggs`` are additional per-value aggregates that can be summed alongside the quantiles.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        count(value_col).alias(OCCURRENCES), *extra_aggs
    )
    occurrences = col(OCCURRENCES)
    ordered = OrderedGroups.of(materialize(value_counts), keys, [value_col])
    return ordered.scan(
        _below=sum_before(occurrences), _total=group_sum(occurrences)
    ).rows


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate that linearly interpolates the value at rank ``fraction * (n - 1)``."""
    position = _quantile_position(fraction)
    lower = _value_at_rank(value_col, floor(position))
    upper = _value_at_rank(value_col, ceil(position))
    return lower + (upper.cast("double") - lower) * F.max(position - floor(position))


def lower_quantile(value_col: str, fraction: float) -> Column:
    """Like :func:`quantile`, but take the lower of two adjacent values instead of interpolating."""
    return _value_at_rank(value_col, floor(_quantile_position(fraction)))


def _quantile_position(fraction: float) -> Column:
    return (col("_total") - 1) * fraction


def _value_at_rank(value_col: str, rank: Column) -> Column:
    start_rank = col("_below")
    return F.max(
        when(
            (start_rank <= rank) & (rank < start_rank + col(OCCURRENCES)),
            col(value_col),
        )
    )
