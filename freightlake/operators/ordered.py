"""Skew-tolerant window functions.

A Spark window processes each group in one task, so hot keys such as a fallback label or a shared
login cause stragglers. :class:`OrderedGroups` range-partitions such groups into slices and runs
the window on each slice. Cross-slice state, such as the previous row or a running total, comes
from one summary row per slice. The result matches a plain window, which is used directly when no
group is skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from freightlake.operators.skew import sample_slices
from freightlake.runtime.scratch import materialize

_SLICE = "_slice"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class Scan:
    """A window calculation that can be computed per slice and merged across slices.

    ``over`` applies the window function to either rows or slice summaries. ``summary`` aggregates
    a slice, given the value and the row's sort key. ``combine`` merges the slice-local result with
    the carry from other slices, either of which may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous_row(*columns: Column | str) -> Scan:
    """Return the previous row's ``columns`` as a struct; null for a group's first row."""
    return Scan(struct(*columns), lambda value, window: lag(value).over(window), max_by)


def next_row(*columns: Column | str) -> Scan:
    """Return the next row's ``columns`` as a struct; null for a group's last row."""
    return Scan(
        struct(*columns), lambda value, window: lead(value).over(window), min_by
    )


def last_before(column: Column) -> Scan:
    """Return the last non-null value in the preceding rows."""
    return Scan(
        column,
        over=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
    )


def max_before(column: Column) -> Scan:
    """Return the maximum over the preceding rows."""
    return Scan(
        column,
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summary=lambda value, _: F.max(value),
        combine=greatest,
    )


def sum_before(column: Column) -> Scan:
    """Return the sum over the preceding rows; 0 for a group's first row."""
    return Scan(
        column,
        over=lambda value, window: zeroifnull(
            F.sum(value).over(_preceding_frame(window))
        ),
        summary=lambda value, _: F.sum(value),
        combine=lambda local, carry: local + zeroifnull(carry),
    )


def group_sum(column: Column) -> Scan:
    """Return the sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        column,
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda value, _: F.sum(value),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Chained operations share one shuffle.

    >>> timeline = OrderedGroups.of(events, ["shipment_id"], ["event_timestamp", "event_id"])
    >>> timeline.scan(before=previous_row("status")).rows
    """

    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_large: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``. The ``order_by`` columns should leave no ties within a group.

        The input is eagerly counted and sampled, so it should be cheap to read.
        """
        sort_key = struct(xxhash64(*keys).alias("_group"), *order_by)
        boundaries = _sample_slice_boundaries(df.select(sort_key.alias("position")))
        if not boundaries:
            return cls(df, keys, order_by, None)
        is_large = xxhash64(*keys).isin(
            sorted({group_hash for group_hash, _ in boundaries})
        )
        sliced = _assign_slice_ids(
            df, when(is_large, sort_key), [key_json for _, key_json in boundaries]
        )
        return cls(sliced, keys, order_by, is_large)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any columns added so far."""
        return self._sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``. Subsequent scans see only the matching rows."""
        return replace(self, _sliced=self._sliced.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column for each named window calculation."""
        if self._is_large is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            columns = {
                name: scan.over(scan.value, window) for name, scan in scans.items()
            }
            return replace(self, _sliced=self._sliced.withColumns(columns))

        window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        local_results = {
            name: scan.over(scan.value, window) for name, scan in scans.items()
        }
        combined = {
            name: scan.combine(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        # The number of slices has a fixed upper bound, so their summaries are safe to broadcast.
        carry = broadcast(materialize(self._carry(scans)))
        joined = self._sliced.withColumns(local_results).join(
            carry, struct(*self._keys, _SLICE) == col("_carried_to"), "left"
        )
        return replace(
            self, _sliced=joined.withColumns(combined).drop("_carried_to", "_carried")
        )

    def number_runs(self, name: str, starts_run: Column) -> "OrderedGroups":
        """Add a run id: the running count of ``starts_run`` rows, including the current row."""
        start_flag = when(starts_run, 1).otherwise(0)
        counted = self.scan(**{name: sum_before(start_flag)})._sliced
        return replace(self, _sliced=counted.withColumn(name, col(name) + start_flag))

    def group_by_slice(self, name: str, *columns: str) -> GroupedData:
        """Group by the keys, slice id and ``columns`` without an additional shuffle.

        The slice id is exposed as ``name`` and increases with the sort order within a group.
        """
        slice_id = lit(0) if self._is_large is None else col(_SLICE)
        return self._sliced.withColumn(name, slice_id).groupBy(
            *self._keys, name, *columns
        )

    def _carry(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the carry into each slice of a large group from the group's slice summaries."""
        sort_key = struct(*self._order)
        summaries = (
            self._sliced.where(self._is_large)
            .groupBy(*self._keys, _SLICE)
            .agg(
                *(
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_cols = [
            scan.over(col(name), window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            struct(*self._keys, _SLICE).alias("_carried_to"),
            struct(*carry_cols).alias("_carried"),
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_slice_boundaries(sort_keys: DataFrame) -> list[tuple[int, str]]:
    """Return the sorted slice lower bounds as (group hash, JSON sort key) pairs.

    The sample size, and therefore the number of boundaries, is bounded regardless of input size.
    """
    sampled = sample_slices(sort_keys)
    if sampled is None:
        return []
    sample, samples_per_slice = sampled
    group = col("position._group")
    rank = row_number().over(Window.partitionBy(group).orderBy("position")) - 1
    ranked = sample.select(
        group, rank.alias("rank"), to_json("position", _LOSSLESS_JSON_OPTIONS)
    )
    boundaries = ranked.where(
        (col("rank") > 0) & (col("rank") % samples_per_slice == 0)
    ).collect()
    return [(group_hash, key_json) for group_hash, _, key_json in sorted(boundaries)]


def _assign_slice_ids(
    df: DataFrame, sort_key: Column, boundaries: list[str]
) -> DataFrame:
    """Add a slice id: the number of boundaries at or before the sort key, or 0 if it is null.

    Boundaries are embedded in the plan as literals, so task retries are deterministic. The binary
    search uses one projection per step because projections support codegen and lambdas do not.
    """
    key_type = df.select(sort_key).schema[0].dataType.toNullable()
    df = df.withColumns({"_position": sort_key.cast(key_type), _SLICE: lit(0)})
    for step in reversed(range(len(boundaries).bit_length())):
        midpoints = boundaries[2**step - 1 :: 2 ** (step + 1)]
        midpoint_array = from_json(
            lit(f"[{','.join(midpoints)}]"), ArrayType(key_type), _LOSSLESS_JSON_OPTIONS
        )
        is_upper_half = get(midpoint_array, col(_SLICE)) <= col("_position")
        df = df.withColumn(
            _SLICE, 2 * col(_SLICE) + when(is_upper_half, 1).otherwise(0)
        )
    return df.drop("_position")
