"""As-of join: match each row to the nearest preceding or following row of another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.operators.ordered import OrderedGroups, last_before


def asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    candidate_time: str,
    name: str,
    tie_break: str | None = None,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each row to the latest candidate with the same key at or before its timestamp.

    The match is added as a struct column ``name`` holding the candidate's non-key columns, or null
    if unmatched. Null keys and timestamps never match. ``forward`` selects the earliest candidate
    at or after the row instead, and ``strict`` excludes exact timestamp matches. Ties between
    candidates are resolved by the highest ``tie_break``.

    Both sides are unioned into one timeline per key, so cost scales with the sum of their sizes,
    not the product as in a range join. Both should be cheap to read; see :class:`OrderedGroups`.
    """
    direction = -1 if forward else 1
    value_cols = [column for column in candidates.columns if column not in keys]
    right = drop_nulls(candidates, *keys, candidate_time).select(
        *keys,
        (unix_micros(candidate_time) * direction).alias("_time"),
        lit(1 if strict else -1).alias("_turn"),
        (col(tie_break) if tie_break else lit(0)).alias("_tie"),
        struct(*value_cols).alias("_offer"),
    )
    left = rows.select(
        "*",
        (unix_micros(row_time) * direction).alias("_time"),
        lit(0).alias("_turn"),
        # Salt the sort order so rows with the same key and timestamp can span slices.
        F.hash(*rows.columns).alias("_spread"),
    )
    order_by = ["_time", "_turn", "_tie", "_spread"]
    timeline = OrderedGroups.of(union_all([left, right]), keys, order_by)
    matched = timeline.scan(**{name: last_before(col("_offer"))}).rows
    return matched.where(col("_turn") == 0).select(*rows.columns, name)
