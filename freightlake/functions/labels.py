"""Build label columns from named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default``. Null counts as false."""
    return coalesce(*_build_label_columns(conditions), lit(default))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return concat_ws(",", *_build_label_columns(conditions))


def _build_label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]
