"""Referential integrity checks for the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.plans.dimensions import DIMENSIONS
from freightlake.plans.star import FACT, Star


def check_referential_integrity(gold: Star, events: DataFrame) -> DataFrame:
    """Count the stored, missing, duplicate and unreferenced keys in each star schema table.

    Dimensions are checked against the fact table's foreign keys, and the fact table against
    ``events``. ``missing_keys`` and ``repeated_keys`` make joins drop or duplicate events and must
    be 0. ``unused_keys`` are harmless in a dimension, where they are left over from corrections.
    """
    audits = [
        _audit_keys(d.name, d.key, gold.members[d], gold.fact) for d in DIMENSIONS
    ]
    return union_all([*audits, _audit_keys(FACT, "event_id", gold.fact, events)])


def _audit_keys(
    name: str, key: str, table: DataFrame, referencing_df: DataFrame
) -> DataFrame:
    def select_keys(df: DataFrame, is_stored: bool) -> DataFrame:
        return drop_nulls(df, key).select(key, lit(is_stored).alias("is_stored"))

    def count(label: str, condition: Column) -> Column:
        return count_if(condition).alias(label)

    key_counts = (
        select_keys(table, True)
        .union(select_keys(referencing_df, False))
        .groupBy(key)
        .agg(count("stored", col("is_stored")), count("asked", ~col("is_stored")))
    )
    return key_counts.select(
        lit(name).alias("table_name"),
        count("stored_keys", col("stored") > 0),
        count("missing_keys", col("stored") == 0),
        count("repeated_keys", col("stored") > 1),
        count("unused_keys", col("asked") == 0),
    )
