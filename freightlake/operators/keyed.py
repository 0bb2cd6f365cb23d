"""DataFrame helpers for deduplication, upserts, unions and null filtering."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values.

    Spark also applies the top-1 limit before the shuffle (a partial ``WindowGroupLimit``), so each
    input task shuffles only one row per key, regardless of the number of duplicates.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(column) for column in order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.where(col("_rank") == 1).drop("_rank")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all ``source`` rows plus the ``target`` rows whose key is not in ``source``."""
    return source.unionByName(target.join(source, list(keys), "left_anti"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(lambda acc, column: acc.where(col(column).isNotNull()), columns, df)


def collect_distinct_strings(df: DataFrame, column: Column | str) -> list[str]:
    """Collect the distinct non-null values of a low-cardinality column as sorted strings."""
    values = df.select(column).toDF("value").select(col("value").cast("string"))
    return sorted(
        value for (value,) in drop_nulls(values, "value").distinct().collect()
    )
