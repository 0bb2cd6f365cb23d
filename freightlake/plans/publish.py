"""Expose tables to downstream consumers, either in place or as copies in the analytics store."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from freightlake.operators.keyed import union_all
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.marts import MARTS
from freightlake.plans.star import DIMENSIONS, FACT, fact_table
from freightlake.runtime.session import run_concurrently
from freightlake.sources.tables import KeyedTable
from freightlake.sources.targets import Target

log = logging.getLogger(__name__)


def publish(lake: Lakehouse, target: Target) -> dict[str, DataFrame]:
    """Overwrite the published dimensions, then the fact table, then the marts.

    Returns each table as read back from the target, keyed by its upper-case published name.
    """

    def publish_table(entry: tuple[str, KeyedTable]) -> tuple[str, DataFrame]:
        name, df = entry[0].upper(), entry[1].read()
        target.write(name, df)
        log.info("%s published to %s", name, target)
        return name, target.read(lake.spark, name, df.schema)

    steps = [
        [(dimension.name, dimension.table(lake)) for dimension in DIMENSIONS],
        [(FACT, fact_table(lake))],
        [(mart.name, mart.table(lake)) for mart in MARTS],
    ]
    return dict(
        entry
        for tables in steps
        for entry in run_concurrently(lake.spark, publish_table, tables)
    )


def get_table_locations(lake: Lakehouse) -> dict[str, str]:
    """Return the locations where external tools can read Silver and the twelve Gold tables."""
    tables = {"silver_shipments": lake.silver, FACT: fact_table(lake)}
    tables |= {source.name: source.table(lake) for source in (*DIMENSIONS, *MARTS)}
    return {name: table.location for name, table in tables.items()}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
