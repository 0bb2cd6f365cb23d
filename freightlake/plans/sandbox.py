"""Temporary lakehouses that let jobs with writes run against a read-only data folder."""

from pyspark.sql import SparkSession

from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import scratch_folder
from freightlake.sources.datasets import BRONZE, SILVER
from freightlake.sources.tables import BatchId


def empty_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse in the shared scratch folder."""
    return Lakehouse(spark, scratch_folder(spark))


def lakehouse_over_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse that reads Bronze in place from ``data_dir``."""
    return Lakehouse(spark, scratch_folder(spark), bronze_path=BRONZE.path(data_dir))


def lakehouse_with_history(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse from ``data_dir``, reading Bronze in place and copying Silver."""
    lake = lakehouse_over_bronze(spark, data_dir)
    copy_silver(lake, data_dir)
    return lake


def copy_bronze(lake: Lakehouse, data_dir: str) -> None:
    """Copy Bronze from ``data_dir`` into the lakehouse, so that it can be appended to."""
    lake.bronze.append(BRONZE.read(lake.spark, data_dir), BatchId("history", 0))


def copy_silver(lake: Lakehouse, data_dir: str) -> None:
    """Copy Silver from ``data_dir`` into the lakehouse, so that it can be merged into."""
    lake.silver.replace(SILVER.read(lake.spark, data_dir))
