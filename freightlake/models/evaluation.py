"""Model evaluation using the last week of history as a holdout set."""

import json
import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from freightlake.analytics.events import latest_sent_at
from freightlake.functions.clock import to_micros
from freightlake.runtime.files import Folder

log = logging.getLogger(__name__)

HOLDOUT = timedelta(days=7)
METRICS_FILE = "quality.json"


def is_held_out(timestamp_col: str, silver: DataFrame) -> Column:
    """Return whether the timestamp falls in the holdout period."""
    return unix_micros(timestamp_col) > unix_micros(latest_sent_at(silver)) - to_micros(
        HOLDOUT
    )


def report_metrics(
    spark: SparkSession, model_path: str, **metrics: float | None
) -> None:
    """Log holdout metrics and write them to the model directory."""
    metrics_json = json.dumps(metrics)
    log.info("quality of %s on held-out rows: %s", model_path, metrics_json)
    Folder(spark, model_path).write_text(METRICS_FILE, metrics_json)
