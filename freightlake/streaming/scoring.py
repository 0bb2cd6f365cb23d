"""Streaming inference with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType
from pyspark.sql.streaming import StreamingQuery

from freightlake.models.delay_risk import DelayRiskModel
from freightlake.operators.keyed import drop_nulls
from freightlake.plans.bronze import decode_messages, with_topic_position
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.silver import enrich_events
from freightlake.schema import CREATED, POSITION, extend
from freightlake.sources.folders import AppendFolder
from freightlake.streaming.runner import start_stream


def delay_scores_table(lake: Lakehouse) -> AppendFolder:
    """Return the table of scores written by :func:`score_new_shipments`."""
    schema = extend(POSITION, shipment_id=StringType(), delay_probability=DoubleType())
    return lake.log("delay_scores", schema)


def score_new_shipments(
    messages: DataFrame, model_path: str, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Score each shipment creation message and append its delay probability."""
    created_df = drop_nulls(decode_messages(messages), "shipment_id").where(
        col("status") == CREATED
    )
    scored_df = with_topic_position(
        DelayRiskModel.load(model_path).score(enrich_events(created_df))
    )
    scores = scored_df.select(*POSITION.names, "shipment_id", "delay_probability")
    return start_stream(
        scores, lake.checkpoint("delay_scores"), delay_scores_table(lake).append, every
    )
