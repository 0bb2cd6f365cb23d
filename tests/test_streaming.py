"""Tests that streaming results are independent of batching, ordering, restarts and replays."""

import logging
import random
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from freightlake.models import delay_risk
from freightlake.plans import sandbox
from freightlake.plans.bronze import decode_messages, with_topic_position
from freightlake.plans.outbox import to_messages
from freightlake.plans.silver import enrich_events
from freightlake.schema import PAYLOAD
from freightlake.sources.datasets import (
    BRONZE,
    MESSAGES,
    REGISTER,
    SILVER,
    Dataset,
    stream_parquet,
)
from freightlake.sources.topics import FolderTopic
from freightlake.sql_definitions import load_sql
from freightlake.streaming import (
    hourly,
    queries,
    road_times,
    scoring,
    screening,
    shifts,
    tracking,
)
from freightlake.streaming.ingest import batch_log_table, batch_progress, ingest
from freightlake.streaming.upsert import upsert_silver
from tests.builders import (
    DAY,
    HOUR,
    at,
    bronze_row,
    make_df,
    message,
    make_edge_case_tables,
    payload,
    silver_row,
    table,
)
from tests.compare import assert_same_rows, run_sql, sorted_tuples


class FileStreamHarness:
    """Writes test files to a source directory and restarts a streaming job to process each one."""

    def __init__(self, lake, dataset: Dataset, start: Callable):
        self.lake = lake
        self.dataset = dataset
        self.start = start
        self.folder = Path(lake.root).with_name("feed")
        self.folder.mkdir()

    def add(self, rows):
        pq.write_table(
            table(rows, self.dataset.schema), self.folder / f"{uuid4().hex}.parquet"
        )

    def stream(self):
        return stream_parquet(self.lake.spark, str(self.folder), self.dataset.schema)

    def run(self, rows=None):
        if rows is not None:
            self.add(rows)
        query = self.start(self.stream(), self.lake)
        query.awaitTermination()
        return query

    def replay_last_batch(self):
        """Replay the last batch by simulating a crash between sink write and checkpoint commit."""
        commit = max(Path(self.lake.root).glob("checkpoints/*/commits/[0-9]*"))
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
        assert self.run().recentProgress[0].batchId == int(commit.name)

    def run_roughly(self, rows):
        """Process the rows in random order across three micro-batches, replaying the second."""
        rows = random.Random(0).sample(rows, len(rows))
        self.run(rows[0::3])
        self.run(rows[1::3])
        self.replay_last_batch()
        self.run(rows[2::3])


@dataclass
class StreamingJobSpec:
    dataset: Dataset
    start: Callable
    output: Callable


JOBS = {
    "stream_dead_letters": StreamingJobSpec(
        MESSAGES, screening.split_dead_letters, screening.dead_letters
    ),
    "stream_risk_alerts": StreamingJobSpec(
        MESSAGES, screening.raise_risk_alerts, screening.risk_alerts
    ),
    "stream_hourly_kpi": StreamingJobSpec(
        BRONZE, hourly.maintain_hourly_kpi, hourly.hourly_kpi
    ),
    "stream_driver_shifts": StreamingJobSpec(
        SILVER, shifts.maintain_shifts, shifts.driver_shifts
    ),
    "stream_pickup_to_delivery": StreamingJobSpec(
        SILVER, road_times.maintain_road_times, road_times.road_times
    ),
}


def run_edge_case_rows(lake, dataset, start):
    FileStreamHarness(lake, dataset, start).run_roughly(
        make_edge_case_tables()[dataset.name]
    )


def test_silver_upsert_keeps_latest_valid_records_despite_reordering_and_replay(
    lake, odd_data
):
    sandbox.copy_silver(lake, odd_data)
    run_edge_case_rows(lake, BRONZE, upsert_silver)
    assert_same_rows(
        lake.silver.read(), run_sql(load_sql("stream_silver_upsert"), odd_data)
    )


def test_stream_scoring_matches_batch_despite_reordering_and_replay(
    spark, lake, odd_data
):
    model_path = f"{lake.root}/model"
    model = delay_risk.train(SILVER.read(spark, odd_data), model_path)
    run_edge_case_rows(
        lake, MESSAGES, lambda df, _: scoring.score_new_shipments(df, model_path, lake)
    )
    scores = scoring.delay_scores_table(lake).read()
    events = with_topic_position(
        enrich_events(decode_messages(MESSAGES.read(spark, odd_data)))
    )
    created_events = events.where("status = 'CREATED' AND shipment_id IS NOT NULL")
    assert_same_rows(scores, model.score(created_events).select(*scores.columns))
    assert all(
        0 <= probability <= 1
        for (probability,) in sorted_tuples(scores, "delay_probability")
    )


def test_ingestion_appends_to_bronze_exactly_once_despite_reordering_and_replay(
    spark, lake, odd_data
):
    sandbox.copy_bronze(lake, odd_data)
    run_edge_case_rows(lake, MESSAGES, ingest)
    is_new = col("ingestion_timestamp") > at(100 * DAY)
    expected = run_sql(load_sql("decoded_messages"), odd_data).drop_columns(
        "is_readable"
    )
    assert_same_rows(
        lake.bronze.read().where(is_new).drop("ingestion_timestamp"), expected
    )
    assert_same_rows(lake.bronze.read().where(~is_new), BRONZE.read(spark, odd_data))


def test_supplied_topic_is_decoded_into_bronze(spark, supplied_data):
    bronze_df = queries.bronze_ingest(spark, supplied_data(0.1))
    expected = run_sql(load_sql("decoded_messages"), supplied_data(0.1))
    assert_same_rows(
        bronze_df.drop("ingestion_timestamp"), expected.drop_columns("is_readable")
    )


def test_ingestion_reports_offsets_and_backlog(spark, lake, caplog):
    harness = FileStreamHarness(lake, MESSAGES, ingest)
    with caplog.at_level(logging.INFO, "freightlake"):
        harness.run([message(11, "{}"), message(10, "{}")])
    harness.run([message(12, "{}"), message(5, "{}", partition=1)])
    harness.run()
    harness.add([message(13, "{}"), message(0, "{}", partition=2)])

    assert "batch 0, partition 0: offsets 10 to 11" in caplog.text
    progress = batch_progress(
        batch_log_table(lake).read(), spark.read.parquet(str(harness.folder))
    )
    assert sorted_tuples(
        progress, "batch_id", "row_count", "offset_ranges", "backlog_messages"
    ) == [
        (0, 2, "0:10-11", 4),
        (1, 2, "0:12-12 1:5-5", 2),
    ]
    assert progress.where("duration_seconds > 0 AND rows_per_second > 0").count() == 2


def test_rate_limited_topic_streams_through_catalog_tables(spark, lake):
    spark.sql("CREATE NAMESPACE streamed")
    catalog_lake = replace(lake, table_format="parquet", namespace="streamed")
    topic = FolderTopic(spark, f"{lake.root}/topic", files_per_batch=1)
    for event_id in ("a", "b"):
        topic.send(to_messages(make_df(spark, [payload(event_id)], PAYLOAD)))
    ingest(topic.stream(), catalog_lake).awaitTermination()
    upsert_silver(catalog_lake.bronze.stream(), catalog_lake).awaitTermination()
    assert sorted_tuples(
        batch_log_table(catalog_lake).read(), "batch_id", "row_count"
    ) == [(0, 1), (1, 1)]
    assert sorted_tuples(catalog_lake.silver.read(), "event_id") == [("a",), ("b",)]


def test_stream_config_is_applied_without_changing_session_config(spark, lake):
    original_conf = spark.conf.getAll
    FileStreamHarness(lake, MESSAGES, ingest).run([message(0, payload("e1"))])
    (file,) = Path(lake.root).glob("bronze/shipments/*/batch-*/*.parquet")
    parquet_file = pq.ParquetFile(file)
    ingestion_ts_metadata = parquet_file.metadata.row_group(0).column(
        parquet_file.metadata.num_columns - 1
    )
    assert ingestion_ts_metadata.statistics.has_min_max
    assert spark.conf.getAll == original_conf


def test_concurrent_streams_propagate_message_to_silver(lake):
    harness = FileStreamHarness(lake, MESSAGES, ingest)
    bronze_query = ingest(harness.stream(), lake, every="1 second")
    silver_query = upsert_silver(lake.bronze.stream(), lake, every="1 second")
    try:
        harness.add([message(0, payload("e1"))])
        bronze_query.processAllAvailable()
        silver_query.processAllAvailable()
    finally:
        bronze_query.stop()
        silver_query.stop()
    assert sorted_tuples(lake.silver.read(), "event_id") == [("e1",)]


def test_each_message_is_routed_to_valid_events_or_dead_letters(lake):
    harness = FileStreamHarness(lake, MESSAGES, screening.split_dead_letters)
    harness.run([message(0, payload("")), message(1, "{}"), message(2, " ")])
    harness.replay_last_batch()
    assert sorted_tuples(screening.valid_events_table(lake).read(), "kafka_offset") == [
        (0,)
    ]
    rejections = sorted_tuples(
        screening.dead_letters(lake).read(), "msg_offset", "problem"
    )
    assert rejections == [(1, "MISSING_FIELD"), (2, "UNREADABLE")]


def test_late_event_merges_two_shifts(lake):
    harness = FileStreamHarness(lake, SILVER, shifts.maintain_shifts)
    harness.run([silver_row(f"at {hour}", hour * HOUR) for hour in (20, 28, 32.01)])
    assert shifts.driver_shifts(lake).read().count() == 3
    harness.run([silver_row("d", 24 * HOUR)])
    shift_rows = sorted_tuples(
        shifts.driver_shifts(lake).read(), "started_at", "events"
    )
    assert shift_rows == [(at(20 * HOUR), 3), (at(32.01 * HOUR), 1)]


def test_shift_update_prunes_old_partitions(lake):
    harness = FileStreamHarness(lake, SILVER, shifts.maintain_shifts)
    harness.run([silver_row(f"on {day}", day * DAY) for day in (0, 9)])
    (old_file,) = Path(shifts.driver_shifts(lake).location).glob("*-01-06/*.parquet")
    # Corrupt the file on purpose so that any attempt to read it fails.
    old_file.write_text("not Parquet")
    harness.run([silver_row("new", 9 * DAY + HOUR)])
    assert sorted_tuples(shifts.driver_shifts(lake).read(["2025-01-15"]), "events") == [
        (2,)
    ]


def test_later_pickups_update_delivery_match(lake):
    harness = FileStreamHarness(lake, SILVER, road_times.maintain_road_times)
    harness.run([silver_row("d", 2 * DAY, status="DELIVERED")])
    for event_id, minutes, expected in [
        ("p1", -1, None),
        ("p2", 0, "p2"),
        ("p3", 5, "p3"),
    ]:
        harness.run([silver_row(event_id, minutes, status="PICKED_UP")])
        assert sorted_tuples(road_times.road_times(lake).read(), "pickup_event_id") == [
            (expected,)
        ]


def test_hourly_kpi_watermark_uses_send_time_and_evicts_old_state(lake):
    harness = FileStreamHarness(
        lake, BRONZE, partial(hourly.maintain_hourly_kpi, lateness="6 hours")
    )
    harness.run(
        [
            bronze_row(0, payload("a", 0)),
            bronze_row(1, payload("clock ahead", 9 * HOUR)),
        ]
    )
    harness.run(
        [bronze_row(2, payload("a", 0), 5), bronze_row(3, payload("punctual", 5), 5)]
    )
    later_batch = [
        bronze_row(4 + day, payload(f"of day {day}", day * DAY), 5 * DAY)
        for day in (0, 5)
    ]
    assert harness.run(later_batch).lastProgress.stateOperators[0].numRowsTotal == 2
    kpi_rows = sorted_tuples(
        hourly.hourly_kpi(lake).read(), "hour_start", "total_events"
    )
    assert kpi_rows == [(at(0), 2), (at(9 * HOUR), 1), (at(5 * DAY), 1)]


def test_alert_deduplication_state_expires_after_resend_horizon(lake):
    def make_low_fuel_message(offset, event_id, sent_minutes):
        return message(offset, payload(event_id, fuel_level_pct=5), sent_minutes)

    harness = FileStreamHarness(
        lake, MESSAGES, partial(screening.raise_risk_alerts, resend_horizon="1 day")
    )
    harness.run([make_low_fuel_message(0, "a", 0)])
    query = harness.run(
        [make_low_fuel_message(1, "a", HOUR), make_low_fuel_message(2, "b", 5 * DAY)]
    )
    assert sorted_tuples(screening.risk_alerts(lake).read(), "event_id") == [
        ("a",),
        ("b",),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def make_status_message(offset, shipment_id, status, sent_minutes, event_minutes=None):
    event = payload(
        f"e{offset}",
        event_minutes or sent_minutes,
        shipment_id=shipment_id,
        status=status,
    )
    return message(offset, event, sent_minutes)


def test_shipment_closure_emits_one_notice_and_removes_state_row(lake):
    def process_batch(*messages):
        harness.run(list(messages))
        tracking.emit_closure_notices(lake)
        open_ids = pq.read_table(f"{lake.root}/tables/shipment_state/rows")[
            "shipment_id"
        ]
        notices = sorted_tuples(
            tracking.closure_notices_table(lake).read(), "shipment_id", "reason"
        )
        return sorted(open_ids.to_pylist()), notices

    harness = FileStreamHarness(lake, MESSAGES, tracking.track_shipments)
    delivery_notice = ("done", "DELIVERED")
    timeout_notice = ("quiet", "SILENT")
    future_dated_message = make_status_message(1, "quiet", "IN_TRANSIT", 0, 900 * DAY)
    assert process_batch(
        make_status_message(0, "done", "CREATED", 0), future_dated_message
    ) == (["done", "quiet"], [])
    assert process_batch(make_status_message(2, "done", "DELIVERED", 60)) == (
        ["quiet"],
        [delivery_notice],
    )
    late_message = make_status_message(3, "done", "IN_TRANSIT", 3 * HOUR, 30)
    assert process_batch(
        late_message, make_status_message(4, "busy", "CREATED", 2 * DAY)
    ) == (["busy"], [delivery_notice, timeout_notice])
    harness.replay_last_batch()
    post_closure_messages = [
        make_status_message(5, "quiet", "DELIVERED", 2 * DAY),
        make_status_message(6, "done", "DELIVERED", 2 * DAY),
    ]
    assert process_batch(*post_closure_messages) == (
        ["busy"],
        [delivery_notice, ("quiet", "DELIVERED"), timeout_notice],
    )


def test_only_later_created_event_reopens_delivered_shipment(lake):
    harness = FileStreamHarness(lake, MESSAGES, tracking.track_open_shipments)
    steps = [
        ("CREATED", 1, 1),
        ("DELIVERED", 5, 0),
        ("CREATED", 5, 0),
        ("IN_TRANSIT", 9, 0),
    ]
    for offset, (status, minutes, expected_count) in enumerate(
        [*steps, ("CREATED", 6, 1)]
    ):
        harness.run([make_status_message(offset, "S1", status, minutes)])
        assert tracking.open_shipments(lake).count() == expected_count
    reopened = sorted_tuples(
        tracking.open_shipments(lake), "status", "created_at", "previous_delivery_at"
    )
    assert reopened == [("IN_TRANSIT", at(6), at(5))]
