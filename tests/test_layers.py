"""Tests for the jobs that build the Silver and Gold layers."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freightlake.operators.keyed import drop_nulls
from freightlake.plans import marts, queries, star
from freightlake.plans.bronze import compact, decode_messages
from freightlake.plans.dimensions import (
    DIMENSIONS,
    ENTITIES,
    STATUS,
    VEHICLE,
    WAREHOUSE,
)
from freightlake.plans.silver import (
    merge_bronze,
    merge_new_bronze,
    pending_bronze,
    refine,
)
from freightlake.quality.integrity import check_referential_integrity
from freightlake.schema import BRONZE, LINEAGE, MESSAGE, PAYLOAD, SILVER
from freightlake.sources import datasets
from freightlake.sources.tables import BatchId
from freightlake.sql_definitions import expand_sql_references, load_sql
from tests.builders import DAY, bronze_row, make_df, payload, silver_row
from tests.compare import assert_same_rows, records, run_sql, sorted_tuples
from tests.sample import BRONZE_ROWS

WEEK = 7 * DAY


def append_to_bronze(lake, rows):
    lake.bronze.append(make_df(lake.spark, rows, BRONZE), BatchId.unique())


def read_fuel_levels(lake):
    return dict(sorted_tuples(lake.silver.read(), "event_id", "fuel_level_pct"))


def assert_one_to_one(df, key_col, *member_cols):
    """Assert that surrogate keys map one-to-one to members and are null exactly when they are."""
    pairs = set(sorted_tuples(df, key_col, *member_cols))
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1:] for pair in pairs})
    )
    assert all((pair[0] is None) == (pair[1] is None) for pair in pairs)


def test_silver_matches_declared_schema(spark):
    assert (
        refine(make_df(spark, BRONZE_ROWS, BRONZE)).dtypes
        == make_df(spark, [], SILVER).dtypes
    )


def test_decode_messages_reproduces_supplied_bronze(spark, supplied_data):
    bronze_df = datasets.BRONZE.read(spark, supplied_data(0.1)).drop(
        "ingestion_timestamp"
    )
    messages_df = bronze_df.select(*LINEAGE.names).toDF(*MESSAGE.names)
    assert_same_rows(decode_messages(messages_df).drop("is_readable"), bronze_df)


def test_refine_reproduces_supplied_silver(spark, supplied_data):
    silver_df = datasets.SILVER.read(spark, supplied_data(0.1))
    assert_same_rows(refine(silver_df.select(*BRONZE.names)), silver_df)


def test_initial_load_keeps_latest_record_per_event_if_valid(lake):
    append_to_bronze(lake, BRONZE_ROWS)
    assert merge_bronze(lake) == 10
    assert list(read_fuel_levels(lake)) == [f"e{number:02}" for number in range(1, 11)]
    assert read_fuel_levels(lake)["e06"] == 40


def test_merge_upserts_without_deleting(lake):
    append_to_bronze(lake, [BRONZE_ROWS[5], BRONZE_ROWS[17]])
    merge_bronze(lake)
    assert read_fuel_levels(lake) == {"e06": 99, "e16": 50}
    append_to_bronze(lake, [*BRONZE_ROWS[6:8], BRONZE_ROWS[18]])
    for _ in range(2):
        assert merge_bronze(lake) == 2
        assert read_fuel_levels(lake) == {"e06": 40, "e07": 30, "e16": 50}


def test_incremental_merge_resumes_from_previous_run(lake):
    def make_row(offset, event_id, sent_minute, fuel_level):
        return bronze_row(
            offset, payload(event_id, fuel_level_pct=fuel_level), sent_minute
        )

    append_to_bronze(
        lake,
        [
            make_row(0, "a", 0, 10),
            make_row(1, "a", WEEK, -1),
            make_row(2, "b", 2 * WEEK, 20),
        ],
    )
    assert (merge_new_bronze(lake, max_weeks=1), read_fuel_levels(lake)) == (
        1,
        {"a": 10},
    )
    assert (merge_new_bronze(lake), read_fuel_levels(lake)) == (2, {"a": 10, "b": 20})
    assert merge_new_bronze(lake) == 0
    append_to_bronze(lake, [make_row(3, "b", 2 * WEEK + 1, 30)])
    assert (merge_new_bronze(lake), read_fuel_levels(lake)) == (1, {"a": 10, "b": 30})


def test_incremental_merge_prunes_bronze_files_from_earlier_days(lake):
    for day in range(3):
        append_to_bronze(lake, [bronze_row(day, payload(f"e{day}"), day * DAY)])
        if day == 1:
            merge_new_bronze(lake)
    assert sorted_tuples(pending_bronze(lake), "event_id") == [("e2",)]
    day_dirs = {file.split("/")[-3] for file in pending_bronze(lake).inputFiles()}
    assert day_dirs == {"up-to-2025-01-07", "up-to-2025-01-08"}


def test_compaction_drops_only_exact_duplicates_and_writes_one_file_per_day(
    spark, odd_data, tmp_path
):
    compacted_df = compact(
        datasets.BRONZE.read(spark, odd_data), str(tmp_path / "once")
    )
    recompacted_df = compact(compacted_df, str(tmp_path / "twice"))
    expected = run_sql("SELECT DISTINCT * FROM bronze_shipments", odd_data)
    assert_same_rows(recompacted_df.drop("message_date"), expected)
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("message_date").distinct().count()
    )


@pytest.mark.parametrize(("date_match", "hours"), [("hour", 1), ("day", 3)])
def test_marts_compute_expected_kpis_for_sample_data(spark, lake, date_match, hours):
    star.write_star(lake, refine(make_df(spark, BRONZE_ROWS, BRONZE)), date_match)
    marts.write_marts(lake)
    mart_rows = {
        mart.name: sorted_tuples(mart.table(lake).read()) for mart in marts.MARTS
    }

    assert star.fact_table(lake).read().count() == 7 * hours + 3
    assert mart_rows["warehouse_kpi"] == [
        ("East", 1, 0, 0, 0),
        ("North", 1, 2 * hours, 3 * hours, 641 / 7),
    ]
    assert mart_rows["driver_kpi"] == [
        ("D1", 1, 2 * hours, 201 / 7, 249 / 7),
        ("D2", 2, 0, 0, 50),
    ]
    assert mart_rows["vehicle_kpi"] == [
        ("V1", 249 / 7, 2 * hours, hours),
        ("V2", 50, 0, 0),
    ]
    assert ("CREATED", 1, hours + 2, 3) in mart_rows["status_kpi"]
    assert ("LOST", 0, 1, 1) in mart_rows["status_kpi"]
    assert mart_rows["daily_kpi"] == [
        (date(2025, 1, 6), 2025, 1, 6, 7 * hours, 1, 3 * hours),
        (date(2025, 1, 7), 2025, 1, 7, 2, 1, 0),
    ]


def test_surrogate_keys_resolve_to_original_event_values(spark, odd_data):
    joined_df = queries.star_schema_build(spark, odd_data)
    values_df = joined_df.drop(*(dimension.key for dimension in DIMENSIONS))
    assert_same_rows(
        values_df, run_sql(load_sql("dated_events"), odd_data).select(values_df.columns)
    )
    for dimension in DIMENSIONS:
        member_cols = [
            column for column in dimension.columns if column in values_df.columns
        ]
        assert_one_to_one(joined_df, dimension.key, *member_cols)


def test_dimensions_have_one_row_per_member(spark, odd_data):
    events = records(run_sql(load_sql("dated_events"), odd_data))
    entities_df = queries.entity_dimensions(spark, odd_data)
    for dimension in ENTITIES:
        members_df = entities_df.where(col("dimension") == dimension.name)
        expected_members = {event[dimension.columns[0]] for event in events} - {None}
        assert sorted_tuples(members_df, "member") == [
            (member,) for member in sorted(expected_members)
        ]
        assert_one_to_one(members_df, "member_sk", "member")

    statuses = {(event["status"], event["delivery_progress"]) for event in events}
    assert sorted_tuples(
        queries.dim_status(spark, odd_data), *STATUS.columns
    ) == sorted(statuses)
    hours = {(event["event_date"], event["hour"]) for event in events} - {(None, None)}
    assert sorted_tuples(queries.dim_date(spark, odd_data)) == [
        (day, day.year, day.month, day.day, hour, int(f"{day:%Y%m%d}{hour:02}"))
        for day, hour in sorted(hours)
    ]


def test_surrogate_keys_are_unique_and_stable_under_hash_collisions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(7).cast("long"))

    def make_events(*warehouses):
        return make_df(
            spark, [silver_row(f"at {w}", warehouse=w) for w in warehouses], SILVER
        )

    star.write_star(lake, make_events("B", "D", None))
    initial_members = sorted_tuples(WAREHOUSE.table(lake).read())
    star.update_star(lake, make_events("A", "C", "D"))
    joined_df = star.Star.read(lake).follow_keys(WAREHOUSE)
    assert set(initial_members) < set(sorted_tuples(WAREHOUSE.table(lake).read()))
    assert sorted_tuples(joined_df, "event_id", "warehouse") == [
        (f"at {w}", w) for w in [*"ABCD", None]
    ]
    with pytest.raises(Exception, match="too many members of dim_warehouse"):
        WAREHOUSE.members(make_events(*map(str, range(257)))).collect()


def test_day_level_join_fans_out_events_across_active_hours(spark, odd_data):
    fact_df = queries.fact_day_match(spark, odd_data)
    values_df = fact_df.drop("date_sk")
    expected = run_sql(load_sql("day_matched_events"), odd_data)
    assert_same_rows(values_df, expected.select(values_df.columns))
    assert_one_to_one(fact_df, "date_sk", "event_date", "hour")


def test_star_update_preserves_surrogate_keys_and_counts_merged_events(spark, odd_data):
    result_df = queries.star_incremental_update(spark, odd_data)
    unpivot_clause = "UNPIVOT (member FOR dimension IN (driver_id, vehicle_id, warehouse, destination))"
    expected_sql = f"""
        SELECT 'dim_' || replace(dimension, '_id', '') AS dimension, member,
            min(is_merged) = 1 AS is_new, sum(is_merged)::BIGINT AS fact_rows
        FROM (
            SELECT *, 0 AS is_merged FROM silver_shipments
            UNION ALL BY NAME SELECT *, 1 AS is_merged FROM ${{silver_merge}}
        ) {unpivot_clause}
        GROUP BY ALL
    """
    assert_same_rows(
        result_df.drop("sk_before", "sk_after"),
        run_sql(expand_sql_references(expected_sql), odd_data),
    )
    assert drop_nulls(result_df, "sk_before").where("sk_before != sk_after").isEmpty()


def test_star_update_is_idempotent_and_matches_full_rebuild(spark, lake):
    existing_rows = [silver_row("a"), silver_row("b", driver_id="Gone")]
    updates = [
        silver_row("b", DAY, driver_id="New", status="LOST"),
        silver_row("c", None),
    ]
    star.write_star(lake, make_df(spark, existing_rows, SILVER))
    for _ in range(2):
        star.update_star(lake, make_df(spark, updates, SILVER))
    gold = star.Star.read(lake)
    merged_df = make_df(spark, [existing_rows[0], *updates], SILVER)

    assert_same_rows(gold.fact, star.build_fact(merged_df, {}))
    audit = {
        name: counts
        for name, *counts in sorted_tuples(check_referential_integrity(gold, merged_df))
    }
    assert audit.pop("dim_driver") == [3, 0, 0, 1]
    assert all(counts[1:] == [0, 0, 0] for counts in audit.values())


def test_integrity_check_detects_duplicate_events_and_orphan_keys(spark, lake):
    events_df = make_df(
        spark, [silver_row("a", 0), silver_row("b", 60, vehicle_id="V2")], SILVER
    )
    star.write_star(lake, events_df, date_match="day")
    vehicle_table = VEHICLE.table(lake)
    vehicle_table.replace(vehicle_table.read().where("vehicle_id = 'V1'"))
    audit = sorted_tuples(check_referential_integrity(star.Star.read(lake), events_df))
    assert {("fact_shipment_events", 2, 0, 2, 0), ("dim_vehicle", 1, 1, 0, 0)} <= set(
        audit
    )


def test_restatement_moves_event_and_drops_empty_partition(spark, lake):
    lake.silver.replace(
        make_df(spark, [silver_row("a", 0), silver_row("b", DAY)], SILVER)
    )
    daily_table = marts.DAILY_KPI.table(lake)
    # Use year 0 as a sentinel to identify the days that were not recomputed.
    daily_table.replace(
        marts.DAILY_KPI.from_events(lake.silver.read()).withColumn("year", lit(0))
    )
    corrections_df = make_df(
        spark, [silver_row("b", 2 * DAY), silver_row("c", None)], SILVER
    )

    assert marts.merge_and_restate_days(lake, corrections_df) == [
        "2025-01-07",
        "2025-01-08",
    ]
    assert marts.merge_and_restate_days(lake, corrections_df) == ["2025-01-08"]
    actual = sorted_tuples(daily_table.read(), "event_date", "year", "total_events")
    assert actual == [(date(2025, 1, 6), 0, 1), (date(2025, 1, 8), 2025, 1)]


def test_restatement_handles_extreme_dates(spark, lake):
    timestamps = ["0001-01-01T00:00:00+02:00", "9999-12-31T23:59:59-02:00"]
    events = [
        bronze_row(n, payload(f"e{n}", event_time=ts))
        for n, ts in enumerate(timestamps)
    ]
    lake.silver.replace(make_df(spark, [], SILVER))
    for _ in range(2):
        restated_days = marts.merge_and_restate_days(
            lake, refine(make_df(spark, events, BRONZE))
        )
    assert restated_days == ["+10000-01-01", "0000-12-31"]
    daily_df = marts.DAILY_KPI.table(lake).read()
    assert sorted_tuples(daily_df, "year", "total_events") == [(0, 1), (10000, 1)]
    assert lake.silver.read(restated_days).count() == 2


def test_published_messages_match_booked_scans(spark, odd_data, any_slices):
    published_df = queries.event_messages_publish(spark, odd_data)
    assert_same_rows(
        published_df.select(*PAYLOAD.names), run_sql(load_sql("booked_scans"), odd_data)
    )
    for row in records(published_df):
        event = json.loads(row["message_json"])
        assert list(event) == PAYLOAD.names
        assert event["shipment_id"] == row["message_key"]
        assert event["destination"] == row["destination"]
