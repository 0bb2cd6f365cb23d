"""Edge-case tests for column expressions."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from freightlake.functions import clock
from freightlake.functions.payload import mask_json_values, infer_field_types
from freightlake.functions.rules import RiskLimits
from freightlake.plans.bronze import decode_messages, to_bronze
from freightlake.plans.silver import enrich_events
from freightlake.schema import BRONZE, MESSAGE, PAYLOAD
from tests.builders import at, make_df, message, payload
from tests.compare import records

spark_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate the expression for each value of column ``x``, preserving input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
    return [row["y"] for row in records(df.orderBy("n").select(expression.alias("y")))]


def decode(spark, *values):
    messages_df = make_df(
        spark, [message(offset, value) for offset, value in enumerate(values)], MESSAGE
    )
    return records(decode_messages(messages_df).orderBy("kafka_offset"))


def test_parse_iso_applies_offset_and_defaults_to_utc(spark):
    inputs = [
        "2025-03-09T02:30:00+00:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30",
        "2025-03-09T04:30+02",
        "2025-03-08T23:00:00,000-0330",
        "20250309T023000Z",
        "2025-03-09T08+05:30",
    ]
    timestamps = evaluate_expression(spark, clock.parse_iso("x"), inputs)
    assert set(timestamps) == {datetime(2025, 3, 9, 2, 30, tzinfo=UTC)}


def test_parse_iso_returns_null_for_invalid_input(spark):
    # These invalid timestamps are synthetic.
    inputs = [
        None,
        "",
        "now",
        "2025",
        "10:30:00",
        "17/01/2025 9h40",
        "2025-13-41T09:15:00+00:00",
    ]
    inputs += [
        "2025-02-30T00:00:00Z",
        "2025-01-01T00:00:00 Europe/Oslo",
        "2025-01-01T00:00:00Z\n",
    ]
    assert set(evaluate_expression(spark, clock.parse_iso("x"), inputs)) == {None}


@spark_hypothesis_settings
@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)), min_size=30)
)
def test_timestamp_round_trip_and_date_parts_match_python(spark, timestamps):
    timestamp_col = clock.parse_iso("x")
    parts = struct(
        clock.format_iso(timestamp_col),
        clock.utc_date(timestamp_col),
        clock.utc_hour(timestamp_col),
    )
    actual = evaluate_expression(spark, parts, [ts.isoformat() for ts in timestamps])
    expected = [(ts.isoformat(), ts.date(), ts.hour) for ts in timestamps]
    assert [tuple(row.values()) for row in actual] == expected


def test_weeks_start_on_monday_in_utc(spark):
    inputs = ["2025-01-05T23:59:59.999999Z", "2025-01-06T00:00:00Z"]
    week_starts = evaluate_expression(
        spark, clock.week_start(clock.parse_iso("x")), inputs
    )
    assert week_starts == [date(2024, 12, 30), date(2025, 1, 6)]


def test_whole_minutes_between_ignores_partial_minutes(spark):
    minutes = clock.whole_minutes_between(lit(at(0.5)), clock.parse_iso("x"))
    assert evaluate_expression(
        spark, minutes, [at(m).isoformat() for m in (1.499, 1.5, 3)]
    ) == [0, 1, 2]


def test_bronze_matches_declared_schema(spark):
    bronze_df = to_bronze(
        make_df(spark, [message(7, payload("e1"))], MESSAGE), lit(at(5))
    )
    assert bronze_df.dtypes == make_df(spark, [], BRONZE).dtypes
    assert (
        records(bronze_df)[0].items()
        >= payload("e1", ingestion_timestamp=at(5)).items()
    )


def test_malformed_json_yields_no_decoded_fields(spark):
    # These malformed messages are synthetic.
    prefix = '{"event_id": "e1"'
    malformed = [None, "", " ", "busy", "null", "7", prefix, f"[{prefix}}}]"]
    malformed += [
        f'{prefix}, "warehouse": {value}, "x": 1}}'
        for value in ('"a\\q', "[1 2]", "01")
    ]
    *malformed_rows, valid_row = decode(spark, *malformed, f" {prefix}}}\n")
    assert (valid_row["is_readable"], valid_row["event_id"]) == (True, "e1")
    assert [row["raw_json"] for row in malformed_rows] == malformed
    assert not any(row["is_readable"] or row["event_id"] for row in malformed_rows)


def test_json_with_single_quotes_or_trailing_data_is_decoded_but_flagged_unreadable(
    spark,
):
    # These non-standard JSON messages are synthetic.
    valid_json = '{"event_id": "e1"}'
    suffixes = (
        " x",
        ' "',
        "]",
        "}",
        valid_json,
        f",{valid_json}",
        ",null",
        ",null] junk",
        ",{}] junk",
    )
    rows = decode(
        spark, "{'event_id': 'e1'}", *(valid_json + suffix for suffix in suffixes)
    )
    assert {(row["is_readable"], row["event_id"]) for row in rows} == {(False, "e1")}


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = ["1.50", "1e3", "-0.0", "12345678901234567890.5", "12345678901234567890"]
    rows = decode(
        spark,
        *(f'{{"driver_id": {number}, "fuel_level_pct": 5}}' for number in numbers),
    )
    assert [(row["driver_id"], row["fuel_level_pct"]) for row in rows] == [
        (n, 5) for n in numbers
    ]


def test_only_temperature_accepts_infinity(spark):
    literals = ["Infinity", "+Infinity", "+INF", "-Infinity", "-INF"]
    raw_values = literals + [f'"{literal}"' for literal in literals]
    rows = decode(
        spark, *(f'{{"fuel_level_pct": {v}, "temperature_c": {v}}}' for v in raw_values)
    )
    assert [row["temperature_c"] for row in rows] == (
        [math.inf] * 3 + [-math.inf] * 2
    ) * 2
    assert {row["fuel_level_pct"] for row in rows} == {None}


@pytest.mark.parametrize(
    ("field", "written", "expected"),
    [
        (
            "fuel_level_pct",
            ["12", 1.5, 3_000_000_000, "", [1], {"a": 1}, True],
            [None] * 7,
        ),
        (
            "driver_id",
            [12, True, [1], {"a": 1}, ""],
            ["12", "true", "[1]", '{"a":1}', ""],
        ),
        ("temperature_c", [3, "3", "Infinity", False], [3.0, None, math.inf, None]),
        ("is_fragile", ["true", 1], [None, None]),
    ],
)
def test_type_mismatch_does_not_affect_other_fields(spark, field, written, expected):
    rows = decode(spark, *(payload("e1", **{field: value}) for value in written))
    decoded = [{name: row[name] for name in PAYLOAD.names} for row in rows]
    assert decoded == [payload("e1", **{field: value}) for value in expected]


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    (row,) = decode(
        spark, '{"Status": "X", "device": {"status": "OK"}, "temperature_c": "NaN"}'
    )
    assert row["status"] is None
    assert math.isnan(row["temperature_c"])


def test_reading_at_risk_limit_is_normal(spark):
    temperatures = [-0.01, 0.0, 22.0, 22.01, math.nan, None]
    events = [
        payload(
            f"e{n}", temperature_c=t, fuel_level_pct=14 + n, vehicle_speed_kmh=101 - n
        )
        for n, t in enumerate(temperatures)
    ]
    rows = records(enrich_events(make_df(spark, events, PAYLOAD)).orderBy("event_id"))
    expected_risks = [
        "COLD_RISK",
        "NORMAL",
        "NORMAL",
        "HEAT_RISK",
        "HEAT_RISK",
        "NORMAL",
    ]
    assert [row["temperature_risk"] for row in rows] == expected_risks
    assert [row["fuel_risk"] for row in rows[:2]] == ["LOW_FUEL", "NORMAL"]
    assert [row["speed_risk"] for row in rows[:2]] == ["HIGH_SPEED", "NORMAL"]


def test_risk_limits_are_configurable(spark):
    custom_limits = RiskLimits(max_temperature_c=4.0)
    enriched_df = enrich_events(
        make_df(spark, [payload("e1", temperature_c=5.0)], PAYLOAD), custom_limits
    )
    assert enriched_df.first().temperature_risk == "HEAT_RISK"


SPECIAL_CHAR_TEXT = st.text('a:1-"\\{}[], \né')
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=2),
    max_leaves=4,
)
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def get_json_field_types(spark, json_strings):
    results = evaluate_expression(
        spark, infer_field_types(mask_json_values(col("x"))), json_strings
    )
    return [
        fields and [tuple(field.values()) for field in fields] for fields in results
    ]


@spark_hypothesis_settings
@given(
    st.lists(st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, max_size=4), min_size=20)
)
def test_inferred_field_types_match_json_types(spark, objects):
    expected = [
        [(k, JSON_TYPE_NAMES.get(type(v), "number")) for k, v in obj.items()]
        for obj in objects
    ]
    assert get_json_field_types(spark, map(json.dumps, objects)) == expected


def test_malformed_json_stays_invalid_after_masking(spark):
    # These malformed values are synthetic.
    values = [
        "01",
        "1.",
        "1.5.3",
        "1-2",
        "-",
        "1 2",
        '"a\nb"',
        '"\\q"',
        '"open',
        "tru",
        '"a""b"',
    ]
    assert set(
        get_json_field_types(spark, [f'{{"a": {value}}}' for value in values])
    ) == {None}


def test_type_inference_handles_duplicate_keys_and_long_strings(spark):
    json_strings = ['{"a": 1, "\\u0061": 2}', json.dumps({"note": '"\\\n' * 50_000})]
    truncated = json_strings[1][:-2]
    assert get_json_field_types(spark, [*json_strings, truncated]) == [
        [("a", "number")],
        [("note", "string")],
        None,
    ]
