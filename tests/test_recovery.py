"""Tests for star schema repair and replay of quarantined messages."""

from freightlake.plans.dimensions import DATE, DIMENSIONS
from freightlake.plans.quarantine import quarantine, quarantine_table, replay
from freightlake.plans.repair import conflicting_events_table, repair_star
from freightlake.plans.star import Star
from freightlake.quality.integrity import check_referential_integrity
from freightlake.schema import BRONZE, SILVER
from tests.builders import bronze_row, make_df, payload, silver_row
from tests.compare import assert_same_rows, sorted_tuples


def test_repair_star_restores_integrity_without_data_loss(spark, lake, odd_data):
    corrupt_star = Star.inherited(spark, odd_data)
    repair_star(corrupt_star, lake)
    repaired_star = Star.read(lake)

    audit_df = check_referential_integrity(repaired_star, repaired_star.fact)
    assert set(sorted_tuples(audit_df, "missing_keys", "repeated_keys")) == {(0, 0)}
    assert repaired_star.fact.dtypes == corrupt_star.fact.dtypes
    excluded_df = corrupt_star.fact.join(repaired_star.fact, "event_id", "left_anti")
    assert not excluded_df.isEmpty()
    assert_same_rows(conflicting_events_table(lake).read(), excluded_df)
    for dimension in DIMENSIONS:
        old, new = (
            sorted_tuples(s.members[dimension], *dimension.columns)
            for s in (corrupt_star, repaired_star)
        )
        assert len(new) == len(set(new))
        assert set(old) < set(new) if dimension == DATE else set(old) == set(new)


def test_replay_recovers_fields_from_raw_message_and_is_idempotent(spark, lake):
    def make_null_fuel_row(offset, event_id, raw_json, **overrides):
        event = payload(event_id, fuel_level_pct=None, **overrides)
        return bronze_row(offset, event, sent=10) | {
            "raw_json": raw_json,
            "kafka_key": "K",
        }

    # These invalid messages are synthetic.
    quoted_fuel = '{"fuel_level_pct": "007"}'
    unrecoverable = [
        quoted_fuel + "x",
        '{"a": ' + quoted_fuel + "}",
        quoted_fuel.replace("007", "7 "),
    ]
    unrecoverable += [
        quoted_fuel.replace('"007"', "7.0"),
        quoted_fuel.replace("}", ', "fuel_level_pct": null}'),
    ]
    rows = [
        make_null_fuel_row(1, "inserted", quoted_fuel, shipment_id=None),
        make_null_fuel_row(
            2, "replaced", '{"fuel_level_pct": "x", "fuel_level_pct": "\\u0038"}'
        ),
        make_null_fuel_row(3, "superseded", quoted_fuel),
        make_null_fuel_row(4, "rejected", quoted_fuel, status=None),
        *(
            make_null_fuel_row(n, f"rejected {n}", text)
            for n, text in enumerate(unrecoverable, start=5)
        ),
    ]
    existing_rows = [silver_row("replaced", sent=9), silver_row("superseded", sent=11)]
    lake.silver.replace(make_df(spark, existing_rows, SILVER))
    quarantine(make_df(spark, rows * 2, BRONZE), lake)

    outcomes = sorted_tuples(replay(lake), "event_id", "outcome")
    assert outcomes == sorted(
        (row["event_id"], row["event_id"].split()[0].upper()) for row in rows
    )
    for _ in range(2):
        assert sorted_tuples(
            lake.silver.read(), "event_id", "shipment_id", "fuel_level_pct"
        ) == [
            ("inserted", "K", 7),
            ("replaced", "S1", 8),
            ("superseded", "S1", 50),
        ]
        reasons = sorted_tuples(quarantine_table(lake).read(), "reasons")
        assert reasons == [("bad_fuel",)] * len(unrecoverable) + [("no_status",)]
        replay(lake)
