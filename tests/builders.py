"""Builders for synthetic test data. Rows are generated without Spark."""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightlake import schema
from freightlake.sources import datasets

MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
HOUR = 60
DAY = 24 * HOUR


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of the test week."""
    return MONDAY + timedelta(minutes=minutes)


def payload(event_id: str | None, minutes: float = 0, **overrides) -> dict:
    """Build a valid event payload and apply the given field overrides."""
    defaults = {
        "event_id": event_id,
        "shipment_id": "S1",
        "driver_id": "D1",
        "vehicle_id": "V1",
        "warehouse": "North",
        "destination": "South",
        "status": "CREATED",
        "temperature_c": 5.0,
        "vehicle_speed_kmh": 0,
        "fuel_level_pct": 50,
        "is_fragile": False,
        "estimated_delivery_minutes": 120,
        "elapsed_minutes": 0,
        "event_time": at(minutes).isoformat(),
    }
    return defaults | overrides


def message(
    offset: int, value: dict | str | None, sent: float = 0, partition: int = 0
) -> dict:
    """Build a Kafka message whose value is an event payload or arbitrary text."""
    key = value.get("shipment_id") if isinstance(value, dict) else None
    text = (
        json.dumps(value).replace(": NaN", ': "NaN"')
        if isinstance(value, dict)
        else value
    )
    return {
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if text is None else text.encode(),
        "msg_topic": "shipment_events",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": at(sent),
    }


def bronze_row(
    offset: int, value: dict | str | None, sent: float = 0, partition: int = 0
) -> dict:
    """Build a Bronze row for a message ingested one minute after it was sent."""
    envelope = message(offset, value, sent, partition).values()
    decoded = [part.decode() if isinstance(part, bytes) else part for part in envelope]
    lineage = dict(zip(schema.LINEAGE.names, decoded, strict=True))
    fields = value if isinstance(value, dict) else {}
    return lineage | fields | {"ingestion_timestamp": at(sent + 1)}


def silver_row(
    event_id: str, minutes: float | None = 0, sent: float = 0, **overrides
) -> dict:
    """Build a Silver row. Its event timestamp is null if ``minutes`` is ``None``."""
    event = payload(event_id, minutes or 0, **overrides)
    elapsed = event["elapsed_minutes"]
    estimate = event["estimated_delivery_minutes"]
    stages = dict(zip(schema.STAGES, range(1, 7), strict=True))
    return bronze_row(0, event, sent) | {
        "event_timestamp": None if minutes is None else at(minutes),
        "delivery_progress": stages.get(event["status"], 0),
        "is_delayed": None if None in (elapsed, estimate) else elapsed > estimate,
        "fuel_risk": "LOW_FUEL" if event["fuel_level_pct"] < 15 else "NORMAL",
        "speed_risk": "HIGH_SPEED" if event["vehicle_speed_kmh"] > 100 else "NORMAL",
        "temperature_risk": _temperature_risk(event["temperature_c"]),
    }


def table(rows: list[dict], row_schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(row_schema))


def make_df(spark: SparkSession, rows: list[dict], row_schema: StructType) -> DataFrame:
    """Convert rows to a DataFrame with the given schema."""
    return spark.createDataFrame(table(rows, row_schema), row_schema)


def write_data_folder(folder: Path, **rows: list[dict]) -> str:
    """Write every dataset with the rows passed under its name. Omitted datasets are empty."""
    for dataset in datasets.ALL:
        pq.write_table(
            table(rows.get(dataset.name, []), dataset.schema), dataset.path(str(folder))
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate random rows for every dataset, using low-cardinality values to force ties."""
    rng = random.Random(seed)

    def random_minutes() -> float:
        return rng.choice([0, 1, 2, 7, 15]) * DAY + rng.choice(
            [0, 0.5, 240, 480, 481, 1439.99]
        )

    def random_shipment_id() -> str:
        return rng.choice(
            ["HOT", f"S{rng.randrange(40)}", rng.choice(["", "s1", "S1", "S2"])]
        )

    def random_fields() -> dict:
        depot = rng.randrange(3)
        locations = [
            "North",
            "North",
            "north ",
            "S\u00fcd",
            "Su\u0308d",
            "East",
            "",
            None,
        ]
        temperatures = [-3.5, -0.01, 0.0, 8.0, 22.0, 22.01, 85.0, math.nan, None]
        return {
            "shipment_id": random_shipment_id(),
            "driver_id": rng.choice([f"X{depot}", f"X{depot}", f"D{depot}é", "", None]),
            "vehicle_id": rng.choice(
                [f"X{2 - depot}", f"V{depot}{rng.randrange(3)}", "", None]
            ),
            "warehouse": rng.choice(locations),
            "destination": rng.choice([*locations, 'Gate "7"\nrear']),
            "status": rng.choice(
                [*schema.STAGES * 2, "DELIVERED", "LOST", "delivered", ""]
            ),
            "temperature_c": rng.choice(temperatures),
            "vehicle_speed_kmh": rng.choice([0, 0, 60, 100, 101, 255]),
            "fuel_level_pct": rng.choice([0, 14, 15, 34, 35, 100]),
            "is_fragile": rng.choice([True, False, None]),
            "estimated_delivery_minutes": rng.choice([120, 120, 600, 0, None]),
            "elapsed_minutes": rng.choice([-5, 0, 59, 120, 121, 700, 2**31 - 1, None]),
        }

    def random_message_value(history: list) -> dict | str | None:
        roll = rng.random()
        if roll < 0.05:
            # Synthetic malformed messages.
            return rng.choice(
                [None, "", "busy", '{"event_id": "e1"', "[{}]", "{}", "null"]
            )
        if roll < 0.2 and history:
            return rng.choice(history)
        timestamp = at(random_minutes())
        times = [
            timestamp,
            timestamp,
            timestamp.astimezone(timezone(timedelta(hours=-3.5))),
        ]
        iso_times = [
            time.isoformat() for time in (*times, timestamp.replace(tzinfo=None))
        ]
        event_id = rng.choice(
            ["e0", f"e{rng.randrange(250, 400)}", f"e{rng.randrange(400)}"]
        )
        event = payload(
            event_id,
            event_time=rng.choice([*iso_times, "no clock", None]),
            **random_fields(),
        )
        corruptions = [
            {name: None}
            for name in ("event_id", "shipment_id", "status", "fuel_level_pct")
        ]
        corruptions += [
            {"fuel_level_pct": 101},
            {"vehicle_speed_kmh": -1},
            {"tags": ["x", {"y": 1}]},
        ]
        return event | (rng.choice(corruptions) if roll > 0.75 else {})

    def generate_log(build_row, first_offset: int, history: list) -> list[dict]:
        rows = []
        for offset in rng.sample(range(first_offset, first_offset + 400), 300):
            history.append(random_message_value(history))
            rows.append(
                build_row(
                    offset, history[-1], random_minutes(), rng.choice([0, 0, 0, 0, 1])
                )
            )
        return rows

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            duplicated := rows + rows[:20] + rows[:1] * 30, len(duplicated)
        )

    event_minutes = [
        rng.choice([random_minutes()] * 20 + [None, -20_000 * DAY]) for _ in range(300)
    ]
    silver = [
        silver_row(f"e{n}", time, random_minutes(), **random_fields())
        for n, time in enumerate(event_minutes)
    ]
    payloads = [
        {name: row[name] for name in schema.PAYLOAD.names} for row in silver[:30]
    ]
    bookings = {
        (random_shipment_id(), at(random_minutes())): random_fields()
        for _ in range(100)
    }
    register = [
        fields | {"shipment_id": s, "created_at": t}
        for (s, t), fields in bookings.items()
    ]
    scans = [
        random_fields() | {"event_id": f"c{n}", "scanned_at": at(random_minutes())}
        for n in range(100)
    ]
    scans[-1]["shipment_id"] = None
    return {
        "silver_shipments": silver,
        "bronze_shipments": with_duplicates(
            generate_log(bronze_row, 2**32 - 200, payloads)
        ),
        "shipment_messages": generate_log(message, 2**32 + 150, payloads),
        "shipment_register": with_duplicates(register),
        "shipment_scans": with_duplicates(scans),
        **_make_corrupt_star(silver, rng),
    }


def _make_corrupt_star(events: list[dict], rng: random.Random) -> dict[str, list[dict]]:
    """Build a star schema with non-unique keys and orphaned, duplicate and conflicting facts."""
    tables = {}
    for name in ("driver", "vehicle", "warehouse", "destination", "status"):
        columns = schema.STAR[f"dim_{name}"].names
        members = [event for event in events if event[columns[0]] is not None]
        rows = [rng.choice(members) | {columns[-1]: key} for key in [*range(8), 3, 4]]
        tables[f"gold_dim_{name}"] = rows + rows[:1] * 5
    date_row = {
        "event_date": MONDAY.date(),
        "year": 2025,
        "month": 1,
        "day": 6,
        "date_sk": 0,
    }
    tables["gold_dim_date"] = [date_row | {"hour": hour} for hour in (0, 0, 1, 100)]

    keys = [name for name in schema.STAR["fact_events"].names if name.endswith("_sk")]
    key_values = [0, 0, 0, None, 2**40, *range(8)]
    fact = [event | {key: rng.choice(key_values) for key in keys} for event in events]
    fact += [row | {"date_sk": date_sk} for row in fact[:20] for date_sk in (1, 1, 2)]
    fact += [fact[0] | {"elapsed_minutes": n} for n in range(30)] + [
        fact[30] | {"driver_sk": -1}
    ]
    return tables | {"gold_fact_events": fact}


def _temperature_risk(temperature_c: float | None) -> str:
    if temperature_c is None or 0 <= temperature_c <= 22:
        return "NORMAL"
    return "COLD_RISK" if temperature_c < 0 else "HEAT_RISK"
