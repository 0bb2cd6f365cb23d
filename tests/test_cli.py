"""Test the CLI end to end, from scan event ingestion to reporting."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from freightlake.catalog import QUERIES
from freightlake.cli import main
from freightlake.plans.star import write_star
from freightlake.schema import SILVER
from freightlake.sql_definitions import load_sql
from freightlake.streaming.road_times import road_times
from freightlake.streaming.shifts import driver_shifts
from tests.builders import make_df, silver_row
from tests.compare import assert_same_rows, run_sql, sorted_tuples


def test_scans_are_sent_ingested_refreshed_and_reported(spark, odd_data, tmp_path):
    root_arg = f"--root={tmp_path}/lake"
    topic_arg = f"--topic-folder={tmp_path}/topic"
    main(["send", f"--data={odd_data}", topic_arg])
    main(["stream", "bronze", root_arg, topic_arg])
    main(["refresh", root_arg, f"--export-folder={tmp_path}/export", "--incremental"])
    main(["compact", root_arg, f"--output={tmp_path}/compacted"])
    main(["report", "status_transitions", root_arg, f"--output={tmp_path}/report"])
    main(["train", "delay-risk", root_arg, f"--model={tmp_path}/model"])
    main(["stream", "delay-scores", root_arg, topic_arg, f"--model={tmp_path}/model"])
    main(["result", "delay-scores", root_arg, f"--output={tmp_path}/scores"])
    main(["replay", root_arg])
    main(["expire", root_arg, topic_arg])
    main(["result", "closures", root_arg, f"--output={tmp_path}/closures"])
    main(["progress", root_arg, topic_arg, f"--output={tmp_path}/progress"])

    sent_events = run_sql(load_sql("booked_scans"), odd_data)
    for output_dir in ("export/FACT_SHIPMENT_EVENTS", "compacted", "report"):
        output_df = spark.read.parquet(str(tmp_path / output_dir))
        assert_same_rows(output_df.select("event_id"), sent_events.select(["event_id"]))
    assert pq.read_table(tmp_path / "closures").num_rows > 0
    scores = pq.read_table(tmp_path / "scores")
    assert scores.num_rows == sent_events["status"].to_pylist().count("CREATED")
    progress = sorted_tuples(
        pq.read_table(tmp_path / "progress"), "row_count", "backlog_messages"
    )
    assert progress == [(sent_events.num_rows, 0)]


def test_query_command_prints_preview(spark, odd_data, capsys):
    main(["query", "warehouse_kpi", f"--data={odd_data}"])
    assert "avg_elapsed_minutes" in capsys.readouterr().out


def test_audit_fails_when_star_schema_lags_silver(spark, lake):
    lake.silver.merge(make_df(spark, [silver_row("a")], SILVER))
    write_star(lake, lake.silver.read())
    main(["audit", f"--root={lake.root}"])
    lake.silver.merge(make_df(spark, [silver_row("b")], SILVER))
    with pytest.raises(SystemExit, match="missing or repeated"):
        main(["audit", f"--root={lake.root}"])


def test_shifts_and_road_times_stay_consistent_after_silver_rewrite(spark, lake):
    pickup_event = silver_row("p", 0, status="PICKED_UP")
    transit_event = silver_row("t", 30)
    for rows in (
        [pickup_event, transit_event],
        [transit_event, silver_row("d", 90, status="DELIVERED")],
    ):
        lake.silver.merge(make_df(spark, rows, SILVER))
        for job in ("shifts", "road-times"):
            main(["stream", job, f"--root={lake.root}"])
    assert sorted_tuples(driver_shifts(lake).read(), "events", "deliveries") == [(3, 1)]
    assert sorted_tuples(
        road_times(lake).read(), "pickup_event_id", "road_minutes"
    ) == [("p", 90)]
    with pytest.raises(SystemExit, match="--data"):
        main(["stream", "shifts", f"--root={lake.root}", "--every=1 second"])


def test_paths_command_lists_repaired_star_schema_tables(spark, lake, odd_data, capsys):
    main(["repair", f"--root={lake.root}", f"--data={odd_data}"])
    capsys.readouterr()
    main(["paths", f"--root={lake.root}"])
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    expected = run_sql(load_sql("star_repair"), odd_data)
    assert len(paths) == 13
    assert pq.read_table(paths["fact_shipment_events"]).num_rows == expected.num_rows


def test_job_reports_missing_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--topic-folder"):
        main(["stream", "bronze", f"--root={tmp_path}"])


def test_every_query_is_listed_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
