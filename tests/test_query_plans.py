"""Tests that check physical query plans for scalability regressions."""

import re

import pytest

from freightlake.catalog import REPORTS
from freightlake.functions.rules import is_valid
from freightlake.plans import queries
from freightlake.plans.bronze import decode_messages, deduplicate_messages
from freightlake.plans.silver import enrich_events, refine
from freightlake.plans.star import build_fact
from freightlake.sources.datasets import BRONZE, MESSAGES, SILVER


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, odd_data, plan_of, name
):
    operators = " ".join(extract_operators(plan_of(REPORTS[name](spark, odd_data))))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operators)


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, odd_data, plan_of):
    plan = plan_of(queries.vehicle_kpi(spark, odd_data))
    expected_schema = (
        "vehicle_id:string,fuel_level_pct:int,fuel_risk:string,speed_risk:string"
    )
    assert f"ReadSchema: struct<{expected_schema}>" in plan
    assert "PushedFilters: [IsNotNull(vehicle_id)]" in plan


def test_build_fact_uses_no_shuffle_or_join(spark, odd_data, plan_of):
    operators = extract_operators(plan_of(build_fact(SILVER.read(spark, odd_data), {})))
    assert set(operators) <= {"Scan", "ColumnarToRow", "Project"}


def test_refine_deduplicates_before_single_shuffle(spark, odd_data, plan_of):
    operators = extract_operators(plan_of(refine(BRONZE.read(spark, odd_data))))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_filters_do_not_reparse_payload(spark, odd_data, plan_of):
    decoded_df = decode_messages(MESSAGES.read(spark, odd_data)).drop("is_readable")
    plan = plan_of(enrich_events(decoded_df.where(is_valid())))
    assert (
        plan.count("array(from_json(")
        == sum("from_json(" in section for section in plan.split("\n\n"))
        == 1
    )


def test_compaction_uses_single_shuffle(spark, odd_data, plan_of):
    assert (
        extract_operators(
            plan_of(deduplicate_messages(BRONZE.read(spark, odd_data)))
        ).count("Exchange")
        == 1
    )
