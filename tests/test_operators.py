"""Tests comparing generic operators to brute-force results, with and without hot-key splitting."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from freightlake.operators import ordered
from freightlake.operators.asof import asof_join
from freightlake.operators.graphs import (
    connected_components,
    find_roots,
    shortest_paths,
)
from freightlake.operators.keyed import keep_latest, upsert
from freightlake.operators.markov import solve_absorbing_chain
from freightlake.operators.ordered import OrderedGroups
from freightlake.operators.quantiles import lower_quantile, quantile, rank_values
from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import materialize
from freightlake.runtime.session import settings
from tests.compare import assert_same_rows, records, sorted_tuples

KEYS = ["hot"] * 5 + [None, None, "", "a", "b"]


def make_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def make_skewed_df(spark, num_rows):
    """Build a DataFrame of sequential IDs in which a third of the rows have key 0."""
    return spark.range(num_rows).withColumn("key", expr("if(id % 3 = 0, 0, id)"))


def test_keep_latest_and_upsert(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 3), ("b", 2)], "k string, v int"
    )
    latest_df = keep_latest(df, ["k"], ["v"])
    updates_df = spark.createDataFrame([("a", None), ("c", 9)], df.schema)
    assert sorted_tuples(latest_df) == [("a", 3), ("b", 2)]
    assert sorted_tuples(upsert(latest_df, updates_df, ["k"])) == [
        ("a", None),
        ("b", 2),
        ("c", 9),
    ]


def test_scans_match_sequential_computation_per_group(spark, any_slices):
    rng = random.Random(1)
    rows = [(rng.choice(KEYS), rng.randrange(4), n, None) for n in range(400)]
    rows = [
        (*row[:3], rng.randrange(-9, 9)) if rng.random() < 0.1 else row for row in rows
    ]
    value = col("v")
    df = make_materialized_df(spark, rows, "k string, t int, n int, v int")
    groups = OrderedGroups.of(df, ["k"], ["t", "n"])
    scanned_df = groups.scan(
        before=ordered.previous_row("n"),
        after=ordered.next_row("n"),
        last=ordered.last_before(value),
        peak=ordered.max_before(value),
        so_far=ordered.sum_before(value),
        total=ordered.group_sum(value),
    ).rows

    expected = []
    for key in set(KEYS):
        group = sorted(row[1:] for row in rows if row[0] == key)
        padded_ids = [None, *(n for _, n, _ in group), None]
        non_null_values = [v for _, _, v in group if v is not None]
        for i, (_, n, _) in enumerate(group):
            preceding = [v for _, _, v in group[:i] if v is not None]
            running_aggs = (
                preceding[-1] if preceding else None,
                max(preceding, default=None),
                sum(preceding),
            )
            total = sum(non_null_values) if non_null_values else None
            expected.append((n, padded_ids[i], padded_ids[i + 2], *running_aggs, total))
    actual_df = scanned_df.select(
        "n", "before.n", "after.n", "last", "peak", "so_far", "total"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_filter_applies_to_subsequent_steps(spark, any_slices):
    df = spark.range(200).withColumn("key", lit("hot"))
    numbered_runs = (
        OrderedGroups.of(df, ["key"], ["id"])
        .where(col("id").isin(3, 4, 120, 121, 199))
        .scan(before=ordered.previous_row("id"))
        .number_runs("run", ~(col("id") - 1).eqNullSafe(col("before.id")))
    )
    assert sorted_tuples(numbered_runs.rows, "id", "run") == [
        (3, 1),
        (4, 1),
        (120, 2),
        (121, 2),
        (199, 3),
    ]


def test_hot_key_is_sliced_when_all_timestamps_are_equal(spark):
    df = make_skewed_df(spark, 1_800_000).withColumn("time", lit(0))
    slice_counts_df = (
        OrderedGroups.of(df, ["key"], ["time", "id"]).group_by_slice("slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 1_800_000 / 12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, tiny_slices, how):
    rng = random.Random(2)
    df = make_materialized_df(
        spark, [(rng.choice(KEYS), n % 7) for n in range(300)], "k string, n int"
    )
    lookup_df = make_materialized_df(
        spark, [("hot", 1), ("", 2), (None, 3), ("unused", 4)], "k string, v int"
    )
    assert_same_rows(skew_join(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how))


def test_skew_join_distributes_hot_key_across_partitions(spark):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(
        spark, {**shuffle_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df = make_skewed_df(spark, 1_800_000)
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("count").alias("rows")
        )
        assert partition_counts_df.agg(F.max("rows")).first()[0] < 1_800_000 / 6


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force_search(spark, any_slices, forward, strict):
    rng = random.Random(3)

    def make_join_input(num_rows):
        rows = [
            (rng.choice(KEYS), rng.choice([*range(12), None]), n)
            for n in range(num_rows)
        ]
        df = make_materialized_df(spark, rows, "k string, t int, n int")
        return rows, df.withColumn("t", timestamp_seconds("t"))

    def find_nearest_match(key, time):
        if key is None or time is None:
            return None
        gaps = [
            (t - time if forward else time - t, -n)
            for k, t, n in right_rows
            if k == key and t is not None
        ]
        valid_gaps = [gap for gap in gaps if gap[0] >= (1 if strict else 0)]
        return -min(valid_gaps)[1] if valid_gaps else None

    (left_rows, left_df), (right_rows, right_df) = make_join_input(
        150
    ), make_join_input(60)
    options = {"forward": forward, "strict": strict, "tie_break": "n", "name": "match"}
    joined_df = asof_join(
        left_df, right_df, ["k"], row_time="t", candidate_time="t", **options
    )
    actual = sorted(map(tuple, joined_df.select("n", "match.n").collect()))
    assert actual == [(n, find_nearest_match(key, time)) for key, time, n in left_rows]


def test_quantiles_match_numpy(spark, any_slices):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaab"), rng.choice([0.0, rng.random(), None])) for _ in range(500)
    ]
    rows += [("one", 7.0), ("two", 1.0), ("two", 2.0)]
    ranked_df = rank_values(
        make_materialized_df(spark, [*rows, ("none", None)], "k string, v double"),
        ["k"],
        "v",
    )
    probabilities = [0, 0.25, 0.5, 0.95, 1]
    quantiles_col = array(
        *(quantile("v", p) for p in probabilities), lower_quantile("v", 0.5)
    )
    actual = dict(ranked_df.groupBy("k").agg(quantiles_col).collect())
    assert set(actual.pop("none")) == {None}
    for key, result in actual.items():
        values = [v for k, v in rows if k == key and v is not None]
        expected = [
            *np.quantile(values, probabilities),
            np.quantile(values, 0.5, method="lower"),
        ]
        assert result == pytest.approx(expected)


def test_connected_components_handles_chain_hub_pair_and_self_loop(spark, any_slices):
    chain = list(pairwise(range(100)))
    hub = [(200, n) for n in range(201, 300)]
    edges_df = make_materialized_df(
        spark, [*chain, *hub, *hub, (301, 300), (300, 301), (400, 400)], "a int, b int"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [list(range(100)), list(range(200, 300)), [300, 301], [400]]


def test_find_roots_handles_long_chain_and_wide_tree(spark, any_slices):
    chain = [(n, n - 1 if n else None) for n in range(70)]
    tree = [(100, None), (101, 100), *((n, 101) for n in range(102, 150)), (200, None)]
    expected = [(n, 0, n) for n in range(70)]
    expected += [(n, 100, min(n - 100, 2)) for n in range(100, 150)] + [(200, 200, 0)]
    assert (
        sorted_tuples(
            find_roots(
                make_materialized_df(spark, chain + tree, "node int, parent int")
            )
        )
        == expected
    )


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(5)
    edges = {
        tuple(rng.sample(range(12), 2)): rng.choice([1, 2, 3, 9]) for _ in range(26)
    }
    shortest = {endpoints: (cost, 1) for endpoints, cost in edges.items()}
    for via in range(12):
        for src, dst in np.ndindex(12, 12):
            if src != dst and (src, via) in shortest and (via, dst) in shortest:
                route = tuple(
                    map(sum, zip(shortest[src, via], shortest[via, dst], strict=True))
                )
                shortest[src, dst] = min(shortest.get((src, dst), route), route)
    rows = [(*endpoints, cost) for endpoints, cost in edges.items()]
    actual_df = shortest_paths(
        make_materialized_df(spark, rows, "source int, target int, cost long")
    )
    assert sorted_tuples(actual_df) == sorted(
        (*endpoints, *route) for endpoints, route in shortest.items()
    )


def test_absorbing_chain_handles_nearly_periodic_transitions(spark):
    rows = [("a", "b", 99), ("a", "goal", 1), ("b", "a", 99), ("b", None, 1)]
    transitions_df = make_materialized_df(
        spark, rows, "state string, next_state string, moves long"
    )
    actual = sorted_tuples(
        solve_absorbing_chain(transitions_df, "goal"),
        "goal_probability",
        "expected_moves",
    )
    assert actual == [pytest.approx((99 / 199, 100)), pytest.approx((100 / 199, 100))]


def test_absorbing_chain_handles_cycles_and_dead_end_state(spark):
    transition_counts = Counter({("a", "a"): 900, ("a", "b"): 50, ("a", "trap"): 50})
    transition_counts.update(
        {("b", "a"): 1, ("b", "goal"): 99, ("trap", "trap"): 3, ("trap", None): 1}
    )
    rows = [(*transition, count) for transition, count in transition_counts.items()]
    transitions_df = make_materialized_df(
        spark, rows, "state string, next_state string, moves long"
    )
    actual = {
        row.pop("state"): row
        for row in records(solve_absorbing_chain(transitions_df, "goal"))
    }
    # Goal probabilities solve a = b / 2 and b = 0.99 + a / 100; expected moves are derived similarly.
    assert actual["a"] == pytest.approx(
        {"moves": 1000, "goal_probability": 99 / 199, "expected_moves": 2500 / 199}
    )
    assert actual["trap"]["goal_probability"] == 0
    assert actual["trap"]["expected_moves"] == pytest.approx(4)
