"""Absorption probabilities and expected steps to absorption for Markov chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from freightlake.operators.keyed import drop_nulls
from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import IterationCheckpointer, materialize

_TOLERANCE = 1e-14
# Accumulated per path: unabsorbed probability, goal probability and expected steps so far.
_VALUE_COLUMNS = ("onward", "goal_probability", "expected_moves")


def solve_absorbing_chain(transitions: DataFrame, goal: str) -> DataFrame:
    """Solve an absorbing Markov chain from transition counts ``(state, next_state, moves)``.

    ``goal`` and a null ``next_state`` are absorbing, and every state must be able to reach one of
    them. Returns ``moves``, ``goal_probability`` and ``expected_moves`` for each ``state``.

    Each iteration self-joins the paths to double their length, until the unabsorbed probability
    is within tolerance. A chain that takes a million steps needs about 25 iterations.
    """
    transitions = materialize(transitions.select("state", "next_state", "moves"))
    totals = materialize(
        transitions.groupBy("state").agg(F.sum("moves").alias("total"))
    )
    probability = col("moves") / col("total")
    next_state = col("next_state")
    paths = skew_join(transitions, totals, ["state"]).select(
        "state",
        when(next_state != goal, next_state).alias("next_state"),
        when(next_state != goal, probability).otherwise(0.0).alias("onward"),
        when(next_state == goal, probability).otherwise(0.0).alias("goal_probability"),
        probability.alias("expected_moves"),
    )
    checkpointer = IterationCheckpointer()
    while (
        (paths := checkpointer.advance(paths))
        .agg(F.sum("onward") > _TOLERANCE)
        .first()[0]
    ):
        paths = _square_transitions(paths)
    solution = paths.groupBy("state").agg(
        least(F.sum("goal_probability"), lit(1.0)).alias("goal_probability"),
        greatest(F.sum("expected_moves"), lit(1.0)).alias("expected_moves"),
    )
    return totals.withColumnRenamed("total", "moves").join(solution, "state")


def _square_transitions(paths: DataFrame) -> DataFrame:
    unabsorbed = drop_nulls(paths, "next_state").select("state", "next_state", "onward")
    prefixes = unabsorbed.toDF("start", "state", "chance")
    extended = skew_join(prefixes, paths, ["state"]).select(
        "start",
        "next_state",
        *(col("chance") * col(column) for column in _VALUE_COLUMNS),
    )
    accumulated = paths.withColumns({"next_state": lit(None), "onward": lit(0.0)})
    grouped = accumulated.union(extended).groupBy("state", "next_state")
    return grouped.agg(*(F.sum(column).alias(column) for column in _VALUE_COLUMNS))
