"""Week-ahead forecast of daily new shipments per warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from freightlake.analytics.events import latest_sent_at
from freightlake.functions.clock import utc_date
from freightlake.operators.keyed import drop_nulls
from freightlake.runtime.scratch import materialize
from freightlake.schema import CREATED

_DAYS_PER_WEEK = 7


def backtest_week(silver: DataFrame, history_weeks: int = 5) -> DataFrame:
    """Forecast the table's last seven days from prior weeks; return forecasts and actuals.

    The forecast is the network-wide median volume for the weekday times the warehouse's share.
    Pooling weekly seasonality reduces noise for small warehouses, and taking the median across
    weeks keeps a holiday from distorting the forecast.
    """
    created = drop_nulls(silver, "warehouse").where(col("status") == CREATED)
    with_last_date = created.withColumn("last_date", utc_date(latest_sent_at(silver)))
    age_days = col("age")
    daily_volumes = materialize(
        with_last_date.withColumn(
            "age", datediff("last_date", utc_date("event_timestamp"))
        )
        .where(age_days.between(0, (history_weeks + 1) * _DAYS_PER_WEEK - 1))
        .groupBy(
            "warehouse",
            "last_date",
            floor(age_days / _DAYS_PER_WEEK).alias("weeks_back"),
            (age_days % _DAYS_PER_WEEK).alias("days_back"),
        )
        .agg(count("*").alias("volume"))
    )
    history = daily_volumes.where(col("weeks_back") > 0)

    volumes_by_week = [
        F.sum(when(col("weeks_back") == week, col("volume")).otherwise(0))
        for week in range(1, history_weeks + 1)
    ]
    median = sort_array(array(*volumes_by_week))[history_weeks // 2]
    weekday_medians = history.groupBy("days_back").agg(median.alias("usual_volume"))

    warehouse_totals = history.groupBy("warehouse", "last_date").agg(
        F.sum("volume").alias("own_volume")
    )
    share = col("own_volume") / history.agg(F.sum("volume")).scalar()
    actuals = daily_volumes.where(col("weeks_back") == 0).select(
        "warehouse", "days_back", "volume"
    )
    return (
        warehouse_totals.withColumn(
            "days_back", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
        )
        .join(weekday_medians, "days_back", "left")
        .join(actuals, ["warehouse", "days_back"], "left")
        .select(
            "warehouse",
            date_sub("last_date", col("days_back")).alias("forecast_date"),
            zeroifnull("volume").alias("actual_shipments"),
            (share * zeroifnull("usual_volume")).alias("forecast_shipments"),
        )
    )
