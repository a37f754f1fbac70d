"""Day-ahead forecasting of hourly category heat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.functions.heat import reported
from roompulse.operators.category_heat import fill_missing_hours, hourly_heat
from roompulse.scratch import materialize_with_metrics


def _fit_hourly_seasonality(train_df: DataFrame) -> DataFrame:
    """Estimate the `expected` log heat per category and hour of day.

    The median across days is robust to heavy-tailed heat and failed crawls. Smoothing it over
    adjacent hours dampens spikes caused by a single host's schedule.
    """
    medians_df = train_df.groupBy("cate", "hour").agg(
        F.median(F.log1p("hot")).alias("level")
    )
    kernel_expr = (
        "stack(3, (hour + 23) % 24, 0.125D, hour, 0.75D, (hour + 1) % 24, 0.125D)"
    )
    weighted_df = medians_df.selectExpr(
        "cate", "level", f"{kernel_expr} AS (hour, weight)"
    )
    return weighted_df.groupBy("cate", "hour").agg(
        F.expr("sum(level * weight) AS expected")
    )


def forecast_last_day(history: DataFrame) -> DataFrame:
    """Forecast the last date from earlier dates as `(cate, hour_start, actual_hot, forecast_hot)`.

    A category's series starts on the date it was first seen. Missing hours are filled with zero.
    """
    hourly_df, time_range = materialize_with_metrics(
        hourly_heat(history.filter("hot >= 0")),
        first="string(date(min(hour_start)))",
        last="concat(date(max(hour_start)), ' 23:00:00')",
    )
    series = fill_missing_hours(hourly_df, **time_range).selectExpr(
        "*", "date(hour_start) AS date", "hour(hour_start) AS hour"
    )
    first_seen_df = hourly_df.groupBy("cate").agg(
        F.expr("date(min(hour_start)) AS debut")
    )
    is_held_out = F.col("date") == F.lit(time_range["last"]).cast("date")

    seasonality_df = _fit_hourly_seasonality(
        series.filter(~is_held_out).join(first_seen_df, "cate").filter("date >= debut")
    )
    return (
        series.filter(is_held_out)
        .join(seasonality_df, ["cate", "hour"])
        .withColumn("hot", reported("hot"))
        .selectExpr(
            "cate", "hour_start", "hot AS actual_hot", "expm1(expected) AS forecast_hot"
        )
    )
