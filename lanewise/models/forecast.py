"""Forecast daily orders per customer city.

A city's weekly volume is an exponentially weighted mean of its full history. It is allocated to
weekdays using seasonality pooled across all cities, since per-city seasonality is too noisy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from lanewise.functions.relational import over_all_rows
from lanewise.functions.rounding import share_or_zero
from lanewise.operators.mart import customer_cities, with_customer
from lanewise.sources.marketplace import Marketplace
from lanewise.sources.scratch import cut_lineage
from lanewise.sources.warehouse import Warehouse

FORECAST_START = dt.date(2024, 6, 3)
HORIZON_DAYS = 28
# Weight of each week relative to the following week. Older weeks decay but never drop out.
WEEKLY_DECAY = 0.9


def _weekday_forecasts(daily_orders: DataFrame, decay: float) -> DataFrame:
    """Return the forecast per city and ``weekday``, with last week's orders as a baseline.

    ``offset`` counts days from the first forecast day, whose ``weekday`` is 0.
    """
    weeks_ago = floor((-1 - col("offset")) / 7)
    same_weekday = pmod("offset", lit(7)) == col("weekday")
    weekday_orders = when(same_weekday, col("orders")).otherwise(0)
    weighted = (
        daily_orders.filter(col("offset") < 0)
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .groupBy("city", "weekday")
        .agg(
            F.sum(weekday_orders * F.pow(decay, weeks_ago)).alias("weighted"),
            F.sum(when(weeks_ago == 0, weekday_orders).otherwise(0)).alias("baseline"),
            F.max(weeks_ago + 1).alias("weeks"),
        )
    )
    # Weeks without orders count as zero.
    total_weight = (1 - F.pow(decay, over_all_rows(F.max("weeks")))) / (1 - decay)
    volume = F.sum("weighted")
    weekly_orders = volume.over(Window.partitionBy("city")) / total_weight
    weekday_share = share_or_zero(
        volume.over(Window.partitionBy("weekday")), over_all_rows(volume)
    )
    forecast = (weekly_orders * weekday_share).alias("forecast_orders")
    return weighted.select("city", "weekday", forecast, "baseline")


def forecast_daily_orders(
    orders: DataFrame,
    customers: DataFrame,
    start: dt.date = FORECAST_START,
    days: int = HORIZON_DAYS,
    decay: float = WEEKLY_DECAY,
) -> DataFrame:
    """Return forecast, baseline and actual orders per city for ``days`` days from ``start``.

    Only orders placed before ``start`` are used for training.
    """
    daily_orders = cut_lineage(
        with_customer(orders, customer_cities(customers))
        .groupBy("city", datediff("created_at", lit(start)).alias("offset"))
        .agg(count("*").alias("orders"))
    )
    return (
        _weekday_forecasts(daily_orders, decay)
        .filter(col("weekday") < days)
        .withColumn("offset", explode(sequence("weekday", lit(days - 1), lit(7))))
        .join(daily_orders.filter(col("offset") >= 0), ["city", "offset"], "left")
        .select(
            "city",
            date_add(lit(start), "offset").alias("order_date"),
            zeroifnull("orders").alias("actual_orders"),
            "forecast_orders",
            "baseline",
        )
    )


def _evaluate_forecast(forecast: DataFrame) -> DataFrame:
    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_orders")) ** 2))

    return forecast.agg(
        count("*").alias("city_days"),
        rmse("forecast_orders").alias("rmse"),
        rmse("baseline").alias("baseline_rmse"),
    )


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = FORECAST_START,
) -> DataFrame:
    """Save a four-week forecast from ``cutoff`` and its error metrics, and return the forecast."""
    tables = Marketplace.from_parquet(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    forecast = forecast_daily_orders(tables.orders, tables.customers, cutoff)
    saved_forecast = warehouse.publish("daily_orders/forecast", forecast)
    warehouse.publish("daily_orders/evaluation", _evaluate_forecast(saved_forecast))
    return saved_forecast.drop("baseline")
