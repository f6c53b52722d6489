"""Next-day order amount per sku from the windowed sales history.

The ten-second sku windows are rolled up to daily amounts per sku. For the day after
the last day of data, each sku gets:

* ``moving_avg_7d``: the mean daily amount over the last seven days (days without sales
  count as zero);
* ``trend_per_day``: the least-squares slope over the last fourteen days, from running
  sums (Σx, Σy, Σxy, Σx²) so it is a plain grouped aggregation;
* ``forecast_amount``: the seven-day mean moved along the trend by the 3.5 days between
  the window's centre and the forecast day, never below zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwave.plans import metrics

SHORT_DAYS = 7
LONG_DAYS = 14


def daily_sku_amounts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("cur_date", "sku_id").agg(F.sum("order_amount").alias("amount"))


def forecast_next_day(daily: DataFrame) -> DataFrame:
    last_day = daily.agg(F.max("cur_date")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame(
            [], "sku_id string, forecast_date date, forecast_amount decimal(16,2), moving_avg_7d decimal(16,2), "
                "trend_per_day double, days_with_sales bigint")
    placed = daily.withColumn("x", (F.lit(LONG_DAYS - 1) - F.datediff(F.lit(last_day), F.col("cur_date"))).cast("double"))
    recent = F.col("x") >= 0
    y = F.when(recent, F.col("amount").cast("double")).otherwise(0.0)
    n = float(LONG_DAYS)
    sx = sum(range(LONG_DAYS))
    sxx = sum(i * i for i in range(LONG_DAYS))
    agg = placed.groupBy("sku_id").agg(
        F.sum(F.when(F.col("x") >= LONG_DAYS - SHORT_DAYS, y).otherwise(0.0)).alias("short_sum"),
        F.sum(y).alias("sy"), F.sum(F.col("x") * y).alias("sxy"),
        F.count_if(recent).alias("days_with_sales"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(float(sx)) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    mean7 = F.col("short_sum") / F.lit(float(SHORT_DAYS))
    forecast = F.greatest(F.lit(0.0), mean7 + slope * F.lit((SHORT_DAYS + 1) / 2.0))
    return agg.select(
        "sku_id", F.date_add(F.lit(last_day), 1).alias("forecast_date"),
        forecast.cast("decimal(16,2)").alias("forecast_amount"),
        mean7.cast("decimal(16,2)").alias("moving_avg_7d"),
        slope.cast("double").alias("trend_per_day"), "days_with_sales")


def sku_sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast_next_day(daily_sku_amounts(metrics.sku_order_window(spark, base)))
