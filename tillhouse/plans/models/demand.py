"""Forecast demand per category, for restocking."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.shop import Shop
from tillhouse.sources.scratch import materialize

# Half-life of the exponentially decaying weights used to fit the trend.
HALF_LIFE_DAYS = 120

# Daily demand is capped at this quantile to limit the effect of sales spikes and bulk orders.
PEAK_QUANTILE = 0.97

# Added to the variance of `day` to shrink the slope for categories with little history.
SLOPE_DAMPING = 100


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = date(2023, 6, 3), days: int = 28
) -> DataFrame:
    """Forecast daily units per category from `start` onward, alongside the actual units ordered.

    The forecast is a linear trend per category multiplied by a weekday seasonality shared by all
    categories, both fitted only on dates before `start`. Order lines are scanned once; all later
    steps operate on one row per category and day.
    """
    shop = Shop.open(spark, data_dir)
    demand = materialize(
        shop.orderlines.join(shop.products, "productid")
        .join(shop.orders, "orderid")
        .groupBy("categoryid", F.col("order_date").alias("demand_date"))
        .agg(F.sum("quantity").alias("actual_units"))
    )
    is_training = F.col("demand_date") < start
    weekday = F.weekday("demand_date").alias("weekday")
    seasonality = (
        demand.filter(is_training)
        .groupBy("demand_date")
        .agg(F.sum("actual_units").alias("units"))
        .filter("units > 0")
        .groupBy(weekday)
        .agg(F.median("units").alias("typical_units"))
    )
    daily_series = materialize(
        demand.filter(is_training)
        .groupBy("categoryid")
        .agg(
            F.sequence(F.min("demand_date"), F.lit(start + timedelta(days - 1))).alias(
                "dates"
            )
        )
        .select("categoryid", F.explode("dates").alias("demand_date"))
        .join(demand, ["categoryid", "demand_date"], "left")
        .fillna({"actual_units": 0})
        .select(
            "*",
            weekday,
            F.datediff("demand_date", F.lit(start)).cast("double").alias("day"),
        )
        .join(seasonality, "weekday", "left")
    )
    history = daily_series.filter(is_training).withColumn(
        "level", F.expr("actual_units / typical_units")
    )
    forecast = F.expr(
        "greatest((mean_level + slope * (day - mean_day)) * typical_units, 0D)"
    )
    return (
        daily_series.filter(~is_training)
        .join(_fit_trends(history.dropna(subset="level")), "categoryid", "left")
        .withColumn("forecast_units", F.round(forecast, 6))
        .select("categoryid", "demand_date", "actual_units", "forecast_units")
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares regression of `level` on `day` for each category."""
    level_cap = F.percentile("level", PEAK_QUANTILE).alias("ceiling")
    category_caps = history.filter("level > 0").groupBy("categoryid").agg(level_cap)
    day = F.col("day")
    level = F.least("level", "ceiling")
    weight = F.pow(2.0, day / HALF_LIFE_DAYS)

    def weighted_mean(column: Column) -> Column:
        return F.sum(weight * column) / F.sum(weight)

    covariance = weighted_mean(day * level) - weighted_mean(day) * weighted_mean(level)
    variance = weighted_mean(day * day) - weighted_mean(day) * weighted_mean(day)
    return (
        history.join(category_caps, "categoryid")
        .groupBy("categoryid")
        .agg(
            weighted_mean(day).alias("mean_day"),
            weighted_mean(level).alias("mean_level"),
            (covariance / (variance + SLOPE_DAMPING)).alias("slope"),
        )
    )
