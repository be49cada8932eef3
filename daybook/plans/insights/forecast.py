"""Daily demand forecasting for inventory planning."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.marketplace.commissions import get_sales_lines
from daybook.schemas import TIME
from daybook.sources.folders import materialize
from daybook.sources.tables import Source, Tables

# Half-life of the exponential decay that down-weights older days in the fit.
HALF_LIFE_DAYS = 180
# Half-life of the extra decay for days in a shop-wide gap between sales: the longer the gap, the
# more likely the shop was closed. Days with any sales get no extra decay.
IDLE_HALF_LIFE_DAYS = 28
# The slope is halved when the weighted standard deviation of the day offsets equals this value.
# Longer histories get less shrinkage.
SLOPE_REGULARIZATION_DAYS = 5


def forecast_category_demand(
    spark: SparkSession, source: Source, start: str = "2025-06-01", days: int = 28
) -> DataFrame:
    """Forecast daily units per category for ``days`` days from ``start``, using earlier orders.

    Demand is modelled as a linear trend per category times a weekday factor shared by all
    categories. Days without sales count as zero demand. Recent days have higher weights, and
    shorter histories get stronger slope regularization.
    """
    start_date = F.lit(start).cast("date")
    daily_sales = materialize(
        get_sales_lines(Tables(spark, source))
        .where((F.col("order_date") < start_date.cast(TIME)) & (F.col("quantity") > 0))
        .where(F.col("category").isNotNull())
        .groupBy(
            "category",
            F.datediff(F.col("order_date").cast("date"), start_date).alias("day"),
        )
        .agg(F.sum("quantity").alias("units"))
    )
    # Collects at most one row per day, regardless of the number of orders or categories.
    day_stats = DayWeightStats(
        dict(daily_sales.groupBy("day").agg(F.sum("units")).collect())
    )

    weighted_units = F.col("units") * F.pow(2.0, F.col("day") / HALF_LIFE_DAYS)
    level = F.sum(weighted_units) / day_stats.exposure
    slope = F.sum(weighted_units * (F.col("day") - day_stats.centre)) / day_stats.spread
    coefficients = daily_sales.groupBy("category").agg(
        level.alias("level"), slope.alias("slope")
    )

    days_ahead = F.col("ahead")
    trend = F.col("level") + F.col("slope") * (days_ahead - day_stats.centre)
    units = F.greatest(trend, F.lit(0.0)) * F.get(
        F.lit(day_stats.weekday_factors), days_ahead % 7
    )
    return coefficients.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "category",
        F.date_add(start_date, days_ahead).alias("demand_date"),
        units.alias("forecast_units"),
    )


class DayWeightStats:
    """Shared statistics for the weighted trend fit. Day -1 is the last day before the forecast.

    Given these, fitting a category's trend takes only two sums over its days with sales.
    """

    def __init__(self, units_by_day: dict[int, int]):
        days = np.arange(min([*units_by_day, -7]), 0)
        units = np.zeros(len(days))
        units[[day - days[0] for day in units_by_day]] = list(units_by_day.values())
        last_sale_day = np.maximum.accumulate(np.where(units > 0, days, days[0]))
        idle_days = np.where(last_sale_day < last_sale_day[-1], days - last_sale_day, 0)
        weights = 2.0 ** (days / HALF_LIFE_DAYS - idle_days / IDLE_HALF_LIFE_DAYS)

        factors = (np.bincount(days % 7, weights * units) + 1) / np.bincount(
            days % 7, weights
        )
        seasonal_weights = weights * factors[days % 7]
        self.weekday_factors = factors.tolist()
        self.exposure = float(seasonal_weights.sum())
        self.centre = float(seasonal_weights @ days) / self.exposure
        self.spread = float(
            seasonal_weights
            @ ((days - self.centre) ** 2 + SLOPE_REGULARIZATION_DAYS**2)
        )
