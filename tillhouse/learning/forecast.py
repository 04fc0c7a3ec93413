"""Daily store revenue forecasting."""

import math
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.stores import daily_store_revenue
from tillhouse.scratch import cut_lineage

# Half-lives for exponential weighting of the full history. The level changes faster than weekly seasonality.
LEVEL_HALF_LIFE_DAYS = 63
SEASONALITY_HALF_LIFE_DAYS = 365

DAYS_PER_YEAR = 365.25

# Minimum averaging window for a new store's level, so that a single opening sale does not dominate it.
MIN_LEVEL_DAYS = 14


def forecast_store_revenue(
    sales_df: DataFrame,
    cutoff_date: date,
    horizon_days: int = 28,
    half_life_days: float = LEVEL_HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each store's daily revenue from ``cutoff_date``, training on all sales strictly before that date.

    Store-level daily revenue is noisy, so only the level is estimated per store, as an exponentially weighted mean
    since its first sale. Weekly and annual seasonality are pooled across all stores and all prior years.
    For evaluation, each row also includes actual revenue and a seasonal naive baseline that repeats the last week.
    """
    daily_df = cut_lineage(
        daily_store_revenue(sales_df).withColumn(
            "day", F.datediff("sale_date", F.lit(cutoff_date))
        )
    )
    history_df = daily_df.filter("day < 0")
    daily_totals = {
        day: float(total)
        for day, total in history_df.groupBy("day").agg(F.sum("revenue")).collect()
    }
    factors = _compute_seasonal_factors(daily_totals, horizon_days, half_life_days)

    decay = 0.5 ** (1 / half_life_days)
    weighted_sum = F.sum(
        F.col("revenue").cast("double") * F.pow(decay, -1 - F.col("day"))
    )
    total_weight = (
        1 - F.pow(decay, F.greatest(-F.min("day"), F.lit(MIN_LEVEL_DAYS)))
    ) / (1 - decay)
    levels_df = history_df.groupBy("store_id").agg(
        F.greatest(weighted_sum / total_weight, F.lit(0.0)).alias("level")
    )

    actual_df = daily_df.filter("day >= 0").selectExpr(
        "store_id", "day", "revenue AS actual"
    )
    last_week_df = daily_df.filter("day BETWEEN -7 AND -1").selectExpr(
        "store_id", "day + 7 AS weekday", "revenue AS naive"
    )
    return (
        levels_df.select("*", F.posexplode(F.lit(factors)).alias("day", "factor"))
        .withColumn("weekday", F.col("day") % 7)
        .join(actual_df, ["store_id", "day"], "left")
        .join(last_week_df, ["store_id", "weekday"], "left")
        .select(
            "store_id",
            F.date_add(F.lit(cutoff_date), "day").alias("forecast_date"),
            (F.col("level") * F.col("factor")).alias("forecast_revenue"),
            F.coalesce("actual", F.lit(0)).alias("actual_revenue"),
            F.coalesce("naive", F.lit(0)).alias("naive_revenue"),
        )
    )


def _compute_seasonal_factors(
    daily_totals: Mapping[int, float], horizon_days: int, half_life_days: float
) -> list[float]:
    """Compute each forecast day's seasonal multiplier from all-store totals keyed by day offset from the cutoff.

    The annual factor is actual revenue in the same weeks of prior years divided by the revenue predicted by the
    level at the time. Years are weighted by revenue, so a few sales backdated by a faulty clock do not distort it.
    """

    def weighted_mean(days: Collection[int], half_life: float) -> float:
        latest_day = max(days, default=0)
        weights = [0.5 ** ((latest_day - day) / half_life) for day in days]
        return (
            math.sumprod(weights, map(daily_totals.get, days)) / sum(weights)
            if days
            else 0.0
        )

    def compute_factor(value: float, baseline: float) -> float:
        return max(value, 0.0) / baseline if baseline > 0 else 1.0

    actual = predicted = 0.0
    for years_ago in range(1, int(-min(daily_totals, default=0) / DAYS_PER_YEAR) + 1):
        start = -7 * round(years_ago * DAYS_PER_YEAR / 7)
        window_totals = [
            daily_totals[day]
            for day in range(start, start + horizon_days)
            if day in daily_totals
        ]
        if (
            level := weighted_mean(
                [day for day in daily_totals if day < start], half_life_days
            )
        ) > 0:
            actual, predicted = actual + sum(window_totals), predicted + level * len(
                window_totals
            )

    overall_mean = weighted_mean(daily_totals, SEASONALITY_HALF_LIFE_DAYS)
    days_by_weekday = (
        [day for day in daily_totals if day % 7 == weekday] or daily_totals
        for weekday in range(7)
    )
    weekday_factors = [
        compute_factor(weighted_mean(days, SEASONALITY_HALF_LIFE_DAYS), overall_mean)
        for days in days_by_weekday
    ]
    return [
        compute_factor(actual, predicted) * weekday_factors[day % 7]
        for day in range(horizon_days)
    ]
