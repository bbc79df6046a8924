"""Monthly demand per product category, forecast by exponential smoothing.

Units are summed per category and month in Spark; what is left of a category
is one number for each month, and each category is smoothed in a task of its
own. Level, damped trend and month-of-year effects follow the logarithm of
the units, so effects are shares rather than numbers of units. A category
takes those smoothing settings that would have told its own next month best.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 12
#: Weights of a new month in level, trend and season, and how much of a trend lasts from month to month.
_LEVEL, _TREND, _SEASONAL, _DAMPING = (0.05, 0.15, 0.3, 0.5, 0.8), (0.0, 0.05, 0.2), (0.0, 0.1, 0.3), (0.8, 0.95)
#: Months that tell the first level; how well they are met doesn't count.
_START = 3


def smoothed(units: np.ndarray, ahead: int) -> np.ndarray:
    """Expected units of the ``ahead`` months that follow ``units``, one number a month."""
    level_weight, trend_weight, season_weight, damping = np.array(list(product(_LEVEL, _TREND, _SEASONAL, _DAMPING))).T
    logs = np.log1p(units)
    level, trend = np.full(len(damping), logs[:_START].mean()), np.zeros(len(damping))
    season, missed = np.zeros((SEASON, len(damping))), np.zeros(len(damping))
    for t, value in enumerate(logs):
        before = level + damping * trend
        error = value - before - season[t % SEASON]
        if t >= _START:
            missed += np.abs(np.expm1(value - error) - units[t])
        level = before + level_weight * error
        trend = damping * trend + level_weight * trend_weight * error
        season[t % SEASON] += (1 - level_weight) * season_weight * error
    best = missed.argmin()
    lasting = np.cumsum(damping[best] ** np.arange(1, ahead + 1))
    months = (len(units) + np.arange(ahead)) % SEASON
    return np.expm1(level[best] + lasting * trend[best] + season[months, best]).clip(0)


def demand_forecast(sales_view: DataFrame, months: int = 6) -> DataFrame:
    """Units that each category is expected to sell in each of the coming ``months``.

    The first month forecast is the one in which the latest sale shipped, unless
    that was its last day: an unfinished month says too little. Months without sales count
    as zero from the category's first sale on. Sales without a ship date are left out;
    those without a category make one of their own.

    The last ``months`` finished months are also forecast from those before them.
    ``held_out_error`` is how many units a month that was off on average, and
    ``last_year_error`` how far off the same months of the year before were. Each is
    null where the category's history is too short to tell.
    """
    dated = sales_view.where(F.col("shipping_date").isNotNull())
    monthly = dated.groupBy("category_name", "ship_month").agg(
        F.coalesce(F.sum("total_order_quantity"), F.lit(0)).cast("double").alias("units"),
        F.max("shipping_date").alias("last_day"),
    ).checkpoint()
    # the month of the day after the latest sale is the first that isn't over
    start = monthly.agg(F.trunc(F.date_add(F.max("last_day"), 1), "month")).first()[0]
    finished = monthly.where(F.col("ship_month") < F.lit(start)).select("category_name", "ship_month", "units")

    def forecast(own: pd.DataFrame) -> pd.DataFrame:
        place = pd.PeriodIndex(own["ship_month"], freq="M")
        units = pd.Series(own["units"].to_numpy(), place).reindex(pd.period_range(place.min(), pd.Period(start, "M") - 1, freq="M"), fill_value=0.0).to_numpy()
        known, actual = units[:-months], units[-months:]
        last_year = units[-months - SEASON : -SEASON] if len(units) >= months + SEASON else None
        return pd.DataFrame({
            "category_name": own["category_name"].iloc[0],
            "month": pd.period_range(start, periods=months, freq="M").to_timestamp().date,
            "expected_units": smoothed(units, months),
            "held_out_error": np.abs(smoothed(known, months) - actual).mean() if len(known) >= _START else None,
            "last_year_error": np.abs(last_year - actual).mean() if last_year is not None and months <= SEASON else None,
        })

    return finished.groupBy("category_name").applyInPandas(
        forecast, "category_name string, month date, expected_units double, held_out_error double, last_year_error double"
    )
