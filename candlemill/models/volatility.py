"""Forecast each ticker's volatility a fixed number of bars ahead."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, greatest, isnotnull, lit, log

from candlemill.functions.clock import date_literal
from candlemill.functions.numeric import clip
from candlemill.functions.series import lead_bars, expanding_window, trailing_window
from candlemill.models.linear import fit_linear_score
from candlemill.schemas import BAR_KEY
from candlemill.settings import BARS_PER_YEAR
from candlemill.sources.scratch import materialize

# Added before taking logarithms, since a halted series has zero volatility.
_VOLATILITY_FLOOR = 0.01
# Daily returns are clipped to this limit; larger ones are mostly bad prices and not predictive.
_MAX_MOVE = 0.1


def _log_volatility(window: WindowSpec) -> Column:
    """Estimate log annualised volatility from the mean absolute return over ``window``."""
    mean_abs_return = avg(F.abs(clip(col("log_return"), _MAX_MOVE))).over(window)
    annualized = coalesce(mean_abs_return, lit(0.0)) * math.sqrt(
        BARS_PER_YEAR * math.pi / 2
    )
    return log(annualized + _VOLATILITY_FLOOR)


def _deviation_from_baseline(log_volatility: Column) -> Column:
    return clip(log_volatility - col("usual"), 1.0)


def forecast_volatility(
    silver: DataFrame, score_from: date, horizon: int = 30
) -> DataFrame:
    """Forecast ``volatility_30d`` ``horizon`` bars ahead for rows dated on or after ``score_from``.

    Volatility mean-reverts to a per-ticker baseline. A pooled regression over all tickers estimates
    how much of the short-term and one-month deviations from it persists at the horizon. To avoid
    look-ahead bias, training uses only rows whose label was known before ``score_from``.
    """
    features = {
        "usual": col("usual"),
        "recent": _deviation_from_baseline(col("last_days")),
        "current": _deviation_from_baseline(
            log(col("volatility_30d") + _VOLATILITY_FLOOR)
        ),
    }
    label_cols = {
        "actual": lead_bars("volatility_30d", horizon),
        "known_on": lead_bars("date", horizon),
    }
    log_vol_cols = {
        "usual": _log_volatility(expanding_window()),
        "last_days": _log_volatility(trailing_window(10)),
    }
    dataset = materialize(
        silver.withColumns(log_vol_cols | label_cols)
        .filter(isnotnull("volatility_30d"))
        .withColumns(features)
        .select(*BAR_KEY, "volatility_30d", *features, *label_cols)
    )
    training = dataset.filter(
        (col("known_on") < date_literal(score_from)) & isnotnull("actual")
    )
    target = _deviation_from_baseline(log(col("actual") + _VOLATILITY_FLOOR))
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    deviation = fit_linear_score(estimator, training, list(features), target)
    if deviation is None:
        forecast = col("volatility_30d")
    else:
        forecast = greatest(exp(col("usual") + deviation) - _VOLATILITY_FLOOR, lit(0.0))
    scoring_rows = dataset.filter(col("date") >= date_literal(score_from))
    return scoring_rows.select(
        *BAR_KEY, "volatility_30d", "actual", forecast.alias("forecast")
    )
