"""Predict the probability that a ticker's next close is higher."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, try_divide

from candlemill.functions.clock import date_literal
from candlemill.functions.numeric import clip
from candlemill.functions.series import lead_bars
from candlemill.models.linear import fit_linear_score
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize


def _feature_columns() -> dict[str, Column]:
    """Build features from indicators, clipping outliers from bad prices and filling nulls with 0."""
    log_return = col("log_return")
    features = {
        "last_move": clip(log_return, 0.05),
        "unchanged": (log_return == 0).cast("double"),
        "rsi_tilt": clip(col("rsi_14") / 100 - 0.5, 0.5),
        "band_offset": clip(try_divide(col("close") - col("sma_20"), "bb_width"), 1.0),
        "turbulence": clip(col("volatility_30d"), 1.0),
    }
    return {name: coalesce(value, lit(0.0)) for name, value in features.items()}


def predict_direction(silver: DataFrame, score_from: date) -> DataFrame:
    """Score usable silver rows dated on or after ``score_from`` with a logistic regression.

    To avoid look-ahead bias, training uses only rows whose label was known before that date.
    """
    features = _feature_columns()
    label_cols = {
        "went_up": lead_bars("close") > col("close"),
        "known_on": lead_bars("date"),
    }
    dataset = materialize(
        silver.withColumns(features | label_cols).select(
            *BAR_KEY, *features, *label_cols
        )
    )
    training = dataset.filter(col("known_on") < date_literal(score_from))
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=1000, tol=1e-5
    )
    log_odds = fit_linear_score(estimator, training, list(features), col("went_up"))
    probability = lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))
    scoring_rows = dataset.filter(col("date") >= date_literal(score_from))
    return scoring_rows.select(*BAR_KEY, "went_up", probability.alias("prob_up"))
