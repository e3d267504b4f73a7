"""Fit a linear model with MLlib and apply it as a native column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from candlemill.errors import ConvergenceError


def fit_linear_score(
    estimator: Estimator, training: DataFrame, features: Sequence[str], label: Column
) -> Column | None:
    """Fit ``estimator`` and return its linear predictor, or ``None`` if ``training`` is empty."""
    if training.isEmpty():
        return None
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(examples)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise ConvergenceError(
            f"the fit still moved after {estimator.getMaxIter()} iterations"
        )
    terms = (
        float(weight) * col(name) for weight, name in zip(model.coefficients, features)
    )
    return sum(terms, lit(model.intercept))
