"""Spark jobs that turn raw share price bars into validated tables and analytics."""

import sys

from pyspark import cloudpickle

from candlemill.settings import IndicatorPeriods, QualityLimits

__all__ = ["IndicatorPeriods", "QualityLimits"]

# Pickle the few functions that run in Python workers by value, so the package does not have to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
