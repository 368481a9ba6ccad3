"""Forecasting and monitoring for large panels of daily cash-flow series, on Spark."""

import sys

from pyspark import cloudpickle

from ledgercast.panel import Panel

__all__ = ["Panel"]

# Serialize the NumPy helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
