"""Segmented, recursive demand forecasting on Spark."""

import sys

from pyspark import cloudpickle

from panelcast.spec import Backtests, FeatureGrid, Horizon

__all__ = ["Backtests", "FeatureGrid", "Horizon"]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
