"""aedes: emergency-routing and rainfall/dengue analytics as Spark DataFrame jobs.

The package turns raw hospital wait feeds and pages, rainfall and forecast
payloads, dengue-cluster GeoJSON features and an address gazetteer into typed
tables, hospital recommendations and dashboard datasets.  Every job is a plain
function from DataFrames to DataFrames (``aedes.operators``), wired to input
tables by ``aedes.plans.jobs``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
