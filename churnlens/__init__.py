"""churnlens: churn-risk analytics on Spark.

Turns customer events into scored alerts with sliding-window detectors, ranks them by
recurring revenue, retrieves knowledge by vector similarity, drafts interventions through
pluggable model callables and tracks reviews, outcomes and undelivered events.

Every operator is a function from DataFrames to a DataFrame; jobs in ``churnlens.plans``
compose them over a folder of tables.
"""

import sys as _sys


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value inside Python tasks, so executors run
    the Arrow-batched steps (vector scoring, model calls) without the package installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_code_with_tasks()
