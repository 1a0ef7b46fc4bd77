"""thermocline: keyed sensor-reading and text analytics on Spark.

Batch jobs are plain ``DataFrame -> DataFrame`` functions; streaming jobs run
the same logic under Structured Streaming with checkpointed state.
"""

import sys

__version__ = "0.1.0"

try:
    # Python functions shipped to executors (pandas batch folds, task hooks,
    # stateful processors) are pickled together with this package's code, so
    # executors need not have the package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
