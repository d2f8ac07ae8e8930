"""firmlink: resolve company records from many data providers into golden records on Spark.

The package is a set of composable DataFrame functions:

* ``functions``  -- Column expressions: name cleaning, domain labels, string similarity.
* ``sources``    -- landing tables, delivery CSV parsing, quarantine, loads and table sinks.
* ``operators``  -- record ids, blocking joins, comparison vectors, model training and scoring,
  connected components, golden records, reports and data checks.
* ``plans``      -- end-to-end jobs (staging, rule-based and model-based resolution, ...).
* ``streaming``  -- Structured Streaming versions of the landing upsert, staging and matching.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run in tasks (pandas UDFs) travel with their code, so executors need
# no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
