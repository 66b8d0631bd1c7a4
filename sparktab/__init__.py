"""sparktab: tabular classification on Spark.

Cleaning, profiling, feature derivation, stratified sampling, feature
selection and reduction, classifiers, model selection and diagnostics,
all expressed as Spark DataFrame / SQL / ML jobs that take column names
and table paths as arguments.

Sub-packages:

* ``sources``   - declared-schema readers and writers for the match feed
  and the training logs.
* ``functions`` - column expressions (date parsing, buckets, flags).
* ``operators`` - DataFrame-to-DataFrame transforms and aggregates.
* ``models``    - ``pyspark.ml`` estimators, including the custom
  histogram tree learners.
* ``plans``     - jobs that read the tables of a folder and compose the
  operators into one answer each.
* ``streaming`` - Structured Streaming jobs over the feed and the logs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to executors by value, so Python tasks
# (mapInPandas scorers and partial-sum reducers) run on executors that do not
# have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
