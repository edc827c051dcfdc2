"""postlens: a PySpark engine that classifies, clusters and maps short social posts.

The package is a set of ``DataFrame -> DataFrame`` jobs and ``pyspark.ml``
pipelines:

* ``sources``   read and write post archives, feeds, captured CSV runs and corpora
* ``functions`` column expressions for text cleaning, tokens, points and keyword matching
* ``operators`` filters, joins, features, classifiers, clustering and story maps
* ``plans``     end-to-end jobs that read whole tables from a folder of Parquet files
* ``streaming`` Structured Streaming jobs over the live feed
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (UDF bodies, mapInPandas functions) is shipped
# with the task, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
