"""quarry: everyday data-science workloads as composable PySpark jobs.

The package is organised by what the code does:

* ``quarry.sources``   - readers and writers: tables, delimited text, XML lines,
  wiki dumps, SQL databases.
* ``quarry.functions`` - column expressions (tokenisers, markup stripping,
  HTML text) and small numeric helpers for distribution tails.
* ``quarry.operators`` - reusable DataFrame operators: relational reshaping,
  windows, text statistics, graphs, time series, statistical tests and
  machine learning.
* ``quarry.plans``     - the analyses over each dataset (restaurant inspections,
  mortgage loans, the Q&A site, business reviews, weather, the encyclopedia
  dump and party-photo captions), one function per report.
* ``quarry.streaming`` - Structured Streaming jobs over the same data.

Every report function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so jobs run even
# where executors have not installed the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
