"""Spark jobs for public-safety incident records: shootings, street stops and use of force.

The package cleans raw records, keeps the latest version of corrected records,
joins incidents to their subjects, builds count, cross-tab, calendar, cohort
and map-cluster reports, scores free text for sentiment, approximates
distinct counts, quantiles and frequent values with mergeable sketches, runs
the same work incrementally with Structured Streaming, and trains, applies and
saves a decision-tree model of arrests.

Layout:

* ``sources``   raw tables, CSV, workbooks, JDBC and the clean-table store
* ``functions`` column-level cleaning, text and map-projection expressions
* ``operators`` relational building blocks (joins, counts, grids, versions, sketches)
* ``plans``     dataset cleaning and report compositions (DataFrame to DataFrame)
* ``ml``        arrest features and the decision-tree model
* ``streaming`` incremental versions of the loads and reports
* ``jobs``      entry points taking (spark, folder of raw tables)
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (pandas-backed operators, streaming
# state) are shipped to the executors by value, so executors need no copy of
# this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
