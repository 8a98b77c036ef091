"""Loadwright: validate, profile, protect, reshape and publish tables, files and topics with PySpark.

The package provides Column expressions (``functions``), DataFrame transformations (``operators``), readers and
writers (``sources``), incremental loads (``streaming``) and the end-to-end jobs built from them (``plans``).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
