"""Ratings analytics and movie recommendations on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations and ``models`` the
rating models. ``sources`` reads and writes tables. ``plans`` and ``streaming`` combine them into
batch and streaming jobs, which ``python -m ratingspark`` runs by name.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
