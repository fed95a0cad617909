"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and the thin job
that applies it to a folder of Parquet tables. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with the job, so that
# executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
