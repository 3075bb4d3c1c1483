"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. `jobs` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
