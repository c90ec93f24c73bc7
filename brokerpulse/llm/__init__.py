"""Text corpus preparation for language model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each to a corpus folder.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
