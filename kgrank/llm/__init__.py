"""Operators that prepare text, pages and vectors as training data for language models.

Their Python functions are sent to the executors by value, so the executors need
numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
