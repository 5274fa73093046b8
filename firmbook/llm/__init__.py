"""Operators that turn a raw corpus into training data for language models.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and the codecs but not firmbook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
