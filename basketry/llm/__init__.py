"""Operators that prepare text corpora for training language models.

Each module holds one operator over tables of documents, web pages or
conversations. Nothing else in the library depends on this package.

Python functions that Spark sends to its executors carry their own code, so this
package need not be installed there; numpy, pyarrow and the packages that an
operator imports must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
