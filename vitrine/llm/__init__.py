"""Operators that prepare web pages and documents as language-model training data.

Functions that run in Spark's Python workers are sent there by value, so the
package has to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
