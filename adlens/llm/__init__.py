"""Preparation of text corpora for training language models, as Spark jobs.

Functions that run inside Python workers are shipped by value, so the workers need
NumPy, PyArrow and the libraries a job names, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
