"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames.
``queries`` applies them to whole tables of a folder (documents, pages,
embeddings, labels), one function per job.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark tasks travel with the job, so executors need only
# the third-party libraries and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
