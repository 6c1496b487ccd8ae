"""Recommender models: training, scoring, neighbour search and the rating graph.

Spark partitions and shuffles the data into chunks of bounded size; NumPy does the dense linear
algebra within each chunk.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
