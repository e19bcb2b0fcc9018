"""Gradient-boosted trees with logistic loss, trained and scored on Spark.

MLlib's ``GBTClassifier`` takes first-order steps and does not handle missing values. This learner takes regularised
Newton steps, learns a default direction for missing values, needs no one-hot encoding, and trains multiple models
in the same passes over the data.
"""

import sys

from pyspark import cloudpickle

from holdfast import errors

# Pickle this package and its exceptions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
