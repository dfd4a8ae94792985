"""Forecasting models.

All work that scales with the data runs in Spark. Results collected to the driver are bounded by
model size: sums of products for the linear models, histograms or trees for boosting, and weights
for the recurrent network.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
