"""telemark: device-telemetry analytics on Spark.

Vehicle GPS fixes become dwell time per grid cell, resetting electricity-meter
counters become spike-filtered power series, and time-lapse camera archives are
indexed by local calendar and daylight. Every operator is a DataFrame-to-DataFrame
function that works on all vehicles, meters or cameras at once.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on Python workers (the spike hold, the
# image codecs) are shipped by value, so executors need only pyspark, numpy
# and pandas installed, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["schemas", "session"]
