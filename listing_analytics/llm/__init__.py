"""Operators for preparing language-model training data: cleaning, deduplication, scoring, packing and search.

Every operator takes a DataFrame and returns a DataFrame.  Texts are read whole;
a null text counts as an empty one.  Only the named id and text columns are
used, so further columns of the input, whatever their names, do no harm.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
"""The functions that run in tasks travel with the job, so executors need not have this package installed."""
