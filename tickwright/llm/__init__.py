"""Preparing text corpora for language-model training: filter, deduplicate, mix and tokenize.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
