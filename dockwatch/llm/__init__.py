"""Text corpus preparation for language-model training: cleaning, deduplication and tokenization.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
