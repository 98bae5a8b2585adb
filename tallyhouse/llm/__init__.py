"""Text corpus preparation for language model training: filter, deduplicate, mix and encode.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
the tasks, so executors need only its third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
