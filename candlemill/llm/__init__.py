"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator returns every input row with its result columns added. A
result column overwrites an input column of the same name; all others pass through, regardless of
their names. Duplicate rows get the same result, and empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
