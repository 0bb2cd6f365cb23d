"""Text corpus preprocessing for language model training.

Each operator reads only the columns listed in its docstring. Operators that add columns overwrite
existing columns of the same name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
# Code that runs in a task must therefore not depend on the rest of freightlake.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
