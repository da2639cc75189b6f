"""inkling: an incremental word count over a landing area, and reports on it, built on Spark.

Functions of this package that run on executors (the gzip reader, the file
listing and reading, the archive moves) are shipped to the workers by value,
so executors need only PySpark and its usual dependencies, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
