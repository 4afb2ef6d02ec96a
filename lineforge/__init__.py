"""lineforge: strict sorting of delimited number records, warehouse table reads,
byte-exact file transfer and a greeting projection, all as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (number parsing, field splitting, greeting)
* ``sources``    readers: text lines with origin and byte offset, files as bytes, tables
* ``sinks``      writers: key/value text, files at their paths
* ``operators``  DataFrame operators: pair parsing, sorting layouts, positions
* ``plans``      end-to-end batch jobs built from the above
* ``streaming``  incremental and streaming variants of the jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (Arrow batch readers and writers)
# are shipped with the task, so executors need only PySpark, pandas and pyarrow.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
