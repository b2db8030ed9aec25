"""Preparing text for language-model training: de-duplication, filters, scoring and mixing.

Each module holds one operator as a function of DataFrames, which keeps its own
general interface, and a ``*_job(spark, root)`` function that applies it to the
tables of a dataset root.  Intermediate tables are cut with ``checkpoint()``, in
the folder that the session's ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
