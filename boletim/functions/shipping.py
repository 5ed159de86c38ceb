"""Shipping worker-side Python code with the tasks that run it.

Functions handed to `mapInPandas` or `applyInPandas` run in executor
Python processes.  Registering their module for pickling by value sends
the code with each task, so executors need no installed copy of this
library and always run the same version as the Spark driver process.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of `module_name` by value when Spark sends them to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
