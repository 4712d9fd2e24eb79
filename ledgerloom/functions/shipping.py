"""Make Python helpers that run inside tasks available to the workers.

Functions handed to ``applyInPandas`` are pickled by reference to their
module, which then has to be importable on every worker. Registering the
module for pickling by value ships the code with the task instead, so the
jobs also run where the package is not installed on the workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
