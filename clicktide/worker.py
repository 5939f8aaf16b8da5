"""Shipping library code to Python workers.

Functions that run on executors (grouped-map state functions, partition
writers, user functions) are serialized with the job.  A module registered
here is serialized by value, so executors need not have the library
installed; where it is installed nothing changes.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize functions of ``module_name`` by value when they go to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
