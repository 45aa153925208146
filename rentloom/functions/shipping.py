"""Let executors run the library's NumPy helpers without having the library installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions and classes with each task instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
