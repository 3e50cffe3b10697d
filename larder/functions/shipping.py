"""Serialization support for running this package's UDFs on executors that don't have it installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions and classes by value instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
