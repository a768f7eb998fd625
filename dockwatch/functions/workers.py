"""Serialization support for the library's few Python functions that run on executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Function = TypeVar("Function", bound=Callable)


def runs_on_workers(function: Function) -> Function:
    """Register a function's module for pickling by value, so executors don't need the library installed.

    The function may reference other names in its own module, but none from the rest of the library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
