"""Caller-supplied models, loaded once per Python worker."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import cloudpickle

_LOADED: dict[str, object] = {}


def model_key(load: Callable) -> str:
    """Names a loader by its content, so two loaders never share a model."""
    return hashlib.sha256(cloudpickle.dumps(load)).hexdigest()


def loaded(key: str, load: Callable):
    """The model ``load`` returns, kept for later tasks of the same worker.

    Tasks must reach this function by importing this module: what a pickled
    function carries along is a copy that ends with its task.
    """
    if key not in _LOADED:
        _LOADED[key] = load()
    return _LOADED[key]
