"""Lookup of the named jobs by name, for command-line runs and checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans import customers, export, files, reports, streams, topics, visits

_MODULES = (files, export, topics, reports, customers, visits, streams)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def names() -> list[str]:
    """Names of all jobs."""
    out = []
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "root"):
                out.append(name)
    return sorted(out)
