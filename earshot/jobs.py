"""Registry of the jobs exposed by the CLI."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from earshot.plans import (
    clustering,
    evaluation,
    features,
    graphs,
    ingest,
    labelling,
    names,
    profiling,
    quality,
    recommendation,
    rules,
    studies,
)
from earshot.streaming import contexts as context_streams
from earshot.streaming import entries as entry_streams
from earshot.streaming import ingest as ingest_streams

JOB_MODULES = (
    ingest,
    labelling,
    names,
    profiling,
    features,
    clustering,
    graphs,
    quality,
    recommendation,
    rules,
    evaluation,
    studies,
    ingest_streams,
    entry_streams,
    context_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }
