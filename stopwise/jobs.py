"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stopwise.plans import (
    cleaning,
    encoding,
    evaluation,
    features,
    ingestion,
    planning,
    prediction,
    profiling,
    report,
    screening,
    splitting,
    tuning,
    tuning_records,
)
from stopwise.streaming import monitoring, survey

_MODULES = (
    ingestion,
    profiling,
    screening,
    cleaning,
    report,
    features,
    encoding,
    splitting,
    prediction,
    planning,
    tuning,
    evaluation,
    tuning_records,
    survey,
    monitoring,
)

# A job is any public function in these modules whose first two parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
