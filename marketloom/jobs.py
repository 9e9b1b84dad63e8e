"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.plans import (
    companies,
    history,
    loads,
    lookups,
    macro,
    market_export,
    peers,
    prices,
    refresh,
    screens,
    statements,
    summaries,
    tools,
    typed_screens,
    valuations,
)
from marketloom.streaming import jobs as streams

_JOB_MODULES = (
    tools,
    screens,
    market_export,
    typed_screens,
    summaries,
    valuations,
    statements,
    companies,
    lookups,
    prices,
    macro,
    history,
    peers,
    loads,
    refresh,
    streams,
)

# A job is any public function defined in these modules whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
