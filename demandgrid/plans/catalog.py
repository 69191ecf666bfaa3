"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandgrid.plans import (
    analytics,
    evaluation,
    forecasting,
    ingest,
    live,
    maps,
    preparation,
    profiling,
    reports,
    training,
)

_MODULES = (
    ingest,
    profiling,
    reports,
    analytics,
    maps,
    preparation,
    training,
    forecasting,
    evaluation,
    live,
)

# A job is any public function defined in these modules that is annotated to return a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and job.__annotations__.get("return") is DataFrame
}
