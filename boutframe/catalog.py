"""Registry of job entry points for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

import boutframe.streaming.form
import boutframe.streaming.odds
import boutframe.streaming.pages
from boutframe.jobs import (
    exchange,
    features,
    fetch,
    fighters,
    history,
    ingest,
    odds,
    pages,
    predictions,
    quality,
    reports,
)

JobRegistry = dict[str, Callable[..., DataFrame]]

_MODULES = (
    *(
        ingest,
        fetch,
        pages,
        history,
        exchange,
        odds,
        features,
        quality,
        reports,
        fighters,
        predictions,
    ),
    *(boutframe.streaming.pages, boutframe.streaming.odds, boutframe.streaming.form),
)


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
