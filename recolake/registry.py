"""What makes a function a job."""

import functools
import importlib
import logging
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from recolake import plans, streaming
from recolake.session import apply_default_settings

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_LOG = logging.getLogger(__name__)

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line, and let it run on any session that it is given."""

    @functools.wraps(function)
    def run(spark: SparkSession, *arguments: object, **options: object) -> DataFrame:
        apply_default_settings(spark)
        _LOG.info("starting %s", function.__name__)
        return function(spark, *arguments, **options)

    _JOBS[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the library, by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
