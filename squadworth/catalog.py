"""Registry of jobs by name, used by the command line and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from squadworth.plans import (
    challengers,
    diagnostics,
    evaluation,
    exploration,
    feature_sets,
    features,
    forecasting,
    history,
    ingest,
    intake,
    publishing,
    quality,
    refresh,
    retraining,
    scoring,
    steps,
    training,
)
from squadworth.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    intake,
    quality,
    exploration,
    features,
    refresh,
    history,
    training,
    evaluation,
    diagnostics,
    challengers,
    retraining,
    feature_sets,
    forecasting,
    scoring,
    publishing,
    streams,
    steps,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose required parameters are ``spark`` and ``source_dir``."""

    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__module__ != module.__name__:
            return False
        parameters = inspect.signature(member).parameters.values()
        return [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "source_dir",
        ]

    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_") and is_job(member)
    }


JOBS: dict[str, Job] = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
