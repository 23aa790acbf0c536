"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll import analyses, estimates, loading, models, quality, reports, streaming
from tillroll.recipes import calculating, grouping, joining, ranking, selecting

Job = Callable[..., DataFrame]


def jobs_by_topic() -> dict[str, list[Job]]:
    """Return all jobs grouped by package name."""
    topics = {
        package.__name__.rpartition(".")[2]: [
            getattr(package, name) for name in package.__all__
        ]
        for package in (
            reports,
            analyses,
            quality,
            loading,
            streaming,
            estimates,
            models,
        )
    }
    topics["recipes"] = [
        member
        for module in (selecting, joining, grouping, ranking, calculating)
        for member in vars(module).values()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    ]
    return topics


def all_jobs() -> dict[str, Job]:
    return {job.__name__: job for jobs in jobs_by_topic().values() for job in jobs}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
