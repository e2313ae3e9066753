"""Registry that maps job names to job functions."""

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from stallbook.baskets import jobs as baskets
from stallbook.catalog import jobs as catalog
from stallbook.customers import jobs as customers
from stallbook.mart import jobs as mart
from stallbook.monitoring import jobs as monitoring
from stallbook.plans.full_run import warehouse_full_run
from stallbook.plans.live_run import live_warehouse_run
from stallbook.quality import jobs as quality
from stallbook.sales import jobs as sales
from stallbook.staging import jobs as staging
from stallbook.streaming import jobs as streaming
from stallbook.summaries import jobs as summaries

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    catalog,
    staging,
    quality,
    mart,
    sales,
    summaries,
    baskets,
    customers,
    monitoring,
    streaming,
)


def get_all_jobs() -> dict[str, Job]:
    """Return both end-to-end pipelines and the ``jobs`` modules' public functions, keyed by name.

    Each job takes a SparkSession, a source directory and keyword options, and returns a DataFrame.
    """
    pipelines = (warehouse_full_run, live_warehouse_run)
    return {pipeline.__name__: pipeline for pipeline in pipelines} | discover_jobs(
        *_JOB_MODULES
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
