"""Rebuild the warehouse in full from the raw layer.

Feeds are independent, so they are built concurrently. A failed feed keeps its existing tables and
does not block the others.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import call

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from civicmart.feeds import FEEDS, Feed
from civicmart.models.staging import STAGING_MODELS
from civicmart.models.warehouse import TABLES_BY_FEED, dim_date
from civicmart.session import materialize, run_concurrently
from civicmart.sources.lake import STAGING, WAREHOUSE, Lake

logger = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when some models fail to build. All other models have still been built."""


@dataclass
class Build:
    """The result of a build: each model's data as published, and an error message for each failed model."""

    models: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)

    def attempt(
        self,
        model: str,
        publish: Callable[[], DataFrame],
        dependents: Iterable[str] = (),
    ) -> bool:
        """Publish a model and return whether it succeeded. On failure, also mark its dependents as failed."""
        try:
            self.models[model] = publish()
        except (PySparkException, Py4JJavaError) as error:
            failed_models = [model, *dependents]
            self.failures.update(dict.fromkeys(failed_models, get_error_message(error)))
            logger.error(
                "Could not build %s: %s",
                ", ".join(failed_models),
                get_error_message(error),
            )
        return model in self.models

    def require_success(self) -> "Build":
        """Return this build, or raise ``BuildError`` if any model failed."""
        if self.failures:
            raise BuildError(
                "; ".join(
                    f"{model}: {cause}"
                    for model, cause in sorted(self.failures.items())
                )
            )
        return self


def get_model_layer(model: str) -> str:
    """Return the layer in which a model is published."""
    return STAGING if model.startswith("stg_") else WAREHOUSE


def get_feed_models(feed: Feed) -> list[str]:
    """Return the name of a feed's staging model, followed by those of its downstream tables."""
    return [STAGING_MODELS[feed].name, *TABLES_BY_FEED[feed]]


def rebuild(lake: Lake, feeds: Sequence[Feed] = FEEDS, calendar: bool = True) -> Build:
    """Publish the feeds' staging views and replace all their downstream tables.

    Each view is materialized once to the shared folder, so every payload is parsed once and all tables
    reflect the same snapshots. Rerunning completes an interrupted build.
    """
    build = Build()

    def build_table(name: str, df: DataFrame) -> None:
        build.attempt(name, lambda: lake.publish_table(name, df))

    def build_feed(feed: Feed) -> None:
        model = STAGING_MODELS[feed]
        tables = TABLES_BY_FEED[feed]
        if build.attempt(
            model.name, lambda: materialize(model.publish(lake)), dependents=tables
        ):
            run_concurrently(
                lake.spark,
                lambda name: build_table(name, tables[name](build.models[model.name])),
                tables,
            )

    build_tasks = [partial(build_feed, feed) for feed in feeds]
    if calendar:
        build_tasks.append(lambda: build_table("dim_date", dim_date(lake.spark)))
    run_concurrently(lake.spark, call, build_tasks)
    return build


def rebuild_and_compare(lake: Lake, feeds: Sequence[Feed]) -> DataFrame:
    """Rebuild the feeds' tables and report each outcome (``rebuilt`` or ``kept``) with row counts before and after.

    Failures are logged and do not abort the job.
    """
    tables = [table for feed in feeds for table in TABLES_BY_FEED[feed]]

    def count_rows(table: str) -> int | None:
        return (
            lake.read(WAREHOUSE, table).count() if lake.has(WAREHOUSE, table) else None
        )

    counts_before = run_concurrently(lake.spark, count_rows, tables)
    failures = rebuild(lake, feeds, calendar=False).failures
    outcomes = ["kept" if table in failures else "rebuilt" for table in tables]
    counts_after = run_concurrently(lake.spark, count_rows, tables)
    return lake.spark.createDataFrame(
        list(zip(tables, outcomes, counts_before, counts_after, strict=True)),
        "model string, outcome string, rows_before bigint, rows_after bigint",
    )


def get_error_message(error: Exception) -> str:
    """Return an error's message without the JVM stack trace."""
    return str(error).split("\n\tat ")[0].split("JVM stacktrace")[0].strip()
