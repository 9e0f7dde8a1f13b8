"""Spark session configuration, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

# JSON compresses 10-20x, so Spark's default minimum split of 4 MB leaves one core with too much to
# parse while others sit idle. Large inputs are split by maxPartitionBytes and are not affected.
_MIN_SPLIT_BYTES = 256 * 1024


def build_session(
    app_name: str = "civicmart", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master comes from ``spark-submit`` or from ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A single build or micro-batch exceeds the default codegen cache size of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, which all warehouse dates and hours use, and default the minimum split size."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(_OPEN_COST_SETTING, None) is None:
        spark.conf.set(_OPEN_COST_SETTING, _MIN_SPLIT_BYTES)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The working folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may name none; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicmart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str | None = None) -> str:
    """Return a shared scratch path for this application: deterministic if ``purpose`` is given, otherwise unique."""
    path_id = (
        uuid.uuid4() if purpose is None else uuid.uuid5(uuid.NAMESPACE_URL, purpose)
    )
    return f"{shared_folder(spark).rstrip('/')}/civicmart-{spark.sparkContext.applicationId}/{path_id.hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they survive executor loss.

    Like a checkpoint, this truncates the lineage. It also enables column pruning and partition pruning
    on ``partition_by``, and gives Spark accurate size statistics for choosing a join strategy.
    """
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register a DataFrame as a temporary view, yield its name, and drop the view on exit."""
    name = f"rows_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to keep the caller's DataFrame cached.
    rows.filter("true").createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items in a thread pool so their Spark jobs run concurrently.

    All calls run to completion even if one fails; the first exception in input order is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
