"""The data lake: three storage layers under one root, registered in Spark's catalog."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, Feed
from civicmart.functions.json_sql import quote
from civicmart.operators.combine import missing_rows
from civicmart.session import configure, scratch_folder
from civicmart.sources.append_log import DATE_COLUMN, FILE_BYTES, AppendLog
from civicmart.sources.folders import Folder
from civicmart.sources.inputs import (
    RAW_COLUMNS,
    RAW_SCHEMA,
    raw_name,
    snapshot_log,
    table_path,
)
from civicmart.sources.stored import FullRefreshTable

RAW, STAGING, WAREHOUSE = LAYERS = ("raw", "staging", "warehouse")

# Fact tables are partitioned by the month of these columns. Daily partitions of aggregates would produce tiny files.
FACT_TIME_COLUMNS = {
    "fact_transit_performance": "date_hour",
    "fact_incident_trends": "date",
}

_SETTINGS = "settings"

QUARANTINE_SCHEMA = "response_id bigint, feed string, fetched_at timestamp, status_code int, reason string, excerpt string"


class CatalogNameConflictError(ValueError):
    """A catalog name needed by this lake already points to another lake's files."""


class Lake:
    """Raw snapshot logs, staging views and warehouse tables.

    Each layer is a catalog schema of the same name, as in ``raw.transit`` or
    ``warehouse.dim_stop``. A ``prefix`` is only needed for additional lakes in the same catalog.

    With ``raw_dir``, the raw layer attaches that folder's snapshot tables in place, read-only and
    without copying them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        raw_dir: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self.prefix = prefix
        raw_uri = raw_dir and Folder(spark, raw_dir).uri
        self.raw_dir = None if raw_uri == (self.root / RAW).uri else raw_uri

    def set_up(self, feeds: Sequence[Feed] = FEEDS) -> "Lake":
        """Create any missing layers and raw tables, leaving existing data unchanged.

        Views and tables that exist in storage but not in the catalog are registered again, so a session
        without a metastore resumes where the previous one ended.
        """
        for layer in LAYERS:
            self._set_up_layer(layer)
        self._restore_tables()
        for feed in feeds:
            self._set_up_raw_table(feed)
            self._restore_views(feed)
        if feeds:
            _write_manifest_if_changed(
                self.root / _SETTINGS,
                json.dumps({"prefix": self.prefix, "raw_dir": self.raw_dir}),
            )
        return self

    def name(self, layer: str, relation: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.prefix}{layer}.{relation}"

    def has(self, layer: str, relation: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(layer, relation))

    def read(self, layer: str, relation: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(layer, relation))

    def between(
        self, layer: str, relation: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read snapshots or facts in an inclusive UTC date range, pruning partitions of the lake's own tables."""
        if layer == RAW and self.raw_dir is None:
            [feed] = (feed for feed in FEEDS if feed.name == relation)
            return (
                self.raw_log(feed)
                .by_date()
                .filter(F.col(DATE_COLUMN).between(start_date, end_date))
                .drop(DATE_COLUMN)
            )
        if layer == RAW:
            df = self.read(RAW, relation)
            time = F.col("ingested_at")
        else:
            df = self._stored(relation).read_months(start_date, end_date)
            time = F.col(FACT_TIME_COLUMNS[relation])
        return df.filter((time >= start_date) & (time < end_date + timedelta(days=1)))

    def raw_log(self, feed: Feed) -> AppendLog:
        """Return the append log backing a feed's raw table."""
        return snapshot_log(
            Folder(
                self.spark,
                table_path(self.raw_dir or f"{self.root.uri}/{RAW}", raw_name(feed)),
            )
        )

    def append(
        self, feed: Feed, snapshots: DataFrame, load: str | None = None
    ) -> DataFrame:
        """Atomically append snapshots to a feed's raw table, and return them as stored.

        A named ``load`` is stored at most once. The staging views reflect the new rows immediately.
        """
        with self._changing(feed) as log:
            return log.append(snapshots.select(*RAW_COLUMNS), load)

    def adopt(self, feed: Feed, temp_folder: Folder, load: str) -> DataFrame:
        """Like ``append``, but commit snapshots already written to a date-partitioned folder."""
        with self._changing(feed) as log:
            return log.adopt(temp_folder, load)

    def top_up(self, feed: Feed, snapshots: DataFrame) -> None:
        """Idempotently append the snapshots missing from the raw table, preserving duplicate counts."""
        existing_df = self.read(RAW, feed.name)
        snapshots = snapshots.select(*RAW_COLUMNS)
        self.append(
            feed,
            (
                missing_rows(snapshots, existing_df)
                if existing_df.inputFiles()
                else snapshots
            ),
        )

    def compact(self, feed: Feed, file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact the small files of a feed's raw table, and return the dates that were rewritten."""
        with self._changing(feed) as log:
            return log.compact("raw_data", file_bytes)

    @property
    def quarantine(self) -> AppendLog:
        """The log of responses rejected during ingestion."""
        return AppendLog(self.root / "quarantine", QUARANTINE_SCHEMA, "fetched_at")

    def publish_view(self, model: str, query: str) -> DataFrame:
        """Create or replace a staging view, recomputed on every read. Its name must end with its feed's name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(STAGING, model)} AS {query}")
        _write_manifest_if_changed(self.root / f"{STAGING}/{model}", query)
        return self.read(STAGING, model)

    def publish_table(self, model: str, df: DataFrame) -> DataFrame:
        """Fully refresh a warehouse table. If computing ``df`` fails, the existing table is unchanged."""
        name = self.name(WAREHOUSE, model)
        table = self._stored(model)
        table.replace(df, by_month_of=FACT_TIME_COLUMNS.get(model))
        if self.has(WAREHOUSE, model):
            if self.read(WAREHOUSE, model).dtypes == df.dtypes:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {quote(table.location)}"
                )
                return self.read(WAREHOUSE, model)
            # The table is external, so dropping it removes the old schema but keeps the data files.
            self.spark.sql(f"DROP TABLE {name}")
        self._create_table(name, table.columns, table.location)
        return self.read(WAREHOUSE, model)

    def _set_up_layer(self, layer: str) -> None:
        schema = f"{self.prefix}{layer}"
        folder = self.root / layer
        if self.spark.catalog.databaseExists(schema):
            self._require_location(f"SCHEMA {schema}", folder)
        else:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote(folder.uri)}"
            )

    def _set_up_raw_table(self, feed: Feed) -> None:
        """Register a raw table in the catalog if needed, and point it at the current data files."""
        name = self.name(RAW, feed.name)
        log = self.raw_log(feed)
        if self.raw_dir is None:
            log.folder.create()
        elif not log.folder.exists():
            raise FileNotFoundError(log.folder.uri)
        if self.has(RAW, feed.name):
            self._require_location(f"TABLE EXTENDED {name}", log.folder)
            self._refresh(feed, log)
        else:
            self._create_table(name, RAW_SCHEMA, log.location())

    @contextmanager
    def _changing(self, feed: Feed) -> Iterator[AppendLog]:
        if self.raw_dir is not None:
            raise PermissionError(
                f"The raw tables in {self.raw_dir} are attached read-only"
            )
        log = self.raw_log(feed)
        yield log
        self._refresh(feed, log)

    def _refresh(self, feed: Feed, log: AppendLog) -> None:
        if (location := log.location()) != log.folder.uri:
            self.spark.sql(
                f"ALTER TABLE {self.name(RAW, feed.name)} SET LOCATION {quote(location)}"
            )
        self.spark.catalog.refreshTable(self.name(RAW, feed.name))

    def _stored(self, model: str) -> FullRefreshTable:
        return FullRefreshTable(self.root / f"{WAREHOUSE}/{model}")

    def _restore_views(self, feed: Feed) -> None:
        for model in (self.root / STAGING).names():
            if model.endswith(feed.name) and (
                query := (self.root / f"{STAGING}/{model}").last_note()
            ):
                self.spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {self.name(STAGING, model)} AS {query}"
                )

    def _restore_tables(self) -> None:
        for model in (self.root / WAREHOUSE).names():
            table = self._stored(model)
            if table.exists():
                self._create_table(
                    self.name(WAREHOUSE, model), table.columns, table.location
                )

    def _create_table(self, name: str, columns: str, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {quote(location)}"
        )

    def _require_location(self, catalog_object: str, folder: Folder) -> None:
        """Raise if a catalog schema or table points to another lake's files."""
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE {catalog_object}").collect()
        }
        location = metadata["Location"].partition("/{")[0]
        # Spark reports a table's location as a path, but a schema's as an encoded URI.
        if folder.uri not in (
            Folder(self.spark, path).uri for path in (location, unquote(location))
        ):
            raise CatalogNameConflictError(
                f"{catalog_object.split()[-1]} lies at {location} and not at {folder.uri}"
            )


def open_lake(
    spark: SparkSession,
    root: str | None = None,
    raw_dir: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> Lake:
    """Set up and return the lake at ``root``.

    Without a root, create a trial lake in the shared scratch folder. Its catalog names are prefixed
    to isolate it from real lakes.
    """
    if root is not None:
        return Lake(spark, root, raw_dir=raw_dir).set_up(feeds)
    return Lake(
        spark, scratch_folder(spark), f"trial_{uuid.uuid4().hex[:12]}_", raw_dir
    ).set_up(feeds)


def reopen_lake(spark: SparkSession, root: str) -> Lake:
    """Open an existing lake with the catalog names and raw tables from its last setup."""
    if (settings := (Folder(spark, root) / _SETTINGS).last_note()) is None:
        raise FileNotFoundError(f"There is no lake at {root}")
    lake = Lake(spark, root, **json.loads(settings))
    return lake.set_up([feed for feed in FEEDS if lake.raw_log(feed).folder.exists()])


def _write_manifest_if_changed(folder: Folder, text: str) -> None:
    if folder.last_note() != text:
        folder.add_note(len(folder.names()) + 1, text)
