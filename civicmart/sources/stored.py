"""Parquet tables with atomic commits.

Overwriting a folder deletes the old rows before the new ones exist, so a failed job would leave no
table. Instead, every write goes to a new subfolder, and a versioned manifest then records which
subfolders are current. Until that manifest is committed, readers see the previous version.

Each instance sees a snapshot of the table as of instantiation, plus its own writes. Concurrency is
optimistic: if another writer has committed since, the next write fails with a version conflict.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.operators.combine import broadcast_if_small
from civicmart.operators.ranking import latest_per_key
from civicmart.session import materialize, setting
from civicmart.sources.folders import Folder

UNDATED = "undated"
PLAUSIBLE_YEARS = (1970, 2099)

_WITHDRAWN = "withdrawn"
_MIN_DELTAS = 8


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version of a table.

    ``parts`` maps each day to its base subfolder, and ``deltas`` to those upserted since. ``changed`` maps
    each day to the version that last modified it, and ``inputs`` each source table to its last processed version.
    """

    version: int = 0
    columns: str = ""
    parts: dict[str, str] = field(default_factory=dict)
    deltas: dict[str, list[str]] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    inputs: dict[str, int] = field(default_factory=dict)


class _ManifestTable:
    """Base class that commits manifests and reads the subfolders they reference."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.name = folder.uri.rsplit("/", 1)[-1]
        self._notes = folder / "versions"
        self._note = _Manifest(**json.loads(self._notes.last_note() or "{}"))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._note.version > 0

    @property
    def columns(self) -> str:
        """The table schema as a DDL string."""
        return self._note.columns

    def unused_folders(self) -> list[str]:
        """List the write folders not referenced by ``parts``. A retention job may delete those that are old enough."""
        referenced_dirs = {path.split("/")[0] for path in self._note.parts.values()}
        write_dirs = (name for name in self.folder.names() if name.startswith("write-"))
        return [
            f"{self.folder.uri}/{name}"
            for name in write_dirs
            if name not in referenced_dirs
        ]

    def _publish(self, df: DataFrame, **updates: dict) -> None:
        manifest = replace(
            self._note,
            version=self._note.version + 1,
            columns=df.schema.toNullable().toDDL(),
            **updates,
        )
        self._notes.add_note(manifest.version, json.dumps(asdict(manifest)))
        self._note = manifest

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.folder.uri}")
        uris = (f"{self.folder.uri}/{path}" for path in paths)
        return self.folder.spark.read.schema(self.columns).parquet(
            *uris, recursiveFileLookup=True
        )


class FullRefreshTable(_ManifestTable):
    """A table that is always replaced in full."""

    @property
    def location(self) -> str:
        """The folder that holds the current data files."""
        return f"{self.folder.uri}/{self._note.parts['all']}"

    def read(self) -> DataFrame:
        """Read all rows as a snapshot that is unaffected by later writes."""
        return self._scan(self._note.parts.values())

    def read_months(self, start_date: date, end_date: date) -> DataFrame:
        """Read the months that overlap an inclusive date range. The table must be partitioned by month."""
        df = self.folder.spark.read.schema(
            f"{self.columns}, stored_month date"
        ).parquet(self.location)
        return df.filter(
            F.col("stored_month").between(start_date.replace(day=1), end_date)
        ).drop("stored_month")

    def replace(self, df: DataFrame, by_month_of: str | None = None) -> None:
        """Atomically replace the table's contents with ``df``."""
        write_dir = _new_write_name()
        partition_columns = (
            {"stored_month": F.trunc(by_month_of, "month")} if by_month_of else {}
        )
        df.withColumns(partition_columns).write.parquet(
            f"{self.folder.uri}/{write_dir}", partitionBy=list(partition_columns)
        )
        self._publish(df, parts={"all": write_dir})


class DatedTable(_ManifestTable):
    """A table partitioned by day, in which any number of partitions can be overwritten atomically.

    The partition value is the UTC date of ``time_column`` in ISO format. It is ``UNDATED`` if the date is
    null or outside ``PLAUSIBLE_YEARS``, so a feed that sends milliseconds instead of seconds cannot
    create an unbounded number of partitions.
    """

    def __init__(self, folder: Folder, time_column: str):
        super().__init__(folder)
        self.time_column = time_column

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (default: all) as a snapshot that is unaffected by later writes."""
        return self._scan(
            path
            for day, path in self._note.parts.items()
            if days is None or day in days
        )

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the day partitions that ``df`` would be written to."""
        return {
            day
            for (day,) in df.select(stored_day(F.col(self.time_column)))
            .distinct()
            .collect()
        }

    def days_behind(self, source: "DatedTable") -> set[str]:
        """Return the days changed or deleted in ``source`` since this table was last refreshed from it."""
        processed_version = self._note.inputs.get(source.name, 0)
        return {
            day
            for day, version in source._note.changed.items()
            if version > processed_version
        }

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str] = (),
        sources: Iterable["DatedTable"] = (),
    ) -> None:
        """Overwrite every day partition present in ``df``, and drop any others listed in ``days``.

        The current versions of ``sources`` are recorded as processed, for use by ``days_behind``.
        """
        new_partitions = self._write_days(df)
        manifest = self._note
        self._publish(
            df,
            parts={day: path for day, path in manifest.parts.items() if day not in days}
            | new_partitions,
            changed=manifest.changed
            | dict.fromkeys([*days, *new_partitions], manifest.version + 1),
            inputs=manifest.inputs
            | {source.name: source._note.version for source in sources},
        )

    def _write_days(self, df: DataFrame) -> dict[str, str]:
        """Write rows to a new, uncommitted subfolder, and return each day's partition path."""
        write_dir = _new_write_name()
        # Rebalancing splits a skewed day across many tasks. Avoid coalescing all the small days into
        # one task: each needs its own file anyway, and opening files dominates the write time.
        rebalanced_df = df.withColumn(
            "stored_day", stored_day(F.col(self.time_column))
        ).hint("rebalance", "stored_day")
        with setting(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        ):
            rebalanced_df.write.parquet(
                f"{self.folder.uri}/{write_dir}", partitionBy="stored_day"
            )
        return {
            name.removeprefix("stored_day="): f"{write_dir}/{name}"
            for name in (self.folder / write_dir).names()
        }


class KeyedTable(DatedTable):
    """A merge-on-read dated table that keeps the upserted row with the greatest ``order`` for each key.

    An upsert writes only its own rows, as a delta alongside each day's base files, and reads deduplicate
    by key. A day's deltas are compacted into its base once they are at least as large. This limits write
    amplification to a few writes per row on average, however small and frequent the upserts are.
    """

    def __init__(
        self,
        folder: Folder,
        time_column: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(folder, time_column)
        self.keys = list(keys)
        self.order = list(order)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (default: all). Only days with deltas need a shuffle."""
        partitions = self._note.parts
        deltas = self._note.deltas
        days = partitions.keys() if days is None else partitions.keys() & days
        df = self._scan(partitions[day] for day in days if day not in deltas)
        if days_with_deltas := deltas.keys() & days:
            df = df.union(self._winners(self._all_versions(days_with_deltas)))
        return df.drop(_WITHDRAWN)

    def upsert(self, df: DataFrame) -> None:
        """Idempotently upsert ``df``, which must have one row per key."""
        df = df.withColumn(_WITHDRAWN, F.lit(False))
        if self.exists() and self.time_column not in self.keys:
            df = self._changes(materialize(df))
        new_partitions = self._write_days(df)
        manifest = self._note
        deltas = {
            day: [*manifest.deltas.get(day, ()), path]
            for day, path in new_partitions.items()
            if day in manifest.parts
        }
        changed = manifest.changed | dict.fromkeys(new_partitions, manifest.version + 1)
        self._publish(
            df,
            parts=new_partitions | manifest.parts,
            deltas=manifest.deltas | deltas,
            changed=changed,
        )
        self.compact({day for day in deltas if self._is_due(day)})

    def compact(self, days: Collection[str] | None = None) -> None:
        """Compact the deltas of the given days (default: all) into their base files.

        The data is unchanged, so downstream tables are not recomputed.
        """
        manifest = self._note
        if days := (
            manifest.deltas.keys() if days is None else manifest.deltas.keys() & days
        ):
            df = self._winners(self._all_versions(days))
            partitions = {
                day: path for day, path in manifest.parts.items() if day not in days
            } | self._write_days(df)
            self._publish(
                df,
                parts=partitions,
                deltas={
                    day: manifest.deltas[day] for day in manifest.deltas.keys() - days
                },
            )

    def _changes(self, updates_df: DataFrame) -> DataFrame:
        """Return the incoming rows that take effect, plus tombstones for the rows they supersede.

        Used when a key can move between day partitions. The stored key and time columns act as a
        key-to-day index: only those columns are scanned, and only within the incoming key range.
        Full rows are then read from the matching days.
        """
        keys_df = broadcast_if_small(updates_df.select(*self.keys))
        key = F.col(self.keys[0])
        in_range = key.between(*updates_df.agg(F.min(key), F.max(key)).first())
        days = self.days_of(
            self._all_versions(self._note.parts)
            .filter(in_range)
            .join(keys_df, self.keys, "semi")
        )
        current_df = materialize(
            self._winners(
                self._all_versions(days)
                .filter(in_range)
                .join(keys_df, self.keys, "semi")
            )
        )
        latest_df = self._winners(current_df.unionByName(updates_df))
        return latest_df.exceptAll(current_df).union(
            current_df.exceptAll(latest_df).withColumn(_WITHDRAWN, F.lit(True))
        )

    def _all_versions(self, days: Iterable[str]) -> DataFrame:
        return self._scan(
            path
            for day in days
            for path in (self._note.parts[day], *self._note.deltas.get(day, ()))
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, [*self.order, _WITHDRAWN]).filter(
            ~F.col(_WITHDRAWN)
        )

    def _is_due(self, day: str) -> bool:
        deltas = self._note.deltas[day]
        if len(deltas) < _MIN_DELTAS:
            return False
        return (
            sum((self.folder / path).size() for path in deltas)
            >= (self.folder / self._note.parts[day]).size()
        )


def stored_day(time: Column) -> Column:
    """Return the day partition value that a dated table uses for a timestamp."""
    day = F.to_date(time)
    return F.when(F.year(day).between(*PLAUSIBLE_YEARS), day.cast("string")).otherwise(
        UNDATED
    )


def _new_write_name() -> str:
    return f"write-{uuid.uuid4().hex}"
