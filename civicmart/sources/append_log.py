"""An append-only Parquet table with atomic, idempotent loads."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.operators.combine import union_all
from civicmart.sources.folders import Folder

DATE_COLUMN = "ingest_date"
FILE_BYTES = 128 * 1024 * 1024

_MERGED, _NOTES = "_merged", "_compactions"


class AppendLog:
    """A table partitioned as ``load=<name>/ingest_date=<UTC date of the time column>``.

    Each load is written to a hidden folder, which readers skip, and committed by renaming it.

    Compaction writes merged files to a separate folder, then commits a manifest listing the loads it
    covers and the partitions that now hold their rows. No files are moved, so a stream reading the loads
    sees no duplicates, and a load that arrives during compaction is simply not listed in the manifest.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        time_column: str,
        required: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self.time_column = time_column
        self.required = required

    def append(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Append rows without deduplicating them, and return them as stored.

        A null in a required column fails the whole load, since Parquet would not reject it. Pass a
        ``load`` name to make the call idempotent: each named load is stored at most once.
        """
        load = load or uuid.uuid4().hex
        temp_folder = self.folder / f"_{uuid.uuid4().hex}"
        if not self.has(load):
            valid_df = df.withColumns(
                {name: require_not_null(name) for name in self.required}
            )
            valid_df.withColumn(DATE_COLUMN, F.to_date(self.time_column)).write.parquet(
                temp_folder.uri, partitionBy=DATE_COLUMN
            )
        return self.adopt(temp_folder, load)

    def adopt(self, temp_folder: Folder, load: str) -> DataFrame:
        """Commit a date-partitioned folder as a load, unless the load exists, and return the load's rows.

        The folder must be on the same file system as the table.
        """
        target = self.folder / _load_folder(load)
        if not self.has(load):
            temp_folder.create()
            self.folder.create()
            temp_folder.rename_to(target)
        paths = [target.uri] if target.exists() else []
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def has(self, load: str) -> bool:
        """Return whether a load was committed, even if its folder was deleted after compaction."""
        return (self.folder / _load_folder(load)).exists() or _load_folder(
            load
        ) in self._note()["loads"]

    def location(self) -> str:
        """Return a path, or a glob after compaction, that covers every row exactly once."""
        manifest = self._note()
        if not manifest["parts"]:
            return self.folder.uri
        return f"{self.folder.uri}/{{{','.join(manifest['parts'] + self._loads_after(manifest))}}}"

    def read(self) -> DataFrame:
        """Read all loads committed so far."""
        return self.by_date().drop(DATE_COLUMN)

    def by_date(self, *metadata_columns: str) -> DataFrame:
        """Read all rows with their ``ingest_date`` and any requested Spark file metadata columns.

        Filtering on the date enables partition pruning.
        """
        manifest = self._note()
        return self._scan(
            manifest["parts"] + self._loads_after(manifest), *metadata_columns
        )

    def compact(self, payload_column: str, file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact each date into files with about ``file_bytes`` of payload, and return the dates rewritten.

        A date that already has a suitable file count is skipped, and is not scanned again until a load
        adds to it or the target size changes.
        """
        manifest = self._note()
        new_loads = self._loads_after(manifest)
        new_partitions = [
            f"{load}/{date}"
            for load in new_loads
            for date in (self.folder / load).names()
        ]
        partitions = manifest["parts"] + new_partitions
        candidate_dates = set(
            map(
                _partition_date,
                (
                    new_partitions
                    if manifest.get("file_bytes") == file_bytes
                    else partitions
                ),
            )
        )
        if not candidate_dates:
            return []
        stats_df = (
            self._scan(
                (
                    path
                    for path in partitions
                    if _partition_date(path) in candidate_dates
                ),
                "_metadata.file_path",
            )
            .groupBy(DATE_COLUMN)
            .agg(
                F.sum(F.octet_length(payload_column)) / file_bytes,
                F.count_distinct("file_path"),
            )
        )
        files_by_date = {
            date.isoformat(): max(1, math.ceil(ideal_count))
            for date, ideal_count, file_count in stats_df.collect()
            if not ideal_count / 2 <= file_count <= ideal_count + 1
        }
        if files_by_date:
            merged = self._merge(
                [path for path in partitions if _partition_date(path) in files_by_date],
                files_by_date,
            )
            partitions = [
                path
                for path in partitions
                if _partition_date(path) not in files_by_date
            ] + merged
        version = manifest["number"] + 1
        new_manifest = {
            "number": version,
            "loads": manifest["loads"] + new_loads,
            "parts": partitions,
            "file_bytes": file_bytes,
        }
        (self.folder / _NOTES).add_note(version, json.dumps(new_manifest))
        return sorted(files_by_date)

    def unused_folders(self) -> list[str]:
        """List the folders superseded by compaction. A retention job may delete those that are old enough."""
        manifest = self._note()
        write_dirs = manifest["loads"] + [
            f"{_MERGED}/{name}" for name in (self.folder / _MERGED).names()
        ]
        partitions = {
            f"{write_dir}/{date}"
            for write_dir in write_dirs
            for date in (self.folder / write_dir).names()
        }
        return [
            f"{self.folder.uri}/{path}"
            for path in sorted(partitions.difference(manifest["parts"]))
        ]

    def _merge(self, partitions: list[str], files_by_date: dict[str, int]) -> list[str]:
        """Rewrite the partitions with one task per output file, and return the new partition paths."""
        num_tasks, map_entries = 0, []
        for date, file_count in files_by_date.items():
            map_entries += [F.lit(date), F.array(F.lit(num_tasks), F.lit(file_count))]
            num_tasks += file_count
        task_range = F.create_map(*map_entries)[F.col(DATE_COLUMN).cast("string")]
        # File path and row index are deterministic across retries, and distribute even duplicate rows evenly.
        task_id = task_range[0] + F.pmod(
            F.hash("file_path") + F.col("row_index"), task_range[1]
        )
        write_dir = f"{_MERGED}/{_load_folder(uuid.uuid4().hex)}"
        df = self._scan(
            partitions, "_metadata.file_path", "_metadata.row_index"
        ).repartitionById(num_tasks, task_id.cast("int"))
        df.drop("file_path", "row_index").write.parquet(
            (self.folder / write_dir).uri, partitionBy=DATE_COLUMN
        )
        return [f"{write_dir}/{DATE_COLUMN}={date}" for date in files_by_date]

    def _scan(self, folders: Iterable[str], *metadata_columns: str) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, load string, {DATE_COLUMN} date"
        uris_by_base = defaultdict(list)
        for folder in folders:
            base = self.folder / _MERGED if folder.startswith(_MERGED) else self.folder
            uris_by_base[base.uri].append(f"{self.folder.uri}/{folder}")
        scans = [
            spark.read.schema(schema).option("basePath", base).parquet(*uris)
            for base, uris in uris_by_base.items()
        ]
        scans = scans or [spark.read.schema(schema).parquet()]
        return union_all(
            scan.select("*", *metadata_columns).drop("load") for scan in scans
        )

    def _note(self) -> dict:
        return json.loads(
            (self.folder / _NOTES).last_note()
            or '{"number": 0, "loads": [], "parts": []}'
        )

    def _loads_after(self, manifest: dict) -> list[str]:
        return sorted(set(self.folder.names()).difference(manifest["loads"]))


def require_not_null(name: str) -> Column:
    """Return the named column with a check that fails the job on a null value."""
    return F.coalesce(name, F.raise_error(F.lit(f"Required field {name} is null")))


def _load_folder(load: str) -> str:
    return f"load={quote(load, safe='')}"


def _partition_date(part: str) -> str:
    return part.rpartition("=")[2]
