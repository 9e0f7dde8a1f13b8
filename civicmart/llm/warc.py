"""Read and write WARC archives in which each record is compressed as a separate Zstandard frame."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.llm import warc_records
from civicmart.llm.rows import join_lookup
from civicmart.llm.warc_records import CorruptRecordError
from civicmart.session import materialize
from civicmart.sources.folders import Folder

MIN_REVISIT_BYTES = 1000
MAX_LOADED_BYTES = 128 * 1024 * 1024

RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, "
    "fields map<string, string>, payload binary, error string"
)

_SUFFIX = ".warc.zst"
_BATCH_BYTES = 4 * 1024 * 1024
_DICTIONARY_BYTES = 32 * 1024
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def read_archives(
    spark: SparkSession, input_dir: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read archives recursively into one row per record, with the ``path`` and ``offset`` of its frame.

    ``fields`` holds all WARC headers, keyed by lowercase name, and ``payload`` excludes any HTTP
    headers. A record with an invalid frame, header, length or digest has only its location and an
    ``error``; subsequent records are still read. An empty archive or directory produces no rows.

    Spark loads archives of up to ``max_loaded_bytes`` fully into memory. Larger ones are streamed
    through Arrow's filesystem API, so a task holds at most one batch of records at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"], strict=True)
        )
        records = (
            record
            for path, content in files
            for record in _read_records(path, content.as_buffer())
        )
        for batch in _batch_by_size(records, "payload"):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    small_files_df = files_df.where(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files_df = files_df.where(F.col("length") > max_loaded_bytes).selectExpr(
        "path", "binary(NULL) AS content"
    )
    return small_files_df.union(large_files_df).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row to a new directory, with one archive and compression dictionary per task.

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest ``page_id`` is stored as a response, and the others as
    revisit records that refer to it. Null IDs sort lowest, and rows tied for the highest ID are all
    responses. A null ``url`` is written as ``about:blank``, and all other columns are ignored.
    """
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    candidates_df = hashed_df.where(F.length("payload") >= min_revisit_bytes)
    digests_df = candidates_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    records_df = join_lookup(
        hashed_df,
        F.col("digest"),
        digests_df.where("pages > 1").selectExpr("digest AS key", "original"),
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in _batch_by_size(
            (page for batch in batches for page in batch.to_pylist()), "payload"
        ):
            records = [_format_page_record(page, warc_date) for page in batch]
            header_frames = []
            if compressor is None:
                dictionary = _train_dictionary(records)
                compressor = zstandard.ZstdCompressor(
                    dict_data=dictionary, write_checksum=True
                )
                header_frames = (
                    [warc_records.dictionary_frame(dictionary.as_bytes())]
                    if dictionary
                    else []
                )
            yield pa.record_batch(
                {"frame": [*header_frames, *map(compressor.compress, records)]}
            )

    # Spark's text sink writes bytes unchanged and commits each task's file only once, on any filesystem.
    # The line separator is set to an empty skippable frame, which readers ignore.
    frames_df = records_df.mapInArrow(compress_partition, "frame binary").select(
        F.col("frame").cast("string")
    )
    frames_df.write.text(
        output_dir, compression="none", lineSep=warc_records.EMPTY_FRAME.decode()
    )
    output_folder = Folder(pages_df.sparkSession, output_dir)
    for name in output_folder.names():
        (output_folder / name).rename_to(
            output_folder / (name.removesuffix(".txt") + _SUFFIX)
        )


def page_index(records_df: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``payload_bytes`` and SHA-1 ``payload_digest`` of each response and revisit.

    A revisit takes its size and digest from the response it ``refers_to``, or nulls if that response is
    missing. A corrupt record fails the job with its path, offset and error message.
    """
    corruption_error = F.raise_error(
        F.format_string("%s is damaged at byte %d: %s", "path", "offset", "error")
    )
    metadata_df = materialize(
        records_df.select(
            F.when(F.isnull("error"), F.col("record_type"))
            .otherwise(corruption_error)
            .alias("record_type"),
            "record_id",
            _field("warc-refers-to").alias("refers_to"),
            F.struct(
                _field("warc-page-id").try_cast("long").alias("page_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
            ).alias("own"),
        )
    )
    responses_df, revisits_df = (
        metadata_df.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    referenced_df = responses_df.join(
        revisits_df.selectExpr("refers_to AS record_id").distinct(), "record_id", "semi"
    )
    originals_df = referenced_df.groupBy(F.col("record_id").alias("key")).agg(
        F.max("own").alias("original")
    )
    resolved_df = join_lookup(revisits_df, F.col("refers_to"), originals_df).select(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "original.page_id",
    )
    return responses_df.selectExpr(
        "own.*", "record_type", "bigint(NULL) AS refers_to"
    ).union(resolved_df)


def _field(name: str) -> Column:
    return F.try_element_at("fields", F.lit(name))


def _read_records(path: str, content: pa.Buffer | None) -> Iterator[dict]:
    with _open(path) if content is None else pa.BufferReader(content) as archive:
        for offset, frame in warc_records.read_frames(archive):
            try:
                if isinstance(frame, CorruptRecordError):
                    raise frame
                fields, payload = warc_records.parse_record(frame)
            except CorruptRecordError as error:
                yield {"path": path, "offset": offset, "error": str(error)}
            else:
                header_names = {
                    "record_type": "warc-type",
                    "record_id": "warc-record-id",
                    "url": "warc-target-uri",
                }
                header_values = {
                    column: fields.get(name) for column, name in header_names.items()
                }
                yield {
                    "path": path,
                    "offset": offset,
                    "fields": fields,
                    "payload": payload,
                } | header_values


def _open(path: str) -> BinaryIO:
    fs, fs_path = pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return io.BufferedReader(fs.open_input_file(fs_path), _BATCH_BYTES)


def _batch_by_size(rows: Iterable[dict], payload_key: str) -> Iterator[list[dict]]:
    """Batch rows by the cumulative size of ``payload_key``, so large records produce batches with fewer rows."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get(payload_key, b"")) + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _format_page_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {page_id} {page['digest'].hex()}').urn}>"

    http_headers = _HTTP_HEADERS % len(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_records.format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] in (None, page["page_id"]):
        return warc_records.format_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return warc_records.format_record(fields | revisit_fields, http_headers)


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on the records, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None
