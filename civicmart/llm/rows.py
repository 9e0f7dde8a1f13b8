"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.llm.tokens import to_list_array
from civicmart.operators.combine import broadcast_if_small
from civicmart.session import materialize, setting

Columns = Mapping[str, Sequence]

# Approximate amount of text that a task tokenizes at a time.
_SLICE_BYTES = 4 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_text_metrics(
    df: DataFrame, text_col: str, metrics_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn`` on each slice of texts with one value per text."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    _set_default_batch_size(df.sparkSession)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_slices(batches):
            yield pa.RecordBatch.from_pydict(
                metrics_fn(texts), arrow_schema
            ).to_struct_array()

    metrics = F.arrow_udf(compute_metrics, schema)(_null_to_empty(text_col))
    # Wrap the UDF in a generator so that Spark does not duplicate it into downstream filters on its result.
    return df.select(
        *columns_except(df, arrow_schema.names), F.inline(F.array(metrics))
    )


def batch_measure(
    metrics_fn: Callable[[str], Mapping],
) -> Callable[[pa.Array], Columns]:
    """Adapt a single-text metrics function to operate on a slice of texts."""

    def compute_slice_metrics(texts: pa.Array) -> Columns:
        results = [metrics_fn(text) for text in texts.to_pylist()]
        return {name: [result[name] for result in results] for name in results[0]}

    return compute_slice_metrics


def scan_texts(
    docs: DataFrame,
    scan_fn: Callable[[Iterator[pa.Array]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``scan_fn`` to each partition's text slices and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    _set_default_batch_size(docs.sparkSession)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in scan_fn(_iter_text_slices(batch["text"] for batch in batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return docs.select(_null_to_empty("text").alias("text")).mapInArrow(
        scan_partition, schema
    )


def count_feature_buckets(
    docs: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count hashed features per bucket across all texts. Each task emits at most one count per bucket."""

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in slices:
            counts += np.bincount(
                (feature_fn(texts) % n_buckets).astype(np.int64), minlength=n_buckets
            )
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = (
        scan_texts(docs, count_partition, "bucket bigint, count bigint")
        .groupBy("bucket")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_buckets)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int = 200_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches of narrow rows so that all but the last have at least ``min_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def pack_groups(group_ids: np.ndarray, **columns: np.ndarray) -> Columns:
    """Pack each run of equal ``group_ids`` into one row of list columns, within a task.

    Spark shuffles and sorts narrow records much more cheaply in lists than as individual rows.
    """
    offsets = np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    return {"group": group_ids[offsets[:-1]]} | {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }


def unpack_group(packed_rows: pa.Table) -> list[np.ndarray]:
    """Flatten a group's packed rows into one array per list column, within a task."""
    return [
        list_column.combine_chunks().flatten().to_numpy()
        for list_column in packed_rows.drop_columns("group").columns
    ]


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately. Use for corpus-sized shuffles."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name


def document_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_lookup(
    df: DataFrame, key: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table that is unique on its ``key`` column.

    The table is materialized first to determine its size. A small table is broadcast to avoid shuffling
    the text. Otherwise both sides use plain shuffles, which lets Spark split skewed keys.
    """
    lookup_key_col = unique_column_name(df, "key")
    left_columns = columns_except(df, set(table.columns) - {"key"})
    lookup_df = broadcast_if_small(
        materialize(table.withColumnRenamed("key", lookup_key_col))
    )
    return (
        df.select(*left_columns)
        .join(lookup_df, key.eqNullSafe(F.col(lookup_key_col)), how)
        .drop(lookup_key_col)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` labelled ids, sampled by hash.

    Null labels and ids are dropped. An id with multiple labels is positive if any of them is 1.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", label])
        .groupBy("doc_id")
        .agg(F.max(F.col(label) == 1).alias("label"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(
        F.broadcast(materialize(sample)), "doc_id"
    )


def uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by the seeds."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice unless already configured, as each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")


def _null_to_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in map(_sanitize_utf8, batches):
        byte_lengths = pc.binary_length(texts).to_numpy()
        byte_offsets = np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths
        slice_starts = np.flatnonzero(np.diff(byte_offsets // _SLICE_BYTES, prepend=-1))
        for start, length in zip(
            slice_starts, np.diff(slice_starts, append=len(texts)), strict=True
        ):
            yield texts.slice(start, length)


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with the replacement character, since Spark strings can hold arbitrary bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts
