"""Profile payload fields and detect drift from the documented schema.

A field path is the dot-separated sequence of keys leading to a value, with ``[]`` for each array level:
``hourly.time[]`` or ``[].address``.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.feeds import Feed
from civicmart.operators.combine import union_labelled

SCALAR_KINDS = ("string", "number", "boolean")
VALUE_KINDS = (*SCALAR_KINDS, "object", "array")
KINDS = (*VALUE_KINDS, "null")

# A payload's values, keyed by field path. Numbers are stored as bytes to distinguish them from
# strings and avoid numeric conversion.
ValuesByPath = Mapping[str, list]
_KIND_TYPES = (str, bytes, bool, dict, list, type(None))
_SCALAR_TYPES = frozenset(_KIND_TYPES[: len(SCALAR_KINDS)])


def get_documented_paths(expected_fields: DataFrame, feed: Feed) -> list[str]:
    """Return a feed's documented field paths. The table stays at a few dozen rows, so it is safe to collect."""
    return sorted(
        row.field_path
        for row in expected_fields.where(F.col("feed") == feed.name).collect()
    )


def flat_map_snapshots(
    raw_by_feed: Mapping[Feed, DataFrame],
    map_fn: Callable[[str, ValuesByPath], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each snapshot's feed and values, prefixing its rows with ``feed`` and ``ingested_at``.

    This step runs in Python because Spark's JSON functions traverse a fixed number of levels, while
    unexpected fields can appear at any depth. It emits a few rows per payload rather than one per
    value, and leaves all aggregation across payloads to Spark.

    An unparseable payload is treated as having no values. A payload nested too deeply to parse (many
    thousands of levels) fails the job instead of being silently dropped.
    """
    schema = f"feed string, ingested_at timestamp, {schema}"
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, feeds = [], batch["feed"].to_pylist()
            for feed, ingested_at, payload in zip(
                feeds, batch["ingested_at"], batch["raw_data"], strict=True
            ):
                try:
                    values_by_path = _collect_values_by_path(payload.as_py())
                except RecursionError:
                    raise ValueError(
                        f"The {feed} snapshot of {ingested_at} is nested too deeply to be read"
                    ) from None
                rows += [
                    (feed, ingested_at.value, *row)
                    for row in map_fn(feed, values_by_path)
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    snapshots = union_labelled(
        "feed", {feed.name: df.drop("source") for feed, df in raw_by_feed.items()}
    )
    return snapshots.mapInArrow(map_batches, schema)


def profile_snapshot_fields(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count values by JSON type, returning one row per parseable snapshot and ``field_path``."""

    def count_kinds(_: str, values_by_path: ValuesByPath) -> Iterator[tuple]:
        for path, values in values_by_path.items():
            counts = Counter(map(type, values))
            yield path, *(counts[kind] for kind in _KIND_TYPES)

    return flat_map_snapshots(
        raw_by_feed,
        count_kinds,
        ", ".join(["field_path string", *(f"`{kind}` bigint" for kind in KINDS)]),
    )


def has_scalars(values: list) -> bool:
    """Return whether any value is a JSON string, number or boolean."""
    return not _SCALAR_TYPES.isdisjoint(map(type, values))


def get_distinct_scalars(values: list) -> list[bytes]:
    """Encode a path's distinct scalars as bytes, so that quoted and unquoted numbers compare equal."""
    scalars = {value for value in values if type(value) in _SCALAR_TYPES}
    return [
        value if type(value) is bytes else str(value).encode(errors="replace")
        for value in scalars
    ]


def build_field_inventory(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate occurrences, snapshot counts and first/last seen times by feed, field path and JSON type."""
    counts = profile_snapshot_fields(raw_by_feed).unpivot(
        ["feed", "field_path", "ingested_at"], list(KINDS), "kind", "count"
    )
    return (
        counts.where("count > 0")
        .groupBy("feed", "field_path", "kind")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("snapshots"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def build_drift_report(
    raw_by_feed: Mapping[Feed, DataFrame], expected_fields: DataFrame
) -> DataFrame:
    """Report ``missing``, ``retyped`` and ``added`` fields by feed, ingest date and path.

    JSON nulls count as absent. For an added object or array, only the nested scalars are reported.
    """
    join_keys = ["feed", "ingest_date", "field_path"]
    ingest_date = F.to_date("ingested_at").alias("ingest_date")
    is_documented = F.isnotnull("kind")
    value_count = sum(map(F.col, VALUE_KINDS))
    scalar_count = sum(map(F.col, SCALAR_KINDS))
    conforming_count = sum(
        F.when(F.col("kind") == kind, F.col(kind)).otherwise(0) for kind in VALUE_KINDS
    )
    observed_fields = (
        profile_snapshot_fields(raw_by_feed)
        .join(expected_fields, ["feed", "field_path"], "left")
        .withColumn(
            "drifted",
            F.when(is_documented, value_count - conforming_count).otherwise(
                scalar_count
            ),
        )
        .groupBy("feed", ingest_date, "field_path")
        .agg(
            F.sum(value_count).alias("value_count"),
            F.sum("drifted").alias("drifted_values"),
            F.count_if(F.col("drifted") > 0).alias("snapshots"),
        )
    )
    feed_dates = union_labelled(
        "feed", {feed.name: df.select(ingest_date) for feed, df in raw_by_feed.items()}
    ).distinct()
    drift_type = (
        F.when(is_documented & (F.col("value_count") == 0), "missing")
        .when(is_documented & (F.col("drifted_values") > 0), "retyped")
        .when(F.col("drifted_values") > 0, "added")
    )
    return (
        feed_dates.join(expected_fields, "feed")
        .join(observed_fields, join_keys, "full")
        .fillna(0)
        .select(*join_keys, drift_type.alias("drift"), "drifted_values", "snapshots")
        .where("drift IS NOT NULL")
    )


def _collect_values_by_path(payload: str) -> ValuesByPath:
    try:
        root = json.loads(
            payload,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_non_json_constant,
        )
    except ValueError:
        return {}
    values_by_path = defaultdict(list)
    stack = [(None, [root])]
    while stack:
        path, values = stack.pop()
        if path is not None:
            values_by_path[path.encode(errors="replace").decode()] += values
        if {dict, list}.isdisjoint(map(type, values)):
            continue
        members, elements = defaultdict(list), []
        for value in values:
            if type(value) is list:
                elements += value
            elif type(value) is dict:
                for key, member in value.items():
                    members[key].append(member)
        stack += [
            (key if path is None else f"{path}.{key}", children)
            for key, children in members.items()
        ]
        if elements:
            stack.append((f"{path or ''}[]", elements))
    return values_by_path


def _reject_non_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
