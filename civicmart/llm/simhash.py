"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are assigned to groups
of bounded size such that every near-duplicate pair shares at least one group. Each task searches its
group with a Gray-order index and emits at most one edge per fingerprint instead of all pairs.
"""

import itertools
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civicmart.llm.gray_index import GrayIndex
from civicmart.llm.rows import (
    Columns,
    document_key,
    join_lookup,
    unique_column_name,
    with_text_metrics,
)
from civicmart.operators.combine import union_all
from civicmart.operators.graph import connected_components, merge_sets
from civicmart.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
FINGERPRINTS_PER_INDEX = 20_000

_SEED = 42
_SHINGLES_PER_STEP = 2**16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's ``fingerprint``, reinterpreted as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        unsigned = np.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64
        )
        return {"fingerprint": unsigned.view(np.int64)}

    return with_text_metrics(docs, "text", compute_fingerprints, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the minimum id in the document's connected component of near duplicates, including
    its own. It is null only if all of those ids are null. Null and empty texts share one component.
    """
    grouped_df = _with_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, preserving all columns.

    Null ids sort last. Ties on id are broken by content hash, and identical rows are kept only once.
    """
    keep_col = unique_column_name(docs, "wins")
    duplicates = _with_representatives(docs, shingle_words, max_distance).filter(
        "leader IS NOT NULL"
    )
    keep_flags = duplicates.select(
        "key", (F.col("key") == F.col("leader")).alias(keep_col)
    ).distinct()
    flagged_df = join_lookup(docs, document_key(), keep_flags)
    dedup_window = Window.partitionBy(document_key()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    representatives = (
        flagged_df.filter(F.col(keep_col))
        .withColumn(keep_col, F.row_number().over(dedup_window))
        .filter(F.col(keep_col) == 1)
    )
    return (
        flagged_df.filter(F.isnull(keep_col))
        .drop(keep_col)
        .union(representatives.drop(keep_col))
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    per_index: int = FINGERPRINTS_PER_INDEX,
) -> DataFrame:
    """Return each ``fingerprint`` within ``max_distance`` of another, with its connected component as ``group``."""

    def find_edges(members: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(members["fingerprint"].to_numpy()).view(np.uint64))
        roots = np.arange(len(index.fingerprints))
        for left, right in index.close_pairs(max_distance):
            roots = merge_sets(roots, left, right)
        has_parent = roots != np.arange(len(roots))
        signed = index.fingerprints.view(np.int64)
        return pa.table({"src": signed[roots[has_parent]], "dst": signed[has_parent]})

    assignments = _assign_to_indexes(
        fingerprints.select("fingerprint").distinct(), max_distance, per_index
    )
    edges = assignments.groupBy("mask", "index").applyInArrow(
        find_edges, "src bigint, dst bigint"
    )
    return connected_components(edges).selectExpr(
        "node AS fingerprint", "component AS group"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``leader``, null for singletons)."""
    fingerprinted_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(
        fingerprinted_df.select(document_key().alias("key"), "fingerprint")
    )
    components = fingerprint_components(fingerprints, max_distance).withColumnRenamed(
        "fingerprint", "key"
    )
    joined_df = join_lookup(fingerprints, F.col("fingerprint"), components)
    grouped_df = materialize(
        joined_df.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    representative = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias(
        "leader"
    )
    duplicate_groups = (
        grouped_df.groupBy("group")
        .agg(representative, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return join_lookup(
        grouped_df,
        F.col("group"),
        duplicate_groups.selectExpr("group AS key", "leader"),
    )


def _assign_to_indexes(
    fingerprints: DataFrame, max_distance: int, per_index: int
) -> DataFrame:
    """Assign each distinct fingerprint to several indexes, each identified by ``mask`` and ``index``.

    When the bits are split into ``max_distance + 1`` blocks, a near-duplicate pair matches on at least one
    block and so shares its bucket. Small buckets are combined into one index. Oversized buckets are split
    recursively on their remaining bits, which terminates because the fingerprints are distinct.
    """
    pending_df, masks, assignments = (
        materialize(fingerprints.withColumn("mask", F.lit(0).cast("long"))),
        [0],
        [],
    )
    bucket = F.struct(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    )
    while masks:
        exploded_df = pending_df.select(
            "fingerprint",
            F.explode(_expand_masks(masks, max_distance + 1)).alias("mask"),
        )
        bucket_sizes = exploded_df.groupBy(bucket.alias("key")).count()
        is_splittable = 64 - F.bit_count("key.mask") > max_distance
        joined_df = join_lookup(
            exploded_df,
            bucket,
            bucket_sizes.filter((F.col("count") > per_index) & is_splittable),
        )
        n_indexes = max(1, math.ceil(pending_df.count() / per_index))
        index = F.pmod(F.xxhash64(bucket), n_indexes).alias("index")
        assignments.append(
            joined_df.filter("count IS NULL").select("mask", index, "fingerprint")
        )
        pending_df = materialize(joined_df.filter("count IS NOT NULL").drop("count"))
        masks = [mask for (mask,) in pending_df.select("mask").distinct().collect()]
    return union_all(assignments)


def _expand_masks(masks: Iterable[int], n_blocks: int) -> Column:
    """Expand a row's ``mask`` (one of ``masks``) into an array of masks, each adding one block of its unset bits."""

    def expand_mask(mask: int) -> Column:
        bits = np.left_shift(np.int64(1), np.arange(64))
        blocks = np.array_split(bits[bits & mask == 0], n_blocks)
        return F.array(
            *(F.lit(mask | int(block.sum())).cast("long") for block in blocks)
        )

    return F.create_map(
        *(
            item
            for mask in masks
            for item in (F.lit(mask).cast("long"), expand_mask(mask))
        )
    )[F.col("mask")]
