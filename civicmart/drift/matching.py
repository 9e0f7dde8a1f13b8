"""Match unknown field paths to documented fields, for any feed and nesting depth.

The first pass uses cheap signals: name similarity and co-occurrence. A second pass computes value
overlap, only for the fields that remain unresolved.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.drift import paths
from civicmart.drift.fields import (
    ValuesByPath,
    get_distinct_scalars,
    has_scalars,
    flat_map_snapshots,
)
from civicmart.drift.renames import MIN_OVERLAP
from civicmart.feeds import Feed
from civicmart.session import materialize

# Maximum fraction of snapshots with the new name that may also contain the old name, which can
# happen when a fetch spans the rename.
MAX_COOCCURRENCE_RATIO = 0.1
# Minimum score gap between the top two candidates. A candidate scores up to 2 for name similarity,
# 1 for each parent key's similarity and 1 for value overlap.
MIN_SCORE_MARGIN = 0.25

_FIELD_KEYS = ["feed", "field_path"]
_PAIR_KEYS = [*_FIELD_KEYS, "documented_path"]
_CANDIDATE_SCHEMA = (
    "documented_path string, drift string, name_likeness double, parent_likeness double"
)
_PATH_CACHE_SIZE = 10_000


def match_unknown_fields(
    raw_by_feed: Mapping[Feed, DataFrame], documented_paths: Mapping[str, list[str]]
) -> DataFrame:
    """Return one row per undocumented scalar path, with its most likely ``documented_path`` and ``drift``.

    Both are null for a newly added field. A match requires a compatible path structure and either the
    same normalized name or sufficient value overlap with the documented field. A renamed field must
    also rarely appear in the same snapshot as its old name. ``is_clear`` is false if the runner-up
    scores too closely or the name and value signals disagree.
    """
    pairs = materialize(_build_candidate_pairs(raw_by_feed, documented_paths))
    unknown_fields = pairs.filter("documented_path IS NULL").select(
        *_FIELD_KEYS, "snapshots", "first_seen", "last_seen"
    )
    is_eligible = ~F.col("drift").contains(paths.RENAMED) | (
        F.col("together") <= MAX_COOCCURRENCE_RATIO
    )
    candidates = pairs.filter(F.isnotnull("drift") & is_eligible).select(
        *_PAIR_KEYS, "drift", "name_likeness", "parent_likeness"
    )

    ranked_by_name = materialize(
        _rank_candidates(candidates.withColumn("overlap", F.lit(None).cast("double")))
    )
    unresolved = ranked_by_name.filter("NOT is_clear")
    candidate_paths = defaultdict(set)
    for feed, path in unresolved.select("feed", "documented_path").distinct().collect():
        candidate_paths[feed].add(path)
    ranked = ranked_by_name
    if candidate_paths:
        unresolved_feeds = {
            feed: df for feed, df in raw_by_feed.items() if feed.name in candidate_paths
        }
        ranked = _rank_candidates(
            candidates.join(
                _overlaps(
                    unresolved_feeds, documented_paths, candidate_paths, unresolved
                ),
                _PAIR_KEYS,
                "left",
            )
        )
    return unknown_fields.join(
        ranked.filter("is_best").drop("is_best"), _FIELD_KEYS, "left"
    )


def _build_candidate_pairs(
    raw_by_feed: Mapping[Feed, DataFrame], documented_paths: Mapping[str, list[str]]
) -> DataFrame:
    """Return one unpaired row per unknown path, plus one row per candidate with its co-occurrence ratio."""
    candidate_cache = {}

    def generate_pairs(feed: str, values_by_path: ValuesByPath) -> Iterator[tuple]:
        scalar_paths = {
            path for path, values in values_by_path.items() if has_scalars(values)
        }
        if len(candidate_cache) > _PATH_CACHE_SIZE:
            candidate_cache.clear()
        for path in scalar_paths.difference(documented_paths[feed]):
            if (feed, path) not in candidate_cache:
                candidate_cache[feed, path] = list(
                    paths.find_candidates(path, documented_paths[feed])
                )
            yield path, None, None, None, None, False
            for candidate in candidate_cache[feed, path]:
                yield path, *candidate, candidate.documented_path in scalar_paths

    return (
        flat_map_snapshots(
            raw_by_feed,
            generate_pairs,
            f"field_path string, {_CANDIDATE_SCHEMA}, together boolean",
        )
        .groupBy(*_FIELD_KEYS, *paths.Candidate._fields)
        .agg(
            F.count("*").alias("snapshots"),
            F.avg(F.col("together").cast("int")).alias("together"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def _overlaps(
    raw_by_feed: Mapping[Feed, DataFrame],
    documented_paths: Mapping[str, list[str]],
    candidate_paths: Mapping[str, set],
    pairs: DataFrame,
) -> DataFrame:
    """For each unknown path in ``pairs``, compute the fraction of its distinct values found in each candidate path.

    Values are deduplicated first, so even a frequent value joins to at most one row per documented path.
    """

    def extract_scalars(feed: str, values_by_path: ValuesByPath) -> Iterator[tuple]:
        for path, values in values_by_path.items():
            if path in candidate_paths[feed] or path not in documented_paths[feed]:
                yield path, path in candidate_paths[feed], get_distinct_scalars(values)

    required_paths = pairs.select(
        "feed", F.explode(F.array("field_path", "documented_path")).alias("field_path")
    )
    distinct_values = materialize(
        flat_map_snapshots(
            raw_by_feed,
            extract_scalars,
            "field_path string, is_documented boolean, scalars array<binary>",
        )
        .join(required_paths, _FIELD_KEYS, "semi")
        .select(*_FIELD_KEYS, "is_documented", F.explode("scalars").alias("value"))
        .distinct()
    )
    unknown_values = distinct_values.filter("NOT is_documented")
    documented_values = distinct_values.filter("is_documented").selectExpr(
        "feed", "field_path AS documented_path", "value"
    )
    totals = unknown_values.groupBy(*_FIELD_KEYS).agg(F.count("*").alias("total"))
    overlap_counts = (
        unknown_values.join(documented_values, ["feed", "value"])
        .groupBy(*_PAIR_KEYS)
        .count()
    )
    return overlap_counts.join(totals, _FIELD_KEYS).select(
        *_PAIR_KEYS, (F.col("count") / F.col("total")).alias("overlap")
    )


def _rank_candidates(pairs: DataFrame) -> DataFrame:
    """For each unknown path with a supported candidate, flag the top-scoring match and whether it is unambiguous."""
    score = (
        2 * F.col("name_likeness") + F.col("parent_likeness") + F.zeroifnull("overlap")
    )
    field_window = Window.partitionBy(*_FIELD_KEYS)
    score_window = field_window.orderBy(score.desc(), "documented_path")
    is_top_ranked = F.row_number().over(score_window) == 1
    meets_margin = F.coalesce(
        score - F.lead(score).over(score_window) >= MIN_SCORE_MARGIN, F.lit(True)
    )
    return pairs.select(
        *_PAIR_KEYS,
        "drift",
        "overlap",
        (is_top_ranked & _is_supported() & meets_margin).alias("is_clear"),
        (is_top_ranked & F.max(_is_supported()).over(field_window)).alias("is_best"),
    ).withColumn("is_clear", F.max("is_clear").over(field_window))


def _is_supported() -> Column:
    """Return a condition that is true when a candidate matches by name or by value overlap.

    Wrapped fields require value overlap, since the wrapper's name does not identify which member holds the value.
    """
    is_name_match = (F.col("name_likeness") == 1) & ~F.col("drift").contains(
        paths.WRAPPED
    )
    return is_name_match | (F.zeroifnull("overlap") >= MIN_OVERLAP)
