"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions.

Line frequency is computed per site: a footer is boilerplate on the site that shows it on every page,
but is kept as content when a single page on another site quotes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.rows import join_lookup, columns_except, unique_column_name
from civicmart.operators.combine import broadcast_if_small, null_safe_join
from civicmart.session import materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

_WHITE_SPACE = " \t\r\x0b\x0c"


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without ``www.`` for use as the site key, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Return each ``site``'s boilerplate lines as ``line_hash``, with their page count (``pages``) and ``ratio``.

    A line must appear on more than ``max_ratio`` of the site's pages, and on at least ``min_pages``
    because every line of a very small site has a high ratio. Every row is a page, including empty and
    duplicate rows, and a line is counted once per page. Pages with a null site are grouped as one site.
    If ``count_copies`` is false, pages with the same lines are first deduplicated within each site.

    Counts are partially aggregated in each task and then shuffled by site and line, so neither a very
    large site nor a line that appears on every page causes skew.
    """
    pages = docs.select(
        site.alias("site"),
        F.array_distinct(F.transform(_lines(), _hash_line)).alias("line_hashes"),
    )
    if not count_copies:
        pages = materialize(pages.distinct())
    site_totals = materialize(
        pages.groupBy("site")
        .agg(F.count("*").alias("total"))
        .filter(F.col("total") >= min_pages)
    )
    # With a plain explode, Spark would split and hash each text again just to check that the array is non-empty.
    lines = pages.select("site", F.explode_outer("line_hashes").alias("line_hash"))
    line_counts = lines.groupBy("site", "line_hash").agg(F.count("*").alias("pages"))
    repeated_lines = line_counts.filter(
        (F.col("pages") >= min_pages) & (F.col("line_hash") != _hash_line(F.lit("")))
    )
    return (
        null_safe_join(
            repeated_lines, broadcast_if_small(site_totals), ["site"], "inner"
        )
        .select(
            "site",
            "line_hash",
            "pages",
            (F.col("pages") / F.col("total")).alias("ratio"),
        )
        .filter(F.col("ratio") > max_ratio)
    )


def drop_boilerplate(
    docs: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove all occurrences of each site's boilerplate lines from its texts and add ``n_lines_dropped``.

    Lines are compared after trimming whitespace. Blank lines and all other text are preserved. No rows
    are dropped: null text stays null, and text that is entirely boilerplate becomes empty. Heavily
    duplicated pages also become empty unless ``count_copies`` is false.

    A site's boilerplate list is bounded by its average lines per page divided by ``max_ratio``,
    regardless of page count. It is therefore joined as a single array, without exploding the pages.
    """
    boilerplate_col = unique_column_name(docs, "boilerplate")
    kept_lines_col = unique_column_name(docs, "kept_lines")
    by_site = find_boilerplate_lines(
        docs, site, max_ratio, min_pages, count_copies
    ).groupBy(F.col("site").alias("key"))
    boilerplate_df = by_site.agg(
        F.sort_array(F.collect_list("line_hash")).alias(boilerplate_col)
    )
    content_lines = F.filter(
        _lines(),
        lambda line: ~_sorted_array_contains(F.col(boilerplate_col), _hash_line(line)),
    )
    cleaned_df = (
        join_lookup(docs, site, boilerplate_df)
        .withColumn(kept_lines_col, content_lines)
        .withColumns(
            {
                "text": F.array_join(kept_lines_col, "\n"),
                boilerplate_col: F.array_size(_lines()) - F.array_size(kept_lines_col),
            }
        )
    )
    n_lines_dropped = (
        F.coalesce(boilerplate_col, F.lit(0)).cast("long").alias("n_lines_dropped")
    )
    return cleaned_df.select(
        *columns_except(docs, ["n_lines_dropped"]), n_lines_dropped
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITE_SPACE)))


def _sorted_array_contains(sorted_array: Column, target: Column) -> Column:
    """Check whether a nullable sorted array contains ``target``. Binary search keeps long pages cheap."""

    def search_step(state: Column, exponent: Column) -> Column:
        next_index = state["at"] + F.pow(2, exponent).cast("int")
        return F.when(
            F.get(sorted_array, next_index) <= state["wanted"],
            state.withField("at", next_index),
        ).otherwise(state)

    exponents = F.sequence(F.floor(F.log2(F.array_size(sorted_array))), F.lit(0))
    initial_state = F.struct(F.lit(0).alias("at"), target.alias("wanted"))
    found = F.aggregate(
        exponents,
        initial_state,
        search_step,
        lambda state: F.get(sorted_array, state["at"]) == state["wanted"],
    )
    return F.coalesce(found, F.lit(False))
