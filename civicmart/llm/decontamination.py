"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare word n-grams from the items are used as seeds. Tasks extract only the passages around seed hits,
Spark joins them to the items on the seed, and Smith-Waterman alignment scores each candidate pair.
Words are compared by their 64-bit hashes, ignoring case and punctuation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.alignment import alignment_column
from civicmart.llm.rows import (
    Columns,
    count_feature_buckets,
    document_key,
    join_lookup,
    with_text_metrics,
)
from civicmart.llm.tokens import (
    Tokens,
    to_list_array,
    combine_hashes,
    find_sorted_indices,
)
from civicmart.operators.combine import broadcast_if_small, join_summary, union_all
from civicmart.session import materialize, shuffle_partitions

LEAK_COLUMNS = ("item_id", "score", "similarity", "first_word", "end_word")

_WORD_BUCKETS = 2**18
_PASSAGES_SCHEMA = "passages array<struct<start: int, words: array<bigint>, seeds: array<bigint>, places: array<int>>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is rare if its probability under the corpus unigram frequencies is at
    most ``max_chance``. Document and item frequency are ignored, so heavily duplicated items and passages
    shared by many items keep their seeds. Each item always uses its ``min_seeds`` rarest n-grams, plus the
    ``min_seeds`` that occur in the fewest items, so a plain question is found without its shared passage.

    An alignment scores 1 per matched word and -0.5 per substitution, insertion or deletion. The leak
    threshold is ``min_share`` of the item's word count, clamped between ``least_score`` and
    ``ample_score``. A match of the whole item is a leak even below ``least_score``.

    Each corpus scan searches for ``seeds_per_scan`` seeds, which bounds the broadcast at 24 bytes per
    seed. Larger benchmarks need more scans.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    min_seeds: int = 8
    min_share: float = 0.5
    least_score: float = 8.0
    ample_score: float = 13.0
    seeds_per_scan: int = 2**23

    def needed_score(self, item_length: Column) -> Column:
        """Return the minimum alignment score that counts as a leak."""
        threshold = F.greatest(item_length * self.min_share, F.lit(self.least_score))
        return F.least(threshold, F.lit(self.ample_score), item_length)


def with_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count and the top leak's columns to each document.

    The top leak has the highest score, with ties broken by lowest ``item_id``. Clean documents, including
    those with null or empty text, get 0 for ``n_items``, ``score`` and ``similarity``, and null for the rest.
    """
    top_leak = F.min(F.struct(-F.col("score"), *LEAK_COLUMNS)).alias("worst")
    by_document = (
        find_leaks(docs, items, config)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), top_leak)
    )
    leak_summary = by_document.select(
        "key", "n_items", *(f"worst.{name}" for name in LEAK_COLUMNS)
    )
    joined = join_lookup(docs, document_key(), leak_summary)
    zero_filled = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_items", "score", "similarity")
    }
    return joined.withColumn("contaminated", F.isnotnull("n_items")).withColumns(
        zero_filled
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the rest unchanged."""
    return join_lookup(
        docs,
        document_key(),
        find_leaks(docs, items, config).select("key").distinct(),
        "anti",
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best alignment for each matching pair of document ``key`` and ``item_id``.

    ``similarity`` is ``score`` divided by the item's word count. ``first_word`` and ``end_word`` give the
    zero-based, half-open range of aligned words in the document; ties go to the earliest position. Items
    that are null or shorter than a seed never match. Items with identical text are aligned once and
    reported separately.
    """
    items = items.select("item_id", "text", F.xxhash64("text").alias("item"))
    tokenized_items = materialize(
        _with_ngrams(
            items.select("item", "text").distinct(), docs, config.seed_words
        ).drop("text")
    )
    seeds, item_spans = _group_seeds_into_spans(
        materialize(_select_rare_seeds(tokenized_items, config))
    )
    max_length = tokenized_items.agg(F.max(F.array_size("item_words"))).first()[0] or 0
    n_scans = max(1, math.ceil(seeds.count() / config.seeds_per_scan))
    seed_batches = [
        seeds.filter(F.pmod("seed", n_scans) == scan) for scan in range(n_scans)
    ]
    aligned = union_all(
        _align_passages(
            _extract_candidate_passages(
                docs, batch, config.seed_words, reach=2 * max_length
            ),
            batch,
            item_spans,
            tokenized_items,
            config,
        )
        for batch in seed_batches
    )
    best_alignment = F.min(
        F.struct(-F.col("score"), "first_word", "end_word", "score")
    ).alias("best")
    return (
        aligned.filter(F.col("score") >= config.needed_score(F.col("item_length")))
        .groupBy("key", "item", "item_length")
        .agg(best_alignment)
        .join(items.select("item", "item_id").distinct(), "item")
        .withColumn("similarity", F.col("best.score") / F.col("item_length"))
        .select(
            "key",
            "item_id",
            "best.score",
            "similarity",
            "best.first_word",
            "best.end_word",
        )
    )


def _with_ngrams(items: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """Add ``item_words``, the ``ngrams`` ending at each word, and their corpus probabilities (``chances``)."""
    counts = count_feature_buckets(
        docs, lambda texts: Tokens.words(texts).hashes(), _WORD_BUCKETS
    )
    unigram_probs = docs.sparkSession.sparkContext.broadcast(
        (counts + 1) / (counts.sum() + _WORD_BUCKETS)
    )

    def compute_ngrams(texts: pa.Array) -> Columns:
        tokens = Tokens.words(texts)
        words = tokens.hashes()
        ngram_probs = word_probs = unigram_probs.value[words % _WORD_BUCKETS]
        for _ in range(n - 1):
            ngram_probs = tokens.previous(ngram_probs) * word_probs
        columns = {
            "item_words": words.view(np.int64),
            "ngrams": _hash_ngrams(tokens, words, n),
            "chances": ngram_probs,
        }
        return {
            name: to_list_array(values, tokens.starts)
            for name, values in columns.items()
        }

    schema = "item_words array<bigint>, ngrams array<bigint>, chances array<double>"
    return with_text_metrics(items, "text", compute_ngrams, schema)


def _select_rare_seeds(tokenized_items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per ``item`` and ``seed``, with the end position of the seed's first occurrence."""
    ngrams = materialize(
        tokenized_items.selectExpr(
            "item",
            "array_size(ngrams) AS item_length",
            "posexplode(arrays_zip(ngrams, chances))",
        )
        .filter(F.col("pos") >= config.seed_words - 1)
        .groupBy("item", "item_length", F.col("col.ngrams").alias("seed"))
        .agg(F.min("pos").alias("item_place"), F.min("col.chances").alias("chance"))
    )
    item_counts = ngrams.groupBy(F.col("seed").alias("key")).agg(
        F.count("*").alias("crowd")
    )
    by_item = Window.partitionBy("item")
    probability_rank = F.row_number().over(by_item.orderBy("chance", "seed"))
    item_count_rank = F.row_number().over(
        by_item.orderBy(F.asc_nulls_first("crowd"), "chance", "seed")
    )
    return (
        join_lookup(ngrams, F.col("seed"), item_counts.filter("crowd > 1"))
        .withColumn("rank", F.least(probability_rank, item_count_rank))
        .filter(
            (F.col("chance") <= config.max_chance) | (F.col("rank") <= config.min_seeds)
        )
        .select("seed", "item", "item_place", "item_length")
    )


def _group_seeds_into_spans(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return mappings from each ``seed`` to its span (``stretch``) and from each span to every ``item`` with it.

    Seeds share a span if they occur in the same items at the same relative offsets. A seed's end
    position in an item is the seed's ``anchor`` plus the item's ``shift``.
    """
    anchors = seeds.groupBy("seed").agg(F.min_by("item_place", "item").alias("anchor"))
    shifted = join_summary(seeds, anchors, ["seed"]).withColumn(
        "shift", F.col("item_place") - F.col("anchor")
    )
    span_id = F.bit_xor(F.xxhash64("item", "shift")).alias("stretch")
    seed_spans = materialize(shifted.groupBy("seed", "anchor").agg(span_id))
    item_spans = (
        shifted.join(seed_spans, "seed")
        .select("stretch", "item", "item_length", "shift")
        .distinct()
    )
    return seed_spans, materialize(item_spans)


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, n: int, reach: int
) -> DataFrame:
    """Extract passages within ``reach`` words of a seed, with their ``seeds`` and seed positions (``places``)."""
    sorted_seeds = np.sort(seeds.select("seed").toArrow()["seed"].to_numpy())
    # Prefilter on the low bits of the hash so that almost all n-grams skip the binary search.
    low_bits_mask = 2 ** (8 * len(sorted_seeds)).bit_length() - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[sorted_seeds & low_bits_mask] = True
    seeds_bc, prefilter_bc = map(
        docs.sparkSession.sparkContext.broadcast, (sorted_seeds, prefilter)
    )

    def extract_passages(texts: pa.Array) -> Columns:
        tokens = Tokens.words(texts)
        words = tokens.hashes()
        ngrams = _hash_ngrams(tokens, words, n)
        candidates = np.flatnonzero(prefilter_bc.value[ngrams & low_bits_mask])
        hits = candidates[find_sorted_indices(seeds_bc.value, ngrams[candidates]) >= 0]
        doc_idx = tokens.owners
        split_points = (
            np.flatnonzero((np.diff(hits) > 2 * reach) | (np.diff(doc_idx[hits]) > 0))
            + 1
        )
        passages = [[] for _ in range(len(texts))]
        for run in np.split(hits, split_points) if len(hits) else ():
            doc_start, doc_end = tokens.starts[doc_idx[run[0]] :][:2]
            start = max(doc_start, run[0] - reach)
            end = min(doc_end, run[-1] + reach)
            passages[doc_idx[run[0]]].append(
                (
                    start - doc_start,
                    words[start:end].view(np.int64),
                    ngrams[run],
                    run - start,
                )
            )
        return {"passages": passages}

    extracted = with_text_metrics(
        docs.select("doc_id", "text"), "text", extract_passages, _PASSAGES_SCHEMA
    )
    passages = extracted.select(document_key().alias("key"), F.inline("passages"))
    return materialize(passages.withColumn("passage", F.monotonically_increasing_id()))


def _align_passages(
    passages: DataFrame,
    seeds: DataFrame,
    item_spans: DataFrame,
    tokenized_items: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    """Join passages to items on their seeds, and align each item with the words around the seed hits.

    Each hit implies a start position for the item in the passage. Hits with similar start positions share
    one alignment, over a window of at most four times the item length, regardless of passage length.

    A copied span joins to each of its items once rather than once per seed. Candidates with too little
    word overlap to reach the score threshold are pruned. The rest are repartitioned by document and item
    to avoid task skew from widely shared passages or heavily duplicated items.
    """
    hits = passages.select(
        "passage", F.inline(F.arrays_zip("seeds", "places"))
    ).withColumnRenamed("seeds", "seed")
    candidates = (
        hits.join(broadcast_if_small(seeds), "seed")
        .selectExpr("passage", "stretch", "places - anchor AS origin")
        .distinct()
        .join(broadcast_if_small(item_spans), "stretch")
        .withColumn("begin", F.col("origin") - F.col("shift"))
        .groupBy(
            "passage",
            "item",
            "item_length",
            F.floor(F.col("begin") / F.col("item_length")),
        )
        .agg(
            F.expr("greatest(min(begin) - item_length, 0)").alias("lower"),
            F.expr("max(begin) + 2 * item_length").alias("upper"),
        )
    )
    window_words = F.slice("words", F.col("lower") + 1, F.col("upper") - F.col("lower"))
    windows = candidates.join(passages, "passage").select(
        "key",
        "item",
        "item_length",
        (F.col("start") + F.col("lower")).alias("offset"),
        window_words.alias("words"),
    )
    score_upper_bound = F.col("item_length") - F.array_size(
        F.array_except("item_words", "words")
    )
    return (
        windows.join(
            broadcast_if_small(tokenized_items.select("item", "item_words")), "item"
        )
        .filter(score_upper_bound >= config.needed_score(F.col("item_length")))
        .repartition(shuffle_partitions(passages.sparkSession), "key", "item", "offset")
        .select(
            "key",
            "item",
            "item_length",
            "offset",
            F.inline(F.array(alignment_column("item_words", "words"))),
        )
        .withColumns(
            {name: F.col(name) + F.col("offset") for name in ("first_word", "end_word")}
        )
    )


def _hash_ngrams(tokens: Tokens, words: np.ndarray, n: int) -> np.ndarray:
    """Return the signed hash of the n-gram ending at each token."""
    ngrams = words
    for _ in range(n - 1):
        ngrams = combine_hashes(tokens.previous(ngrams), words)
    return ngrams.view(np.int64)
