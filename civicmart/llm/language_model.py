"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

The model uses interpolated absolute discounting with a discount of 1:

    P(word | context) = (repeats(context, word) + followers(context) * P(word | shorter context))
                        / (repeats(context) + followers(context))

``repeats`` is the discounted count, and ``followers`` is the number of distinct words seen after a context.
Singleton n-grams have a discounted count of 0, so omitting them from the filter is lossless. The base
case is an add-one smoothed unigram model. Computed from exact counts, it also serves as the baseline.
"""

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from civicmart.llm.bloom import (
    BITS_PER_LEVEL,
    KEYS_PER_SHARD,
    CountFilter,
    Shards,
    estimate_counts,
    query_levels,
    get_shard_ids,
)
from civicmart.llm.ngram_counts import (
    hash_contexts_and_ngrams,
    count_repeated_ngrams,
    count_tokens,
    tokenize,
)
from civicmart.llm.rows import (
    Columns,
    materialize_and_clean_shuffle,
    pack_groups,
    with_text_metrics,
)
from civicmart.llm.tokens import Tokens, to_list_array, find_sorted_indices
from civicmart.operators.combine import union_all
from civicmart.session import materialize

ORDER = 3
MAX_FILTER_BYTES = 256 * 1024 * 1024
MAX_COMMON_TOKENS = 2**23

# Statistics stored in the filter for each n-gram: its own count, and its two counts as a context.
_SEEN, _REPEATS, _FOLLOWERS = _STATISTICS = range(3)
# Lookups shuffled to the shards are four times the size of their text, so they are processed in batches.
_PORTIONS = 6

# Looks up the quantized count levels for the given keys, returning one array per statistic.
_Probe = Callable[[np.ndarray, Sequence[int]], list[np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram ``counts`` filter and an exact ``tokens`` table, with ``n_tokens`` in total and vocabulary size ``n_kinds``."""

    order: int
    counts: CountFilter
    tokens: DataFrame
    n_tokens: int
    n_kinds: int


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    bits_per_level: int = BITS_PER_LEVEL,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LanguageModel:
    """Train a model on the n-gram counts of all rows, including duplicates. Empty input produces an empty model."""
    lower_order_df = token_counts_df = count_tokens(docs)
    n_tokens, vocab_size = (
        token_counts_df.agg(F.sum("count"), F.count("*")).fillna(0).first()
    )
    n_docs = docs.count()
    start_contexts_df = docs.sparkSession.range(
        2, order + 1, numPartitions=1
    ).selectExpr("id AS key", f"{n_docs}L AS count")
    entries = [
        _to_filter_entries(
            token_counts_df.union(start_contexts_df.where("count > 0")), _SEEN, "count"
        )
    ]
    for n in range(2, order + 1):
        ngrams_df = count_repeated_ngrams(docs, n, n_tokens)
        repeats_df = ngrams_df.groupBy(F.col("context").alias("key")).agg(
            F.sum(F.col("count") - 1).alias("repeats")
        )
        # Start-of-text is the only context that is not itself a lower-order n-gram.
        followers = (F.coalesce("count", F.lit(n_docs)) - F.col("repeats")).alias(
            "followers"
        )
        contexts_df = materialize_and_clean_shuffle(
            repeats_df.join(lower_order_df, "key", "left").select(
                "key", "repeats", followers
            )
        )
        entries += [
            _to_filter_entries(ngrams_df, _SEEN, "count - 1"),
            _to_filter_entries(contexts_df, _REPEATS, "repeats"),
            _to_filter_entries(contexts_df, _FOLLOWERS, "followers"),
        ]
        lower_order_df = ngrams_df
    count_filter = CountFilter.build(union_all(entries), bits_per_level, keys_per_shard)
    return LanguageModel(order, count_filter, token_counts_df, n_tokens, vocab_size)


def score(
    docs: DataFrame,
    model: LanguageModel,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, in-vocabulary token count and log10 probabilities.

    ``score`` comes from the model and ``base_score`` from the unigram baseline. Null or empty text is
    scored as a single end-of-text token. No other columns are returned.

    A filter of up to ``max_filter_bytes`` is broadcast. A larger one stays sharded and lookups are
    shuffled to the shards, with identical results. The baseline broadcasts counts for tokens with relative
    frequency above 1 / ``max_common_tokens``, which bounds the broadcast size, and joins the rest.
    """
    spark = docs.sparkSession
    order = model.order
    unigram_denominator = model.n_tokens + model.n_kinds + 1
    common_tokens = (
        model.tokens.where(F.col("count") > model.n_tokens // max_common_tokens)
        .toArrow()
        .sort_by("key")
    )
    common_tokens_bc = spark.sparkContext.broadcast(
        (
            common_tokens["key"].to_numpy(),
            np.append(common_tokens["count"].to_numpy(), 0),
        )
    )
    shards_bc = (
        model.counts.broadcast() if model.counts.n_bytes <= max_filter_bytes else None
    )

    def compute_metrics(texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        unigram_keys = tokens.hashes()
        columns = _score_common_tokens(
            tokens, unigram_keys.view(np.int64), *common_tokens_bc.value
        )
        if shards_bc is None:
            return columns | {"waiting": texts, "place": np.arange(len(texts))}
        higher_order_keys = hash_contexts_and_ngrams(tokens, unigram_keys, order)
        return columns | {
            "score": _score_texts(
                tokens,
                unigram_keys,
                higher_order_keys,
                partial(_probe_distinct, shards_bc.value),
                unigram_denominator,
            )
        }

    schema = "n_tokens bigint, n_known bigint, log_counts double, rare array<bigint>, "
    schema += "waiting string, place bigint" if shards_bc is None else "score double"
    metrics_df = with_text_metrics(
        docs.select("doc_id", "text"), "text", compute_metrics, schema
    ).drop("text")
    indexed_df = materialize(
        metrics_df.withColumn("row", F.monotonically_increasing_id())
    )

    rare_counts_df = indexed_df.select("row", F.explode("rare").alias("key")).join(
        model.tokens, "key"
    )
    rare_totals_df = rare_counts_df.groupBy("row").agg(
        F.expr("count(*) AS n_rare"), F.expr("sum(log10(count + 1)) AS log_rare")
    )
    scored_df = (
        indexed_df
        if shards_bc is not None
        else indexed_df.join(
            _score_by_shuffle(indexed_df, model, unigram_denominator), "row"
        )
    )
    return scored_df.join(rare_totals_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(n_rare, 0) AS n_known",
        f"log_counts + coalesce(log_rare, 0) - n_tokens * log10({unigram_denominator}) AS base_score",
        "score",
    )


def perplexity(log10_prob_col: str = "score") -> Column:
    """Return a scored row's per-token perplexity, which is comparable across texts of different lengths."""
    return F.pow(10, -F.col(log10_prob_col) / F.col("n_tokens"))


def _to_filter_entries(df: DataFrame, statistic: int, count_expr: str) -> DataFrame:
    return df.selectExpr("key", f"{statistic} AS statistic", f"{count_expr} AS count")


def _probe_distinct(
    shards: Shards, keys: np.ndarray, statistics: Sequence[int]
) -> list[np.ndarray]:
    codes, unique_keys = pd.factorize(keys)
    return [
        query_levels(shards, unique_keys, statistic)[codes] for statistic in statistics
    ]


def _score_texts(
    tokens: Tokens,
    unigram_keys: np.ndarray,
    higher_order_keys: Iterable[tuple[np.ndarray, np.ndarray]],
    probe: _Probe,
    unigram_denominator: int,
) -> np.ndarray:
    """Compute each text's log10 probability from its unigram keys and its (context, n-gram) keys of increasing order.

    An n-gram cannot be more frequent than its subsequences, so it is looked up only if they were found and
    is capped at their level. This skips most lookups and corrects most of the filter's overestimation.
    """

    def lookup_levels(
        keys: np.ndarray, mask: np.ndarray, *statistics: int
    ) -> np.ndarray:
        levels = np.zeros((len(statistics), len(keys)), np.int8)
        indices = np.flatnonzero(mask)
        for row, probed_levels in zip(
            levels, probe(keys[indices], statistics), strict=True
        ):
            row[indices] = probed_levels
        return levels

    [level] = lookup_levels(unigram_keys, np.ones(len(unigram_keys), bool), _SEEN)
    probability = (estimate_counts(level) + 1) / unigram_denominator
    for contexts, ngrams in higher_order_keys:
        repeats, followers = lookup_levels(
            contexts, tokens.previous(level, at_start=1) > 0, _REPEATS, _FOLLOWERS
        )
        has_context = (repeats > 0) & (followers > 0)
        level = np.minimum.reduce(
            [*lookup_levels(ngrams, has_context & (level > 0), _SEEN), repeats, level]
        )
        known_indices = np.flatnonzero(has_context)
        ngram_repeats, context_repeats, n_followers = (
            estimate_counts(stat_levels[known_indices])
            for stat_levels in (level, repeats, followers)
        )
        probability[known_indices] = (
            ngram_repeats + n_followers * probability[known_indices]
        ) / (context_repeats + n_followers)
    return tokens.total(np.log10(probability.clip(max=1)))


def _score_common_tokens(
    tokens: Tokens,
    unigram_keys: np.ndarray,
    common_keys: np.ndarray,
    common_counts: np.ndarray,
) -> dict:
    """Return the baseline's partial sums over each text's common tokens, and a list of its remaining tokens."""
    codes, unique_keys = pd.factorize(unigram_keys)
    counts = common_counts[find_sorted_indices(common_keys, unique_keys)]
    rare_indices = np.flatnonzero((counts == 0)[codes])
    rare_offsets = np.searchsorted(rare_indices, tokens.starts)
    return {
        "n_tokens": tokens.lengths,
        "n_known": tokens.lengths - np.diff(rare_offsets),
        "log_counts": tokens.total(np.log10(counts + 1)[codes]),
        "rare": to_list_array(unigram_keys[rare_indices], rare_offsets),
    }


def _score_by_shuffle(
    df: DataFrame, model: LanguageModel, unigram_denominator: int
) -> DataFrame:
    """Compute a ``score`` for each ``row``'s ``waiting`` text by shuffling lookups to the filter's shards.

    Keys are deduplicated within each slice of texts, so frequent n-grams do not cause skew.
    Responses preserve request order, so they do not need to include the keys.
    """
    order = model.order
    n_shards = len(model.counts.sizes)

    def tokenize_and_hash(texts: pa.Table) -> tuple[Tokens, np.ndarray]:
        """Return the tokens and one row of keys per order: the n-gram at each token, then the start-of-text context."""
        tokens = tokenize(texts["waiting"].combine_chunks())
        unigram_keys = tokens.hashes()
        keys_by_order = [
            unigram_keys,
            *(
                ngrams
                for _, ngrams in hash_contexts_and_ngrams(tokens, unigram_keys, order)
            ),
        ]
        return tokens, np.stack(
            [np.append(keys, np.uint64(n)) for n, keys in enumerate(keys_by_order, 2)]
        )

    def build_requests(texts: pa.Table) -> pa.Table:
        keys = np.sort(tokenize_and_hash(texts)[1], axis=None)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        requests = pa.table(
            pack_groups(get_shard_ids(keys, n_shards), keys=keys.view(np.int64))
        )
        return requests.append_column(
            "asker", pa.repeat(texts["slice"][0], len(requests))
        )

    def score_slice(texts: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, keys = tokenize_and_hash(texts)
        flat_levels = (
            responses.sort_by("group")["levels"].combine_chunks().flatten().to_numpy()
        )
        levels = flat_levels.reshape(-1, len(_STATISTICS)).T.copy()

        def probe(indices: np.ndarray, statistics: Sequence[int]) -> list[np.ndarray]:
            return [levels[statistic].take(indices) for statistic in statistics]

        # From here on, each key is represented by its index in the responses.
        key_indices = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
        ngrams = key_indices[:, :-1]
        start_contexts = key_indices[:, -1]
        higher_order_keys = zip(
            map(tokens.previous, ngrams[:-1], start_contexts), ngrams[1:], strict=True
        )
        return pa.table(
            {
                "row": texts["row"],
                "score": _score_texts(
                    tokens, ngrams[0], higher_order_keys, probe, unigram_denominator
                ),
            }
        )

    def group_batch_by_slice(start: int, end: int) -> GroupedData:
        # Aliasing creates new columns, which avoids ambiguous references when a batch is on both sides of the cogroup.
        batch_df = df.where(F.col("row").between(start, end - 1))
        return batch_df.selectExpr(
            "row AS row", "waiting AS waiting", "row - place AS slice"
        ).groupBy("slice")

    # Rows are stored in row ID order, so each range scan skips the texts in other batches.
    split_points = df.approxQuantile(
        "row", [i / _PORTIONS for i in range(1, _PORTIONS)], 0.01
    )
    keys_per_batch = order * (df.agg(F.sum("n_tokens")).first()[0] or 0) // _PORTIONS
    scored_batches = []
    for bounds in itertools.pairwise(sorted({0, *map(int, split_points), 2**63})):
        requests_df = group_batch_by_slice(*bounds).applyInArrow(
            build_requests, "group bigint, keys array<bigint>, asker bigint"
        )
        grouped_responses = model.counts.answer(
            requests_df, keys_per_batch, len(_STATISTICS)
        ).groupBy("asker")
        scored_df = (
            group_batch_by_slice(*bounds)
            .cogroup(grouped_responses)
            .applyInArrow(score_slice, "row bigint, score double")
        )
        scored_batches.append(materialize_and_clean_shuffle(scored_df))
    return union_all(scored_batches)
