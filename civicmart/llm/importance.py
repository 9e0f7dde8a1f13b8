"""Select documents similar to a target corpus using importance resampling.

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams.
A document's weight is the ratio of its probabilities under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to their
weights (Xie et al. 2023, "Data Selection for Language Models via Importance Resampling").
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.rows import (
    Columns,
    count_feature_buckets,
    uniform,
    with_text_metrics,
)
from civicmart.llm.tokens import Tokens, combine_hashes
from civicmart.session import materialize

BUCKETS = 2**16

_DITTO = np.uint64(1)
# Sampling keys are quantized to steps of 2**-32 and compared as 64-bit integers with four 16-bit radix digits.
_KEY_STEPS, _DIGIT_BITS = 2.0**32, 16


def compute_log_ratios(
    target_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = BUCKETS,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of target probability to raw corpus probability for each n-gram bucket.

    The target is usually much smaller, so it is smoothed towards the raw model with an average of
    ``smoothing`` pseudo-counts per bucket. With no target text, every ratio is 1 (log ratio 0).
    """
    raw_counts, target_counts = (
        count_feature_buckets(
            docs,
            lambda texts: _hash_features(Tokens.words(texts, with_marks=True)).ravel(),
            n_buckets,
        )
        for docs in (raw_docs, target_docs)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    prior_strength = smoothing * n_buckets
    target_probs = (target_counts + prior_strength * raw_probs) / (
        target_counts.sum() + prior_strength
    )
    return np.log(target_probs / raw_probs)


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add a ``log_weight`` column: the sum of a document's n-gram log ratios, or 0 if it has no n-grams."""
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> Columns:
        tokens = Tokens.words(texts, with_marks=True)
        return {
            "log_weight": tokens.total(
                log_ratios_bc.value[
                    _hash_features(tokens) % len(log_ratios_bc.value)
                ].sum(axis=0)
            )
        }

    return with_text_metrics(docs, "text", compute_log_weights, "log_weight double")


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Sample a ``share`` of the documents (rounded up), returning ``doc_id``, ``log_weight`` and ``kept`` for every row.

    ``sampling_key`` is the log weight plus noise, and can be used to select a different share later. The
    noise is derived from the id and text, either of which may be null. Rows tied at the cutoff, such as
    duplicates, are all kept. No other columns are returned, to avoid materializing the text.
    """
    gumbel_noise = -F.log(
        -F.log(uniform(F.lit("resample"), F.lit(seed), "doc_id", "text"))
    )
    weighted_df = with_log_weights(docs.select("doc_id", "text"), log_ratios)
    keyed_df = materialize(
        weighted_df.select(
            "doc_id",
            "log_weight",
            (F.col("log_weight") + gumbel_noise).alias("sampling_key"),
        )
    )
    quantized_key = F.floor(F.col("sampling_key") * _KEY_STEPS)
    k = math.ceil(round(min(share, 1.0) * keyed_df.count(), 6))
    return keyed_df.withColumn(
        "kept",
        (
            quantized_key >= find_kth_largest(keyed_df, quantized_key, k)
            if k > 0
            else F.lit(False)
        ),
    )


def find_kth_largest(df: DataFrame, key: Column, k: int) -> int:
    """Find the exact k-th largest 64-bit key by radix selection over four small histograms, avoiding a global sort."""
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix = F.shiftright(key, shift)
        histogram = (
            df.groupBy(prefix.alias("leading"))
            .count()
            .toArrow()
            .sort_by([("leading", "descending")])
        )
        counts = histogram["count"].to_numpy()
        bucket_index = np.searchsorted(np.cumsum(counts), k)
        selected_prefix = histogram["leading"][bucket_index].as_py()
        df = df.filter(prefix == selected_prefix)
        k = k - counts[:bucket_index].sum()
    return selected_prefix


def _hash_features(tokens: Tokens) -> np.ndarray:
    """Return a two-row array of the unigram and bigram hashes at each token."""
    unigrams = tokens.hashes()
    # Replace consecutive duplicate tokens with a sentinel so that all such repetition maps to the same features.
    unigrams[unigrams == tokens.previous(unigrams)] = _DITTO
    return np.stack([unigrams, combine_hashes(tokens.previous(unigrams), unigrams)])
