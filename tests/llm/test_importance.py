"""Tests for importance weighting and Gumbel top-k sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmart.llm.importance import (
    find_kth_largest,
    compute_log_ratios,
    resample,
    with_log_weights,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.samples import frame, collect_tuples


def test_weights_equal_log_ratio_of_ngram_models(spark):
    target = ["the cat sat", "The dog sat"]
    other = ["buy now", "buy the cat now"]
    buckets, smoothing = 2**20, 1e-6

    def ngrams(*texts):
        sentences = [text.lower().split() for text in texts]
        return [
            ngram
            for words in sentences
            for ngram in (*words, *zip(["", *words], words, strict=False))
        ]

    target_counts = Counter(ngrams(*target))
    raw_counts = Counter(ngrams(*target, *other))
    prior = smoothing * buckets

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    raw_df = documents(spark, enumerate(target + other))
    weighted_df = with_log_weights(
        raw_df,
        compute_log_ratios(raw_df.filter("doc_id < 2"), raw_df, buckets, smoothing),
    )
    for text, weight in collect_tuples(weighted_df, "text", "log_weight"):
        assert weight == pytest.approx(sum(map(log_ratio, ngrams(text))))


def test_samples_documents_in_proportion_to_weight(spark):
    docs = documents(spark, [(n, "word" if n % 2 else "") for n in range(40_000)])
    sampled_df = resample(docs, np.full(8, math.log(3) / 2), share=0.05).filter("kept")
    parity_counts = Counter(
        doc_id % 2 for (doc_id,) in collect_tuples(sampled_df, "doc_id")
    )
    assert parity_counts.total() == 2000
    assert parity_counts[1] / parity_counts.total() == pytest.approx(0.75, abs=0.03)


@pytest.mark.parametrize("k", [1, 57, 203])
def test_find_kth_largest_is_exact(spark, k):
    rng = random.Random(0)
    keys = [-(2**63), 2**63 - 1, 0] + [
        rng.choice([1, -1]) * rng.getrandbits(rng.choice([2, 20, 62]))
        for _ in range(200)
    ]
    df = frame(spark, "key bigint", [(key,) for key in keys])
    assert find_kth_largest(df, F.col("key"), k) == sorted(keys)[-k]


def test_resample_flags_edge_case_and_duplicate_rows_deterministically(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    log_ratios = np.zeros(8)
    resampled = resample(docs, log_ratios, share=0.5).collect()
    threshold = sorted(row.sampling_key for row in resampled)[-len(EDGE_CASE_ROWS) // 2]
    assert len(resampled) == len(EDGE_CASE_ROWS)
    assert all(
        row.kept == (row.sampling_key >= threshold) and row.log_weight == 0
        for row in resampled
    )
    assert Counter(
        resample(docs.repartition(5), log_ratios, share=0.5).collect()
    ) == Counter(resampled)
    assert resample(docs, log_ratios, share=0).filter("kept").isEmpty()
