"""Tests for the log-frequency Bloom filter and the n-gram language model built on it."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from civicmart.llm import bloom, rows
from civicmart.llm.bloom import CountFilter, query_levels
from civicmart.llm.language_model import score, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.samples import frame, collect_tuples


def markov_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, states = random.Random(seed), [0]
    for _ in range(80):
        states.append((states[-1] * 7 + rng.randrange(3)) % 101)
    return " ".join(f"W{state}" for state in states)


TRAINING_ROWS = EDGE_CASE_ROWS[:-1] + [(100 + n, markov_text(n)) for n in range(60)]
UNSEEN_TEXT = markov_text("unseen")
SCORING_ROWS = [
    *EDGE_CASE_ROWS[:-1],
    (7, prose(7, 20_000)),
    (50, UNSEEN_TEXT),
    (51, " ".join(reversed(UNSEEN_TEXT.split()))),
]


def tokens_of(text):
    return [*split_words(lower_ascii(text)), "\n"]


class ReferenceModel:
    """Dictionary-based reference implementation, with counts quantized to the filter's levels."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for contexts, token in zip(self.contexts(tokens), tokens, strict=True):
                for context in contexts:
                    self.after[context][token] += 1
        self.counts = self.after[()]
        self.outcomes = self.counts.total() + len(self.counts) + 1

    @staticmethod
    def contexts(tokens):
        padded = [None, None, *tokens]
        return [
            ((), (padded[n + 1],), (padded[n], padded[n + 1]))
            for n in range(len(tokens))
        ]

    @staticmethod
    def rounded(count):
        return math.sqrt(2 ** (count.bit_length() - 1) * (2 ** count.bit_length() - 1))

    def chance(self, contexts, token):
        prob = (self.rounded(self.counts[token]) + 1) / self.outcomes
        for successors in filter(None, map(self.after.get, contexts[1:])):
            n_repeats = self.rounded(successors.total() - len(successors))
            n_distinct = self.rounded(len(successors))
            prob = (self.rounded(max(successors[token] - 1, 0)) + n_distinct * prob) / (
                n_repeats + n_distinct
            )
        return prob

    def row(self, doc_id, text, *_):
        tokens = tokens_of(text)
        baseline = sum(
            math.log10((self.counts[token] + 1) / self.outcomes) for token in tokens
        )
        total = sum(map(math.log10, map(self.chance, self.contexts(tokens), tokens)))
        return (
            doc_id,
            len(tokens),
            sum(token in self.counts for token in tokens),
            round(baseline, 4),
            round(total, 4),
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)),
        bits_per_level=2048,
        keys_per_shard=300,
    )


def test_count_filter_never_undercounts_and_rarely_overcounts(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 40_000)
    counts = rng.zipf(1.5, 20_000)
    counts_df = frame(
        spark,
        "key bigint, count bigint",
        zip(keys[:20_000].tolist(), counts.tolist(), strict=True),
    )
    sketch = CountFilter.build(
        counts_df.selectExpr("*", "1 AS statistic"), keys_per_shard=3000
    )
    absent_levels, levels = (
        query_levels(sketch.broadcast().value, keys.view(np.uint64), stat)
        for stat in (0, 1)
    )
    level_errors = levels - np.array(
        [count.bit_length() for count in counts.tolist()] + [0] * 20_000
    )
    assert level_errors.min() == 0
    assert (level_errors > 0).mean() < 0.01
    assert sketch.n_bytes < 6 * len(counts)
    assert (absent_levels > 0).mean() < 0.01


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_filter_bytes": 0, "max_common_tokens": 100}],
    ids=["whole", "sharded"],
)
def test_scores_match_reference_model(spark, model, limits, monkeypatch):
    monkeypatch.setattr(rows, "_SLICE_BYTES", 500)
    monkeypatch.setattr(bloom, "_QUESTIONS_PER_TASK", 1000)
    reference = ReferenceModel(row[1] for row in TRAINING_ROWS)
    scored = score(
        with_conflicting_columns(documents(spark, SCORING_ROWS)), model, **limits
    ).collect()
    actual = Counter(
        (*row[:3], round(row.base_score, 4), round(row.score, 4)) for row in scored
    )
    assert actual == Counter(reference.row(*row) for row in SCORING_ROWS)

    original_row, reversed_row = (
        next(row for row in scored if row.doc_id == doc_id) for doc_id in (50, 51)
    )
    assert original_row.score > original_row.base_score / 2
    assert reversed_row.score < reversed_row.base_score


def test_model_trained_on_empty_corpus_has_empty_vocabulary(spark):
    scored_df = score(
        documents(spark, [(1, "a b")]),
        train_language_model(documents(spark, []), order=2),
    )
    assert collect_tuples(scored_df) == [(1, 3, 0, 0.0, 0.0)]
