"""Learn a lexicon of toxic terms and their edit distance tolerances from labelled documents.

A term found in only a few documents is weak evidence on its own. It is therefore evaluated together
with the words within a small edit distance, and those words determine the weights of its misspellings.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.fuzzy_trie import (
    MAX_EDITS,
    MAX_TERM_LENGTH,
    build_trie,
    find_fuzzy_matches,
)
from civicmart.llm.rows import Columns, coalesce_batches, scan_texts
from civicmart.llm.tokens import Tokens, combine_hashes
from civicmart.operators.combine import union_all
from civicmart.session import materialize

TERMS_PER_TRIE = 1000
MIN_PRECISION = 0.6

# Prior probability that a word at edit distance 0, 1 or 2 from a term is intended as that term.
_PRIOR_WEIGHTS = (0.95, 0.25, 0.1)
# Strength of the prior, as a pseudo-count of words, when the evidence would raise the weight.
_PRIOR_WORDS = 2
_LETTERS_PER_EDIT = 3
_MIN_WEIGHT = 0.06


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and their ``weights``: the probability that a word at edit distance 0, 1 or 2 is toxic.

    ``harmless`` is an allowlist of words never treated as misspellings, such as "idiom" for "idiot".
    """

    weights: Mapping[str, tuple[float, ...]]
    harmless: frozenset[str] = field(default_factory=frozenset)

    @classmethod
    def of(cls, terms: Iterable[str], harmless: Iterable[str] = ()) -> "Lexicon":
        """Build a lexicon from a curated list, allowing more edits for longer terms."""
        weights = {
            term.casefold(): _PRIOR_WEIGHTS[: 1 + (len(term) - 1) // _LETTERS_PER_EDIT]
            for term in terms
        }
        return cls(weights, frozenset(map(str.casefold, harmless)))


def learn_lexicon(
    examples: DataFrame, *, min_precision: float = MIN_PRECISION
) -> Lexicon:
    """Learn a lexicon from ``text`` and boolean ``label`` columns. The result is empty unless both labels occur.

    Candidates are words that are associated with toxic documents and appear there in multiple contexts.
    A candidate is kept if, alone or with its fuzzy matches, it reaches ``min_precision`` and its
    association is stronger than expected by chance given the number of words tested.
    """
    word_counts_df = materialize(_count_word_evidence(examples))
    toxic_total, clean_total, n_tested = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.expr("count_if(toxic + clean > 1)")
    ).first()
    if not (toxic_total and clean_total):
        return Lexicon({})
    base_odds = toxic_total / clean_total

    def score_association(toxic: Column, clean: Column) -> Column:
        return F.when(
            toxic >= min_precision * (toxic + clean),
            _log_likelihood_ratio(toxic, clean, base_odds),
        )

    candidates_df = (
        word_counts_df.where("toxic > 1")
        .withColumn("leaning", score_association(F.col("toxic"), F.col("clean")))
        .dropna()
    )
    terms = sorted(candidates_df.select("word").toArrow()["word"].to_pylist())
    matches_df = materialize(_fuzzy_match_terms(word_counts_df, terms))
    weights_df = materialize(
        _compute_edit_distance_weights(matches_df, score_association).where(
            F.col("evidence") > math.log(1 + n_tested)
        )
    )

    learned_weights = {
        (row.term, row.edits): row.weight for row in weights_df.collect()
    }
    priors = Lexicon.of(term for term, _ in learned_weights).weights
    weights = {
        term: tuple(
            learned_weights.get((term, edits), prior)
            for edits, prior in enumerate(priors[term])
        )
        for term in sorted(priors)
    }
    active_matches_df = matches_df.join(
        F.broadcast(weights_df.where("weight > 0")), ["term", "edits"], "semi"
    )
    allowlist_df = (
        active_matches_df.where(
            F.isnull(score_association(F.col("toxic"), F.col("clean")))
        )
        .select("word")
        .distinct()
    )
    return Lexicon(weights, frozenset(row.word for row in allowlist_df.collect()))


def _compute_edit_distance_weights(
    matches_df: DataFrame, score_association: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute a ``weight`` per (``term``, ``edits``) pair, and each term's maximum cumulative ``evidence``.

    Singletons (words seen once) serve as a proxy for unseen words, so a misspelling's prior is scaled by
    the toxic fraction of singletons at its edit distance. If they are associated with toxic documents, the
    weight rises towards the exact-match weight. The term counts as one toxic singleton at distance 1,
    unless a harmless word exists at that distance. A single clean word never sets a weight to zero.
    """
    cumulative_window = Window.partitionBy("term").orderBy("edits")
    prior = F.get(F.lit(list(_PRIOR_WEIGHTS)), "edits")
    exact_weight = F.least(prior, F.expr("(toxic + 1) / (toxic + clean + 2)"))
    toxic_support = F.expr("rare_and_toxic + int(edits = 1 AND harmless = 0)")
    clean_support = F.expr("rare - rare_and_toxic")
    discounted_weight = prior * F.expr("(rare_and_toxic + 1) / (rare + 1)")
    boosted_weight = (_PRIOR_WORDS * prior + toxic_support * F.col("exact")) / (
        _PRIOR_WORDS + toxic_support + clean_support
    )
    weight = (
        F.when(F.col("edits") == 0, F.col("exact"))
        .when(
            F.isnotnull(score_association(F.nullifzero(toxic_support), clean_support)),
            boosted_weight,
        )
        .when(
            (discounted_weight >= _MIN_WEIGHT) | (clean_support <= 1), discounted_weight
        )
        .otherwise(0)
    )
    # Add placeholder rows so a term gets a weight at edit distance 1 even if the examples have no such match.
    placeholders_df = (
        matches_df.where(F.length("term") > _LETTERS_PER_EDIT)
        .where("edits = 0")
        .selectExpr("term", "1 AS edits")
    )
    return (
        union_all(
            [
                matches_df.withColumn(
                    "harmless",
                    F.isnull(score_association(F.col("toxic"), F.col("clean"))),
                ),
                placeholders_df,
            ]
        )
        .groupBy("term", "edits")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.expr("count_if(toxic + clean = 1) AS rare"),
            F.expr("count_if(toxic = 1 AND clean = 0) AS rare_and_toxic"),
            F.count_if("harmless").alias("harmless"),
        )
        .withColumn("exact", F.first(exact_weight).over(cumulative_window))
        .withColumn(
            "evidence",
            score_association(
                F.sum("toxic").over(cumulative_window),
                F.sum("clean").over(cumulative_window),
            ),
        )
        .select(
            "term",
            "edits",
            F.max("evidence").over(Window.partitionBy("term")).alias("evidence"),
            weight.alias("weight"),
        )
    )


def _count_word_evidence(examples: DataFrame) -> DataFrame:
    """Return each ``word``'s ``clean`` document frequency and its number of distinct ``toxic`` contexts.

    A context is the pair of words around a word's first occurrence in a document. Counting distinct
    contexts prevents duplicates of one toxic document from making all its rare words look toxic.
    """

    def find_first_occurrences(tokens: Tokens, ids: np.ndarray) -> np.ndarray:
        return np.flatnonzero(~pd.Index(tokens.owners * len(ids) + ids).duplicated())

    def count_doc_frequencies(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for tokens in map(Tokens.words, batches):
            vocabulary, ids = tokens.vocabulary()
            yield {
                "word": vocabulary,
                "clean": np.bincount(ids[find_first_occurrences(tokens, ids)]),
            }

    def extract_contexts(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for tokens in (Tokens.words(texts).with_ends() for texts in batches):
            (vocabulary, ids), hashes = tokens.vocabulary(), tokens.hashes()
            context_hashes = combine_hashes(
                tokens.previous(hashes), np.roll(hashes, -1)
            )
            first_indices = find_first_occurrences(tokens, ids)
            yield {
                "word": pa.array(vocabulary).take(ids[first_indices]),
                "setting": context_hashes[first_indices].view(np.int64),
            }

    clean_df = scan_texts(
        examples.where("NOT label"), count_doc_frequencies, "word string, clean bigint"
    )
    toxic_df = scan_texts(
        examples.where("label"), extract_contexts, "word string, setting bigint"
    ).distinct()
    return (
        clean_df.selectExpr("word", "0L AS toxic", "clean")
        .union(toxic_df.selectExpr("word", "1L", "0L"))
        .where(F.length("word").between(1, MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _fuzzy_match_terms(word_counts_df: DataFrame, terms: list[str]) -> DataFrame:
    """Fuzzy join words to terms, returning one row per word and matching ``term`` with the distance in ``edits``.

    Each task holds the trie for one chunk of terms at a time, so more terms require more passes over its words.
    """
    term_chunks_bc = word_counts_df.sparkSession.sparkContext.broadcast(
        list(batched(terms, TERMS_PER_TRIE))
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            words = batch["word"].to_pylist()
            for chunk in term_chunks_bc.value:
                for term_index, word_indices, edits in find_fuzzy_matches(
                    build_trie(chunk), words, MAX_EDITS
                ):
                    rows = batch.take(word_indices).append_column(
                        "term", pa.array([chunk[term_index]] * len(word_indices))
                    )
                    yield rows.append_column("edits", pa.array(edits, pa.int32()))

    matches_df = word_counts_df.mapInArrow(
        match_partition,
        "word string, toxic bigint, clean bigint, term string, edits int",
    )
    return matches_df.where(F.col("edits") * _LETTERS_PER_EDIT < F.length("term"))


def _log_likelihood_ratio(toxic: Column, clean: Column, base_odds: float) -> Column:
    """Return the log-likelihood ratio of the two counts under their observed odds versus ``base_odds``."""
    total = toxic + clean
    expected_counts = (total * base_odds / (1 + base_odds), total / (1 + base_odds))
    return sum(
        F.zeroifnull(observed * F.log(observed / expected))
        for observed, expected in zip((toxic, clean), expected_counts, strict=True)
    )
