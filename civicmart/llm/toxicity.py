"""Score document toxicity from lexicon matches and their surrounding context.

Scoring is map-side, with no shuffle. Each distinct word in a slice is matched against the lexicon
only once, regardless of its frequency.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicmart.llm.fuzzy_trie import build_trie, find_fuzzy_matches
from civicmart.llm.lexicon import Lexicon
from civicmart.llm.rows import Columns, with_text_metrics
from civicmart.llm.tokens import Tokens

# Words that report or discuss speech, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "called insult quote quoted said says slur term word wrote "
    "begriff nannte sagte schrieb wort zitat "
    "citation dit écrit insulte mot terme "
    "cita dijo escribió insulto llamó palabra término".split()
)
# Words that address the reader directly, in the same languages.
ADDRESSING_WORDS = frozenset(
    "you your yourself bist dich dir du toi tu vous eres tú usted".split()
)

_QUOTATION_MARKS = '"“”„«»'


@dataclass(frozen=True)
class ContextConfig:
    """Settings for adjusting a matched term's weight based on the surrounding tokens.

    A term is quoted if it is inside an open quotation with a quotation mark within ``quote_window`` tokens
    on both sides. An unquoted term counts twice if an addressing word is within ``cue_window`` tokens.
    A reporting word in that window reduces the weight, unless the term counts as direct address.
    """

    quote_window: int = 25
    cue_window: int = 4
    quoted_factor: float = 0.1
    reported_factor: float = 0.25
    reporting_words: Collection[str] = REPORTING_WORDS
    addressing_words: Collection[str] = ADDRESSING_WORDS


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, config: ContextConfig = ContextConfig()
) -> DataFrame:
    """Add a toxicity ``score``: the probability, from 0 to 1, that at least one matched term is abusive.

    ``n_terms`` counts all lexicon matches, ``n_misspelled`` the inexact matches, and ``n_mentioned`` the
    matches that are only quoted or reported. A word that matches several terms takes their maximum
    weight. Text with no matches, including null or empty text, scores 0.
    """
    lexicon_data = (
        build_trie(lexicon.weights),
        list(lexicon.weights.values()),
        lexicon.harmless,
    )
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon_data)

    def score_texts(texts: pa.Array) -> Columns:
        tokens = Tokens.words(texts, alone=_QUOTATION_MARKS)
        vocabulary, token_ids = tokens.vocabulary()

        def find_positions(words: Collection[str]) -> np.ndarray:
            return np.flatnonzero(
                np.fromiter(map(words.__contains__, vocabulary), bool)[token_ids]
            )

        weights, is_exact = _word_weights(vocabulary, *lexicon_broadcast.value)
        match_positions = np.flatnonzero((weights > 0)[token_ids])
        text_indices = np.searchsorted(tokens.starts, match_positions, "right") - 1
        text_bounds = tokens.starts[text_indices], tokens.starts[text_indices + 1]
        probabilities, is_mention = _apply_context(
            match_positions,
            text_bounds,
            weights[token_ids[match_positions]],
            find_positions,
            config,
        )
        return {
            "score": 1
            - np.exp(np.bincount(text_indices, np.log1p(-probabilities), len(texts))),
            "n_terms": np.bincount(text_indices, minlength=len(texts)),
            "n_misspelled": np.bincount(
                text_indices[~is_exact[token_ids[match_positions]]],
                minlength=len(texts),
            ),
            "n_mentioned": np.bincount(text_indices[is_mention], minlength=len(texts)),
        }

    return with_text_metrics(
        docs,
        "text",
        score_texts,
        "score double, n_terms bigint, n_misspelled bigint, n_mentioned bigint",
    )


def _word_weights(
    words: list[str],
    trie: dict,
    term_weights: list[tuple[float, ...]],
    allowlist: Collection[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's weight and whether it exactly matches a lexicon term."""
    weights = np.zeros(len(words))
    is_exact = np.zeros(len(words), bool)
    max_edits = max(map(len, term_weights), default=1) - 1
    for term_index, word_indices, edit_distances in find_fuzzy_matches(
        trie, words, max_edits
    ):
        weight_by_distance = np.append(term_weights[term_index], np.zeros(max_edits))
        weights[word_indices] = np.maximum(
            weights[word_indices], weight_by_distance[edit_distances]
        )
        is_exact[word_indices[edit_distances == 0]] = True
    weights[
        [
            index
            for index in np.flatnonzero(weights)
            if words[index] in allowlist and not is_exact[index]
        ]
    ] = 0
    return weights, is_exact


def _apply_context(
    match_positions: np.ndarray,
    text_bounds: tuple[np.ndarray, np.ndarray],
    weights: np.ndarray,
    find_positions: Callable[[Collection[str]], np.ndarray],
    config: ContextConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's abuse probability and whether it is only a mention. Windows are clipped to ``text_bounds``."""
    text_starts, text_ends = text_bounds

    def count_in_window(
        positions: np.ndarray, before: np.ndarray | int, after: int
    ) -> np.ndarray:
        lower = np.maximum(text_starts, match_positions - before)
        upper = np.minimum(text_ends, match_positions + after + 1)
        return np.searchsorted(positions, upper) - np.searchsorted(positions, lower)

    quote_positions = find_positions(set(_QUOTATION_MARKS))
    quote_window = config.quote_window
    cue_window = config.cue_window
    is_quote_open = (
        count_in_window(quote_positions, match_positions - text_starts, 0) % 2 == 1
    )
    is_quoted = (
        is_quote_open
        & (count_in_window(quote_positions, quote_window, 0) > 0)
        & (count_in_window(quote_positions, 0, quote_window) > 0)
    )
    is_addressed = ~is_quoted & (
        count_in_window(find_positions(config.addressing_words), cue_window, cue_window)
        > 0
    )
    is_reported = ~is_addressed & (
        count_in_window(find_positions(config.reporting_words), cue_window, cue_window)
        > 0
    )

    probabilities = np.where(is_addressed, 1 - (1 - weights) ** 2, weights)
    probabilities *= np.where(is_quoted, config.quoted_factor, 1) * np.where(
        is_reported, config.reported_factor, 1
    )
    return probabilities, is_quoted | is_reported
