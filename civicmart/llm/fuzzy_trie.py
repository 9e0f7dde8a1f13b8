"""Find lexicon terms within a small edit distance of the given words.

Each word has a Levenshtein automaton, stored as one bit mask per edit count: bit ``i`` is set if the
letters consumed so far match the word's first ``i`` letters within that many edits. All automata
traverse the trie together, and each is pruned from a branch once it has no active states.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

MAX_EDITS = 2
# The automaton states for a word MAX_EDITS letters longer than this must fit in 32 bits.
MAX_TERM_LENGTH = 28

_TERMINAL_KEY = ""


def build_trie(terms: Iterable[str]) -> dict:
    """Build a trie of nested dictionaries keyed by letter. Each terminal node stores its term's index."""
    root = {}
    for term_index, term in enumerate(terms):
        if not 0 < len(term) <= MAX_TERM_LENGTH:
            raise ValueError(
                f"A term must have 1 to {MAX_TERM_LENGTH} letters: {term!r}"
            )
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[_TERMINAL_KEY] = term_index
    return root


def find_fuzzy_matches(
    trie: dict, words: Sequence[str], max_edits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (term index, word indices, edit distances) for each term within ``max_edits`` of any word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_indices = np.flatnonzero(lengths <= MAX_TERM_LENGTH + MAX_EDITS)
    if not trie or not len(word_indices):
        return
    letter_masks = _build_letter_masks(
        [words[index] for index in word_indices], _collect_letters(trie)
    )
    accept_masks = (1 << lengths[word_indices]).astype(np.uint32)
    valid_masks = 2 * accept_masks - 1
    initial_states = [
        valid_masks & ((2 << edits) - 1) for edits in range(max_edits + 1)
    ]

    stack = [(trie, np.arange(len(word_indices)), initial_states)]
    while stack:
        node, active, states = stack.pop()
        if _TERMINAL_KEY in node:
            active_accept_masks = accept_masks[active]
            distances = sum(state & active_accept_masks == 0 for state in states)
            if (is_match := distances <= max_edits).any():
                yield node[_TERMINAL_KEY], word_indices[active[is_match]], distances[
                    is_match
                ]
        active_valid_masks = valid_masks[active]
        for letter in node.keys() - {_TERMINAL_KEY}:
            next_states = _advance_states(states, letter_masks[letter][active])
            if len(remaining := np.flatnonzero(next_states[-1] & active_valid_masks)):
                stack.append(
                    (
                        node[letter],
                        active[remaining],
                        [state[remaining] for state in next_states],
                    )
                )


def _advance_states(
    states: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one letter, applying match, insertion, substitution and deletion transitions."""
    next_states = [states[0] << 1 & match_masks]
    for fewer_edits, same_edits in zip(states, states[1:], strict=False):
        next_states.append(
            same_edits << 1 & match_masks
            | fewer_edits
            | (fewer_edits | next_states[-1]) << 1
        )
    return next_states


def _collect_letters(node: dict) -> set[str]:
    child_letters = node.keys() - {_TERMINAL_KEY}
    return child_letters.union(
        *(_collect_letters(node[letter]) for letter in child_letters)
    )


def _build_letter_masks(words: list[str], letters: set[str]) -> dict[str, np.ndarray]:
    """Map each letter to one mask per word, with bit ``i`` set if the letter occurs at 1-based position ``i``."""
    code_points = np.array(words, str).view(np.uint32).reshape(len(words), -1)
    row_lookup = np.zeros(max(code_points.max(), *map(ord, letters)) + 1, np.int32)
    row_lookup[list(map(ord, letters))] = np.arange(1, len(letters) + 1)
    masks = np.zeros((len(letters) + 1, len(words)), np.uint32)
    for position, column in enumerate(code_points.T, 1):
        word_indices = np.flatnonzero(column)
        masks[row_lookup[column[word_indices]], word_indices] |= np.uint32(
            1 << position
        )
    return {letter: masks[row_lookup[ord(letter)]] for letter in letters}
