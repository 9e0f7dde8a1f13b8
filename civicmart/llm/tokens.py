"""Vectorized tokenization of text slices into flat arrays, avoiding per-word Python loops in tasks."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Character classes: skipped, part of a word, part of a punctuation run, or a single-character token.
_SKIPPED, _LETTER, _MARK, _ALONE = range(4)
_ASCII_SPACE = " \t\n\x0b\x0c\r"
# Kana and ideographs are written without spaces, so each counts as a word.
_UNSPACED_SCRIPT_RANGES = (range(0x3040, 0x3100), range(0x3400, 0xA000))

# The increment and the two multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_SHORT_TOKEN_BYTES = 32


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, where token ``i`` is ``data[begins[i]:ends[i]]`` and text ``j`` starts at token ``starts[j]``."""

    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Tokens":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls._cut(
            pc.ascii_lower(texts),
            lambda character: _SKIPPED if character in _ASCII_SPACE else _LETTER,
        )

    @classmethod
    def words(
        cls, texts: pa.Array, with_marks: bool = False, alone: str = ""
    ) -> "Tokens":
        """Tokenize into lowercase words, single characters listed in ``alone`` and, optionally, punctuation runs."""

        def classify_char(character: str) -> int:
            if character in alone or any(
                ord(character) in script for script in _UNSPACED_SCRIPT_RANGES
            ):
                return _ALONE
            if re.match(r"\w", character):
                return _LETTER
            return _MARK if with_marks and not character.isspace() else _SKIPPED

        return cls._cut(pc.utf8_lower(texts), classify_char)

    @classmethod
    def _cut(cls, texts: pa.Array, classify_char: Callable[[str], int]) -> "Tokens":
        # Pad with trailing spaces so that an eight-byte read from any offset in a token stays in bounds.
        data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = _classify_bytes(data, classify_char)
        is_standalone_start = (char_classes[1:] == _ALONE) & (
            byte_values[1:] & 0xC0 != 0x80
        )
        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1]) | is_standalone_start
            )
            + 1
        )
        token_segments = np.flatnonzero(char_classes[boundaries] != _SKIPPED)
        begins = boundaries[token_segments]
        ends = boundaries[token_segments + 1]
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
        return cls(data, begins, ends, np.append(0, np.searchsorted(begins, text_ends)))

    def with_ends(self) -> "Tokens":
        """Return a copy with an empty end-of-text token appended to each text."""
        begins, ends = (
            np.insert(offsets, self.starts[1:], 0)
            for offsets in (self.begins, self.ends)
        )
        return Tokens(
            self.data, begins, ends, self.starts + np.arange(len(self.starts))
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return each token's 64-bit hash. Hashing of short tokens is vectorized, eight bytes at a time."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.begins
        hashes = combine_hashes(
            uint64_windows[self.begins] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip"),
            sizes.view(np.uint64),
        )
        for offset in range(8, _SHORT_TOKEN_BYTES, 8):
            remaining = np.flatnonzero(sizes > offset)
            chunk = uint64_windows[
                self.begins[remaining] + offset
            ] & _BYTE_PREFIX_MASKS.take(sizes[remaining] - offset, mode="clip")
            hashes[remaining] = combine_hashes(hashes[remaining], chunk)
        for index in np.flatnonzero(sizes > _SHORT_TOKEN_BYTES):
            hashes[index] = xxh64_intdigest(
                self.data[self.begins[index] : self.ends[index]]
            )
        return hashes

    def vocabulary(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct tokens and each token's index into that vocabulary."""
        token_ids, unique_hashes = pd.factorize(self.hashes())
        occurrence_indices = np.empty(len(unique_hashes), np.int64)
        occurrence_indices[token_ids] = np.arange(len(token_ids))
        spans = zip(
            self.begins[occurrence_indices].tolist(),
            self.ends[occurrence_indices].tolist(),
            strict=True,
        )
        return [self.data[begin:end].decode() for begin, end in spans], token_ids

    def previous(self, values: np.ndarray, at_start: int = 0) -> np.ndarray:
        """Lag per-token ``values`` by one within each text, using ``at_start`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts[:-1][self.lengths > 0]] = at_start
        return shifted

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.starts) - 1)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine pairs of hashes element-wise into order-sensitive hashes."""
    mixed = first * _GOLDEN
    mixed += second
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def find_sorted_indices(sorted_array: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_array, keys).clip(max=len(sorted_array) - 1)
    return np.where(sorted_array[indices] == keys, indices, -1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _classify_bytes(data: bytes, classify_char: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Each distinct character is classified once."""
    byte_values = np.frombuffer(data, np.uint8)
    char_classes = np.frombuffer(
        data.translate(bytes(classify_char(chr(code)) for code in range(256))), np.uint8
    ).copy()
    multibyte_indices = np.flatnonzero(byte_values >= 0x80)
    char_ids, code_points = pd.factorize(
        np.frombuffer(
            byte_values[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
    )
    multibyte_classes = np.array(
        [classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )
    char_classes[multibyte_indices] = multibyte_classes[
        char_ids[np.cumsum(byte_values[multibyte_indices] >= 0xC0) - 1]
    ]
    return char_classes
