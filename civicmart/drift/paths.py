"""Find candidate documented fields for an unknown field by comparing paths only.

Three types of drift are recognized, alone or in combination: ``renamed`` (a key changed, possibly along
with its parents), ``wrapped`` (a scalar was nested in an object) and ``unlisted`` (a single-element
array was replaced by its element).
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

RENAMED = "renamed"
WRAPPED = "wrapped"
UNLISTED = "unlisted"

_WORD_BOUNDARY_PATTERN = re.compile(r"[\W_]+|(?<=[a-z])(?=[A-Z])")


class PathSegment(NamedTuple):
    """One key of a path and the array nesting depth below it. The root segment has an empty key."""

    key: str
    arrays: int


class Candidate(NamedTuple):
    """A documented field and the ``drift`` that would turn it into the unknown field.

    ``name_likeness`` is the key similarity from 0 to 1, where 1 means the normalized names match.
    ``parent_likeness`` is the sum of the parent keys' similarities.
    """

    documented_path: str
    drift: str
    name_likeness: float
    parent_likeness: float


def parse_path(path: str) -> list[PathSegment]:
    """The steps of a path such as ``hourly.time[]`` or ``[].address``, from the root."""
    parts = (path if path.startswith("[]") else f".{path}").split(".")
    keys = [re.sub(r"(\[\])+$", "", part) for part in parts]
    return [
        PathSegment(key, (len(part) - len(key)) // 2)
        for key, part in zip(keys, parts, strict=True)
    ]


def key_similarity(left: str, right: str) -> float:
    """Return 1 if the keys differ only in case and punctuation, otherwise the Dice coefficient of their words."""
    left_words, right_words = (
        [word.lower() for word in _WORD_BOUNDARY_PATTERN.split(key) if word]
        for key in (left, right)
    )
    if "".join(left_words) == "".join(right_words):
        return 1.0
    return (
        2
        * len(set(left_words) & set(right_words))
        / (len(left_words) + len(right_words))
    )


def find_candidates(path: str, documented_paths: Sequence[str]) -> Iterator[Candidate]:
    """Yield structurally compatible documented fields. A documented key is never treated as a rename of another."""
    actual_segments = parse_path(path)
    segments_by_path = {
        candidate: parse_path(candidate) for candidate in documented_paths
    }
    prefix_lengths = {
        candidate: _common_prefix_length(actual_segments, segments)
        for candidate, segments in segments_by_path.items()
    }
    for candidate, segments in segments_by_path.items():
        pairs, extra_segments = (
            list(zip(actual_segments, segments, strict=False)),
            actual_segments[len(segments) :],
        )
        is_compatible = len(actual_segments) >= len(segments) and all(
            actual.arrays <= expected.arrays for actual, expected in pairs
        )
        if (
            not is_compatible
            or [segment.arrays for segment in extra_segments] not in ([], [0])
            or prefix_lengths[candidate] < max(prefix_lengths.values())
        ):
            continue
        drift_flags = {
            RENAMED: prefix_lengths[candidate] < len(segments),
            WRAPPED: bool(extra_segments),
            UNLISTED: any(
                actual.arrays < expected.arrays for actual, expected in pairs
            ),
        }
        _, *parent_scores, name_score = (
            0.0,
            *(key_similarity(actual.key, expected.key) for actual, expected in pairs),
        )
        # Require some name similarity when the array depth changed, or any unrelated value could match any field.
        if name_score > 0 or not drift_flags[UNLISTED]:
            yield Candidate(
                candidate,
                "+".join(kind for kind in drift_flags if drift_flags[kind]),
                name_score,
                sum(parent_scores),
            )


def _common_prefix_length(
    left: Sequence[PathSegment], right: Sequence[PathSegment]
) -> int:
    mismatch_depths = (
        depth
        for depth, (a, b) in enumerate(zip(left, right, strict=False))
        if a.key != b.key
    )
    return next(mismatch_depths, min(len(left), len(right)))
