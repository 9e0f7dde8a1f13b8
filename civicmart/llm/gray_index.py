"""A hierarchical index for finding fingerprint pairs with a small Hamming distance within one task.

Adjacent fingerprints in Gray code order differ in few bits. The bits shared by each group of them are
stored in a parent node, recursively up to the root. A search then compares each bit only once on the
way down, and prunes a subtree as soon as the accumulated distance exceeds the limit (Tang et al. 2015,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce").
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
# Number of (fingerprint, node) pairs expanded per search step, which bounds memory usage.
_VISITS_PER_STEP = 16_384


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit code in the reflected binary Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """A tree over ``fingerprints``, with one leaf each in ``levels[0]`` and only the root in the last level.

    Each level stores a mask and a pattern per node. The mask selects the bits shared by all fingerprints
    under the node and not covered by an ancestor, and the pattern holds their values.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones = self.fingerprints
        zeros = ~self.fingerprints
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FAN_OUT)
            parent_ones = np.bitwise_and.reduceat(ones, starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, starts)
            parent_masks = np.repeat(parent_ones | parent_zeros, _FAN_OUT)[: len(ones)]
            self.levels.append(((ones | zeros) & ~parent_masks, ones & ~parent_masks))
            ones, zeros = parent_ones, parent_zeros
        self.levels.append((ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs with Hamming distance at most ``max_distance``, each pair exactly once."""
        size = len(self.fingerprints)
        stack = [
            (
                len(self.levels) - 1,
                np.arange(size),
                np.zeros(size, np.int64),
                np.zeros(size, np.uint8),
            )
        ]
        while stack:
            level, query_idx, nodes, distance = stack.pop()
            masks, patterns = self.levels[level]
            distance = distance + np.bitwise_count(
                (self.fingerprints[query_idx] ^ patterns[nodes]) & masks[nodes]
            )
            candidates = np.flatnonzero(distance <= max_distance)
            if level == 0:
                candidates = candidates[nodes[candidates] < query_idx[candidates]]
                yield query_idx[candidates], nodes[candidates]
                continue
            for start in range(0, len(candidates), _VISITS_PER_STEP):
                batch = candidates[start : start + _VISITS_PER_STEP]
                children = (nodes[batch, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
                batch = np.repeat(batch, _FAN_OUT)
                # Compare each fingerprint only with earlier ones, which also excludes out-of-range children.
                is_earlier = children * _FAN_OUT ** (level - 1) < query_idx[batch]
                stack.append(
                    (
                        level - 1,
                        query_idx[batch[is_earlier]],
                        children[is_earlier],
                        distance[batch[is_earlier]],
                    )
                )
