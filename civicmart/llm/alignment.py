"""Smith-Waterman local alignment of two word sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def alignment_column(item: Column | str, passage: Column | str) -> Column:
    """Align two word-hash arrays, returning the best ``score`` and its passage ``first_word`` and ``end_word``."""

    def align_rows(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(
            items.to_numpy(zero_copy_only=False),
            passages.to_numpy(zero_copy_only=False),
            strict=True,
        )
        result_type = pa.struct(
            {"score": pa.float64(), "first_word": pa.int64(), "end_word": pa.int64()}
        )
        return pa.array([align(*pair) for pair in pairs], result_type)

    return F.arrow_udf(align_rows, "score double, first_word bigint, end_word bigint")(
        item, passage
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage.

    Only one row of the scoring matrix is kept in memory. A reverse pass from the best end finds the start.
    """
    score, item_end, end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[float, int, int]:
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best = (0.0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # Subtracting the cumulative gap penalty reduces skipping passage words to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        if row[end := int(row.argmax())] > best[0]:
            best = (float(row[end]), item_end, end)
    return best
