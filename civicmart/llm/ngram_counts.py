"""Exact token and n-gram counts for a corpus, keyed by 64-bit hash.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
Counts are pre-aggregated per slice of texts and shuffled by the full n-gram, so neither a frequent
word nor the n-grams that start with it cause skew.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.rows import (
    Columns,
    materialize_and_clean_shuffle,
    pack_groups,
    scan_texts,
    unpack_group,
)
from civicmart.llm.tokens import Tokens, combine_hashes
from civicmart.session import shuffle_partitions

_SLICES_PER_COUNT = 8
_NGRAMS_PER_GROUP = 1_000_000


def tokenize(texts: pa.Array) -> Tokens:
    """Split each text into words and append an end-of-text token."""
    return Tokens.split(texts).with_ends()


def hash_contexts_and_ngrams(
    tokens: Tokens, word_hashes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 2 to ``order``, yield the context hash and the n-gram hash at every token.

    The context is the preceding n - 1 tokens and has the same hash as the equivalent (n - 1)-gram.
    The first token of a text gets a distinct start-of-text context for each n.
    """
    ngrams = word_hashes
    for n in range(2, order + 1):
        contexts = tokens.previous(ngrams, at_start=n)
        ngrams = combine_hashes(contexts, word_hashes.astype(np.uint32))
        yield contexts, ngrams


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the hash (``key``) and ``count`` of each distinct token."""

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for slice_batch in itertools.batched(slices, _SLICES_PER_COUNT):
            word_hashes = np.concatenate(
                [tokenize(texts).hashes() for texts in slice_batch]
            )
            keys, counts = np.unique(word_hashes, return_counts=True)
            yield {"key": keys.view(np.int64), "count": counts}

    partial_counts = scan_texts(docs, count_partition, "key bigint, count bigint")
    return materialize_and_clean_shuffle(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )


def count_repeated_ngrams(docs: DataFrame, n: int, n_tokens: int) -> DataFrame:
    """Return the ``key``, ``context`` and ``count`` of each repeated n-gram in a corpus of ``n_tokens`` tokens.

    Most n-grams occur only once, so nearly one record per token is shuffled. Records are packed into
    arrays, one row per slice and group, at about twelve bytes per n-gram.
    """
    n_groups = max(
        shuffle_partitions(docs.sparkSession), math.ceil(n_tokens / _NGRAMS_PER_GROUP)
    )

    def count_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for tokens in map(tokenize, slices):
            word_hashes = tokens.hashes()
            *_, (contexts, ngrams) = hash_contexts_and_ngrams(tokens, word_hashes, n)
            keys, indices, counts = _sum_by_key(ngrams, np.ones(len(ngrams), np.int32))
            # Groups are key ranges, so sorting by key also sorts by group.
            group_ids = ((keys >> 32) * n_groups >> 32).view(np.int64)
            context = contexts[indices].view(np.int64)
            word = word_hashes[indices].astype(np.int32)
            yield pack_groups(group_ids, context=context, word=word, count=counts)

    def merge_counts(packed_rows: pa.Table) -> pa.Table:
        contexts, word_hashes, counts = unpack_group(packed_rows)
        keys, indices, counts = _sum_by_key(
            combine_hashes(contexts.view(np.uint64), word_hashes.view(np.uint32)),
            counts.astype(np.int64),
        )
        totals = pa.table(
            {"key": keys.view(np.int64), "context": contexts[indices], "count": counts}
        )
        return totals.filter(counts > 1)

    packed_counts = scan_texts(
        docs,
        count_partition,
        "group bigint, context array<bigint>, word array<int>, count array<int>",
    )
    repeated_ngrams = packed_counts.groupBy("group").applyInArrow(
        merge_counts, "key bigint, context bigint, count bigint"
    )
    return materialize_and_clean_shuffle(repeated_ngrams)


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the index of one occurrence of each, and the total count per key."""
    sort_indices = np.argsort(keys)
    sorted_keys = keys[sort_indices]
    run_starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    return (
        sorted_keys[run_starts],
        sort_indices[run_starts],
        np.add.reduceat(counts[sort_indices], run_starts, dtype=counts.dtype),
    )
