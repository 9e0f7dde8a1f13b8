"""Test SimHash fingerprints, the Gray-order index and duplicate groups against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from civicmart.llm import simhash
from civicmart.llm.gray_index import GrayIndex, gray_rank
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.samples import frame, collect_tuples


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def clustered_fingerprints(seed, num_clusters, cluster_size, max_flips):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_clusters))][
        -num_clusters:
    ]
    flips = (
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in itertools.count()
    )
    return {
        centre ^ sum(1 << bit for bit in next(flips))
        for centre in centres
        for _ in range(cluster_size)
    }


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


def test_each_fingerprint_bit_is_stored_in_exactly_one_node_on_its_path():
    index = GrayIndex(np.array(list(clustered_fingerprints(0, 5, 40, 4)), np.uint64))
    for i, value in enumerate(index.fingerprints):
        path = [
            (int(masks[i // 4**level]), int(bits[i // 4**level]))
            for level, (masks, bits) in enumerate(index.levels)
        ]
        assert tuple(map(sum, zip(*path, strict=True))) == (2**64 - 1, value)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
@pytest.mark.parametrize("size", [1, 2, 5, 700])
def test_close_pairs_match_brute_force(size, max_distance):
    index = GrayIndex(
        np.array(
            sorted(clustered_fingerprints(size, 20, 50, 5) | {0, 1})[:size], np.uint64
        )
    )
    pairs = [
        pair
        for batch in index.close_pairs(max_distance)
        for pair in zip(*batch, strict=True)
    ]
    is_close = (
        np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints)
        <= max_distance
    )
    assert sorted(pairs) == sorted(zip(*np.nonzero(np.tril(is_close, -1)), strict=True))


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = clustered_fingerprints(1, 1, 700, 5) | clustered_fingerprints(2, 60, 4, 3)
    signed = np.array(list(values), np.uint64).view(np.int64)
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(int(value),) for value in signed]
    )
    components = {}
    for value, group in simhash.fingerprint_components(
        fingerprints_df, per_index=150
    ).collect():
        components.setdefault(group, set()).add(value % 2**64)
    assert set(map(frozenset, components.values())) == {
        group for group in reference_groups(values, 3).values() if len(group) > 1
    }


@pytest.fixture(scope="module")
def corpus():
    """Return (row, fingerprint, expected group) tuples for a corpus with exact and near duplicates."""
    rows = EDGE_CASE_ROWS + [
        (None, prose(1)),
        (0, prose(1).upper()),
        (None, prose("no id")),
    ]
    for seed, num_edits in itertools.product(range(10, 16), range(6)):
        rows.append((seed * 10 + num_edits, prose(seed, 900) + " changed" * num_edits))
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = reference_groups(fingerprints, 3)
    assert max(map(len, groups.values())) > 1
    return [
        (row, value, groups[value])
        for row, value in zip(rows, fingerprints, strict=True)
    ]


def min_doc_id(corpus, group):
    return min(
        (
            row[0]
            for row, _, row_group in corpus
            if row_group == group and row[0] is not None
        ),
        default=None,
    )


def test_assigns_fingerprint_and_group_min_doc_id_to_every_row(spark, corpus):
    docs_df = with_conflicting_columns(documents(spark, [row for row, _, _ in corpus]))
    actual = Counter(
        (doc_id, value % 2**64, min_id)
        for doc_id, value, min_id in simhash.near_duplicate_groups(docs_df).collect()
    )
    assert actual == Counter(
        (row[0], value, min_doc_id(corpus, group)) for row, value, group in corpus
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    docs_df = with_conflicting_columns(documents(spark, [row for row, _, _ in corpus]))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    group_by_text = {row[1]: group for row, _, group in corpus}
    actual = Counter(
        (doc_id, group_by_text[text])
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    )
    assert actual == Counter(
        (min_doc_id(corpus, group), group) for group in set(group_by_text.values())
    )
    assert deduped_df.columns == docs_df.columns
