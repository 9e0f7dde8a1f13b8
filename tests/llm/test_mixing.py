"""Tests for Poisson replication and global shuffling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicmart.llm.mixing import mix, poisson_quantile
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.samples import frame, collect_tuples

SIZES = {"web": 9000, "books": 1000, "code": 250}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return documents(
        spark, [(n, "0123456789", source) for n, source in enumerate(sources)]
    )


def test_poisson_quantile_inverts_cdf_across_rates(spark):
    def reference_quantile(rate, prob):
        count, cdf = -1, 0.0
        while cdf < prob:
            count += 1
            cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        return count

    cases = [
        (rate, prob)
        for rate in (1e-9, 0.3, 1.0, 7.5, 150.0, 5000.0)
        for prob in (1e-9, 0.2, 0.5, 0.999999)
    ]
    result_df = frame(spark, "rate double, chance double", cases).select(
        "*", poisson_quantile(F.col("rate"), F.col("chance"))
    )
    assert collect_tuples(result_df) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_poisson_replication_matches_source_weights(docs):
    mixed = mix(docs, {"web": 3, "books": 1, "absent": 5}, epochs=2).collect()
    sizes = Counter(row.source for row in mixed)
    assert sizes == pytest.approx({"web": 15_375, "books": 5125}, rel=0.04)

    copy_counts = Counter(row.doc_id for row in mixed if row.source == "web")
    assert 1 - len(copy_counts) / 9000 == pytest.approx(
        math.exp(-15_375 / 9000), abs=0.015
    )
    assert len({(row.doc_id, row.copy) for row in mixed}) == len(mixed)
    assert all(
        1 <= row.copy <= copy_counts[row.doc_id] for row in mixed if row.source == "web"
    )


def test_output_is_shuffled_deterministically_by_seed(docs):
    mixed = mix(docs).collect()
    weights = {source: math.sqrt(size) for source, size in SIZES.items()}
    expected = {
        source: weight / sum(weights.values()) * 1000
        for source, weight in weights.items()
    }
    assert Counter(row.source for row in mixed[:1000]) == pytest.approx(
        expected, abs=45
    )
    assert (
        mixed
        == sorted(mixed, key=lambda row: row.shuffle_key)
        == mix(docs.repartition(7)).collect()
    )
    assert mixed != mix(docs, seed=1).collect()


def test_preserves_columns_of_edge_case_rows(spark):
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000] + [
        (8, "", "no text")
    ]
    mixed = mix(
        with_conflicting_columns(documents(spark, rows)), exponent=1, epochs=30
    ).collect()
    assert {row.doc_id for row in mixed} == {row[0] for row in rows} - {8}
    assert {(row["rate"], row["KEY"], row["a.b"]) for row in mixed} == {("extra",) * 3}
    assert set(
        Counter(row.copy for row in mixed if row.text == rows[0][1]).values()
    ) == {2}


def test_empty_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix(docs, {"web": -1})
