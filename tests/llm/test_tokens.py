"""Test flat token arrays against splitting each text in plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm import rows
from civicmart.llm.tokens import Tokens
from tests.llm.corpus import documents, lower_ascii, split_words
from tests.samples import collect_tuples

TEXTS = st.lists(
    st.text("aBß É.,'\"\t\n\x0b\x1c\xa0😀日本", max_size=12), min_size=2, max_size=6
)


def decode_tokens(tokens):
    vocabulary, ids = tokens.vocabulary()
    return [
        [vocabulary[n] for n in token_ids]
        for token_ids in np.split(ids, tokens.starts[1:-1])
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenizes_sliced_arrow_array(texts):
    column, texts, word_re = pa.array(texts)[1:], texts[1:], r"[日本]|[^\W日本]+"
    assert decode_tokens(Tokens.split(column).with_ends()) == [
        [*split_words(lower_ascii(text)), ""] for text in texts
    ]
    assert decode_tokens(Tokens.words(column, alone='"')) == [
        re.findall(f'{word_re}|"', text.lower()) for text in texts
    ]
    assert decode_tokens(Tokens.words(column, True)) == [
        re.findall(rf"{word_re}|[^\w\s]+", text.lower()) for text in texts
    ]


def test_token_hash_depends_on_every_byte_at_any_length():
    words = {
        "a" * before + middle + "a" * after
        for before in range(40)
        for after in range(40)
        for middle in "ab\x00"
    }
    hashes = (
        Tokens.split(pa.array([" ".join(words), "\t".join(words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def test_previous_and_total_respect_text_boundaries():
    tokens = Tokens.split(pa.array(["a b", "", "c d e", ""]))
    assert tokens.previous(np.arange(1, 6), at_start=9).tolist() == [9, 1, 9, 3, 4]
    assert tokens.total(np.arange(1, 6)).tolist() == [3, 0, 12, 0]


def test_metrics_stay_aligned_with_rows_across_slices(spark, monkeypatch):
    monkeypatch.setattr(rows, "_SLICE_BYTES", 10)
    docs_df = documents(spark, [(n, "x" * (n * 7 % 23)) for n in range(50)])
    metrics_df = rows.with_text_metrics(
        docs_df,
        "text",
        rows.batch_measure(lambda text: {"size": len(text)}),
        "size bigint",
    )
    assert collect_tuples(metrics_df, "doc_id", "size") == collect_tuples(
        docs_df, "doc_id", "n_chars"
    )


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.sql("SELECT CAST(x'61ff62' AS STRING) AS text")
    metrics_df = rows.with_text_metrics(
        docs_df, "text", rows.batch_measure(lambda text: {"seen": text}), "seen string"
    )
    assert metrics_df.select("seen").first().seen == "a�b"
