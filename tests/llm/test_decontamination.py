"""Tests for seed-and-align detection of exact, edited and partial copies of synthetic benchmark items."""

import random

import numpy as np
import pytest

from civicmart.llm.alignment import align
from civicmart.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from civicmart.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.samples import frame, collect_tuples

QUESTION = prose("question", 40)
TEMPLATE = "Which of the following is true"
ITEMS = [
    (1, QUESTION),
    (2, QUESTION),
    (3, "Name the quiet heron"),
    (4, "Two words"),
    (5, None),
    (None, prose("nameless")),
]
ITEMS += [(100 + n, f"{TEMPLATE} {prose(('templated', n), 30)}") for n in range(12)]


def embed_in_prose(text):
    return f"{prose('before', 100)} {text} {prose('after', 100)}"


def edited(edit_word):
    return embed_in_prose(
        " ".join(edit_word(n, word) for n, word in enumerate(QUESTION.split()))
    )


LEAKED = {
    20: embed_in_prose(QUESTION),
    21: edited(lambda n, word: f"{word.upper()},\n"),
    22: edited(lambda n, word: "other" if n % 4 == 2 else word),
    23: edited(
        lambda n, word: "" if n % 7 == 3 else f"{word} also" if n % 7 == 5 else word
    ),
    24: edited(lambda n, word: word if 10 <= n < 23 else ""),
    25: embed_in_prose("name the quiet heron!"),
    26: f"{prose('very long', 50_000)} {prose('nameless')} {QUESTION} {QUESTION}",
    27: ITEMS[-1][1],
}
CLEAN = {
    30: edited(lambda n, word: word if 10 <= n < 22 else ""),
    31: embed_in_prose(" ".join(reversed(QUESTION.split()))),
    32: embed_in_prose(f"{TEMPLATE} two words, the quiet heron"),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *LEAKED.items(),
        *CLEAN.items(),
        (None, QUESTION),
        (1, QUESTION),
        (1, QUESTION),
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def items(spark):
    return frame(spark, SCHEMAS["benchmark"], ITEMS)


def test_alignment_score_matches_full_smith_waterman():
    def reference_score(item, passage):
        matrix = np.zeros((len(item) + 1, len(passage) + 1))
        for i, j in np.ndindex(len(item), len(passage)):
            diagonal = matrix[i, j] + (1 if item[i] == passage[j] else -0.5)
            matrix[i + 1, j + 1] = max(
                0, diagonal, matrix[i, j + 1] - 0.5, matrix[i + 1, j] - 0.5
            )
        return matrix.max()

    rng = random.Random(0)
    for _ in range(300):
        item, passage = (
            np.array(rng.choices(range(4), k=rng.randrange(size))) for size in (12, 25)
        )
        score, start, end = align(item, passage)
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


def test_flags_copies_but_not_incidental_overlaps(docs, items):
    annotated = with_contamination(docs, items).collect()
    assert len(annotated) == docs.count()
    assert all(
        row.contaminated == (row.doc_id in LEAKED or row.text == QUESTION)
        for row in annotated
    )

    matches = {
        row.doc_id: (row.n_items, row.item_id, row.score, row.first_word, row.end_word)
        for row in annotated
    }
    assert matches[20] == matches[21] == (2, 1, 40, 100, 140)
    assert matches[22] == (2, 1, 30 - 10 / 2, 100, 140)
    assert matches[24] == (2, 1, 13, 100, 113)
    assert matches[26] == (3, None, 60, 50_000, 50_060)
    assert matches[27] == (1, 111, 36, 0, 36)
    assert matches[30] == matches[2] == (0, None, 0, None, None)


def test_multi_scan_benchmark_drops_same_rows(docs, items):
    clean_df = drop_contaminated(docs, items, MatchConfig(seeds_per_scan=300))
    assert clean_df.columns == docs.columns
    expected = [
        row
        for row in collect_tuples(docs, "doc_id", "text")
        if row[0] not in LEAKED and row[1] != QUESTION
    ]
    assert collect_tuples(clean_df, "doc_id", "text") == expected


def test_detects_item_present_in_every_document(spark, items):
    contaminated_df = documents(
        spark, [(n, f"{prose(n, 5)} {QUESTION}") for n in range(1500)]
    )
    assert (
        find_leaks(contaminated_df, items)
        .filter("item_id = 1 AND similarity = 1")
        .count()
        == 1500
    )


@pytest.mark.parametrize("n_items", [9, 150])
def test_detects_passage_shared_by_many_items(spark, n_items):
    passage = prose("shared passage", 200)
    texts = [
        f"{'lead ' * (n % 3)}{passage} {' '.join(f'q{n}w{k}' for k in range(10))}"
        for n in range(n_items)
    ]
    rows = [
        (1, embed_in_prose(passage)),
        (2, embed_in_prose(f"{passage} {prose('reworded question', 10)}")),
        (3, embed_in_prose(texts[5])),
        (4, embed_in_prose(" ".join(passage.split()[50:63]))),
        (5, embed_in_prose(" ".join(passage.split()[50:62]))),
    ]
    result_df = with_contamination(
        documents(spark, rows),
        frame(spark, SCHEMAS["benchmark"], list(enumerate(texts))),
    )
    assert collect_tuples(
        result_df, "doc_id", "n_items", "item_id", "score", "first_word", "end_word"
    ) == [
        (1, n_items, 0, 200, 100, 300),
        (2, n_items, 0, 200, 100, 300),
        (3, n_items, 5, 212, 100, 312),
        (4, n_items, 0, 13, 100, 113),
        (5, 0, None, 0, None, None),
    ]


def test_seeds_cover_shared_and_unique_item_text_without_rare_words(spark):
    passage = prose("shared passage")
    questions = [prose(("own question", n), 15) for n in range(9)]
    benchmark_df = frame(
        spark,
        SCHEMAS["benchmark"],
        [(n, f"{passage} {text}") for n, text in enumerate(questions)],
    )
    frequent_words_text = " ".join(
        f"{word} and" for word in " ".join(questions).split() * 50
    )
    docs = documents(spark, [(1, passage), (2, questions[4]), (3, frequent_words_text)])
    leaks = find_leaks(docs, benchmark_df, MatchConfig(max_chance=0))
    assert collect_tuples(leaks, "key.doc_id", "item_id", "score") == [
        *((1, n, 60) for n in range(9)),
        (2, 4, 15),
    ]
