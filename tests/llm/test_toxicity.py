"""Test fuzzy matching, context windows and lexicon learning. The insults are synthetic test data."""

import random

import pytest

from civicmart.llm.fuzzy_trie import build_trie, find_fuzzy_matches
from civicmart.llm.lexicon import Lexicon, learn_lexicon
from civicmart.llm.rows import sample_labelled_docs
from civicmart.llm.tables import SCHEMAS
from civicmart.llm.toxicity import with_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.samples import frame, collect_tuples

LEXICON = Lexicon.of(["Idiot", "nincompoop", "oaf"], harmless=["idiom"])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def score_texts(spark, lexicon, texts):
    scores = dict(
        collect_tuples(
            with_toxicity(documents(spark, enumerate(texts)), lexicon), "text", "score"
        )
    )
    return {text: round(scores[text], 3) for text in texts}


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_search_matches_brute_force(max_edits):
    rng = random.Random(max_edits)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(40)}
        | {"a" * 28}
    )
    words = [
        "".join(rng.choices("abéx😀", k=rng.randrange(10))) for _ in range(400)
    ] + ["a" * n for n in range(25, 70)]
    actual = {
        (terms[term_idx], word_idx): edits
        for term_idx, word_indices, distances in find_fuzzy_matches(
            build_trie(terms), words, max_edits
        )
        for word_idx, edits in zip(word_indices, distances, strict=True)
    }
    all_distances = {
        (term, word_idx): edit_distance(term, word)
        for term in terms
        for word_idx, word in enumerate(words)
    }
    assert actual == {
        pair: edits for pair, edits in all_distances.items() if edits <= max_edits
    }


def test_misspellings_score_lower_and_benign_words_score_zero(spark):
    expected = {
        "What an IDIOT!": 0.95,
        "What an idi0t.": 0.25,
        "Go away, you idi0t.": 0.438,
        "An idiiot and a ninkompop.": 0.325,
        "An idiom about a loaf under an oak.": 0,
    }
    assert score_texts(spark, LEXICON, expected) == expected


def test_context_window_distinguishes_quotation_from_abuse(spark):
    expected = {
        "You are an idiot.": 0.998,
        'The sign read "you idiot" in red.': 0.095,
        "A witness said idiot twice.": 0.237,
        "She wrote “idiot” on it.": 0.024,
        '"Fine," and then idiot and then "bye".': 0.95,
        f'A stray " and {prose(0, 40)} idiot {prose(1, 40)} "': 0.95,
        'This text ends with said "': 0,
        'idiot " starts this one': 0.95,
    }
    assert score_texts(spark, LEXICON, expected) == pytest.approx(expected, abs=0.0011)


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark):
    rows = [*EDGE_CASE_ROWS, (9, prose(9, 80_000) + " Idiot.")]
    scored = with_toxicity(
        with_conflicting_columns(documents(spark, rows)), LEXICON
    ).collect()
    assert len(scored) == len(rows)
    assert [(row.doc_id, row.n_terms) for row in scored if row.score != 0] == [(9, 1)]


def test_lexicon_learns_toxic_terms_but_not_words_from_duplicated_document(spark):
    insults = ["glorbix", "snarfle", "wumpkin"]
    toxic = [
        f"{prose(n, 30)} {insults[n % 3]} {prose(-n, 30)}" for n in range(1, 40)
    ] + [f"Snarfle, {prose('x')} zebra"] * 40
    clean = [prose(n) + " Snaffle." * (n < 1003) for n in range(1000, 1400)]
    train_df = spark.createDataFrame(
        [(text, text in toxic) for text in toxic + clean], "text string, label boolean"
    )
    lexicon = learn_lexicon(train_df.coalesce(2))
    assert sorted(lexicon.weights) == insults
    scores = score_texts(
        spark,
        lexicon,
        ["A wumpkin.", "A glorbiks, a wumpk1n and a glorbux.", "A zebra's snaffle."],
    )
    assert [score >= 0.3 for score in scores.values()] == [True, True, False]


def learn_lexicon_from_words(spark, toxic_words, clean_words=()):
    rows = [(f"before{n} {word} after{n}", True) for n, word in enumerate(toxic_words)]
    rows += [(text, False) for text in (*clean_words, *map(prose, range(2000)))]
    return learn_lexicon(
        spark.createDataFrame(rows, "text string, label boolean").coalesce(2)
    )


def test_misspelling_scores_increase_with_label_support(spark):
    toxic = ["glorbix", "snarfle", "wumpkin", "drazzock"] * 12 + ["wompkyn", "wampken"]
    lexicon = learn_lexicon_from_words(
        spark, toxic, clean_words=["snaffle", "snaffle", "drizzick"]
    )
    scores = score_texts(
        spark,
        lexicon,
        ["glorbix", "gl0rbix", "w0mpk1n", "sn4rfle", "snaffle", "dr4zz0ck", "drizzick"],
    )
    assert 0.3 <= scores["gl0rbix"] < scores["glorbix"]
    assert scores["w0mpk1n"] >= 0.3
    assert scores["sn4rfle"] == 0.25
    assert scores["dr4zz0ck"] == 0.05
    assert scores["snaffle"] == scores["drizzick"] == 0


def test_learns_every_term_supported_by_labels(spark):
    rng = random.Random(0)
    insults = sorted("".join(rng.choices("cjqwxy", k=16)) for _ in range(1200))
    lexicon = learn_lexicon_from_words(spark, insults * 8)
    assert sorted(lexicon.weights) == insults
    assert set(score_texts(spark, lexicon, insults).values()) == {0.9}


def test_sample_respects_limit_and_skips_unlabelled_docs(spark):
    docs_df = documents(spark, [(n, "text") for n in (None, *range(10))])
    labels_df = frame(
        spark,
        SCHEMAS["labels"],
        [(None, 1, 1), (0, 1, None), (1, 1, 0), (1, 1, 1), (2, 1, 0), (3, 1, 0)],
    )
    assert collect_tuples(
        sample_labelled_docs(docs_df, labels_df, "toxic", 9), "doc_id", "label"
    ) == [(1, True), (2, False), (3, False)]
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 2).count() == 2
