"""Tests for line-level quality rules and document filtering. All low-quality text is synthetic."""

from collections import Counter

import pytest

from civicmart.llm.quality_rules import QualityRules, apply_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_tuples


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("The ferry leaves at noon.", None),
        ('He asked, "Does it?"', None),
        ("Stop!", None),
        ("It costs $5 & is 20% off for all who come early.", None),
        ("Call the harbour office before you sail. 555-0100", None),
        ("渡し船は正午に出ます。", None),
        ("Home | About us | Contact.", "navigation"),
        ("News » Local » Harbour", "navigation"),
        ("  Read more ", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("© 2024 Example Press.", "boilerplate"),
        (
            "The privacy policy " + "was discussed at length and " * 6 + "approved.",
            None,
        ),
        ("BUY!! CHEAP!! SOCKS!!", "punctuation"),
        ("win$$$ big### now.", "punctuation"),
        ("socks shoes hats cheap socks", "punctuation"),
    ],
)
def test_line_rules(line, fault):
    assert QualityRules().fault(line, len(line.split())) == fault


def test_removes_failing_lines_then_rejects_documents_with_too_much_removed(spark):
    valid_line = prose(1, 12)
    texts = [
        f"Home | News | Shop\n{valid_line}\n\nAll rights reserved.\n{prose(2)}",
        f"{valid_line}\n{'x' * len(valid_line)}",
    ]
    texts += [f"{valid_line}\n{'x' * (len(valid_line) + 1)}"]
    columns = (
        "doc_id",
        "text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert collect_tuples(
        apply_rules(documents(spark, enumerate(texts))), *columns
    ) == [
        (0, f"{valid_line}\n\n{prose(2)}", 1, 1, 0, True),
        (1, valid_line, 0, 0, 1, True),
        (2, valid_line, 0, 0, 1, False),
    ]


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    texts = [
        prose(0, 9),
        prose(0, 10),
        *(f"a b c d e a b c d e {prose(0, n_words)}" for n_words in (39, 40)),
    ]
    result_df = apply_rules(documents(spark, enumerate(texts)))
    assert collect_tuples(result_df, "doc_id", "base_failed", "kept") == [
        (n, n % 2 == 0, n % 2 == 1) for n in range(4)
    ]


def test_metrics_for_edge_case_rows_match_brute_force(spark):
    def compute_metrics(doc_id, text, *_):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngram_counts = Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))
        repeated_indices = {
            n + offset
            for n in range(len(words) - 4)
            if ngram_counts[tuple(words[n : n + 5])] > 1
            for offset in range(5)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        return (
            doc_id,
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_indices),
        )

    result_df = apply_rules(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    actual = collect_tuples(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert Counter(actual) == Counter(compute_metrics(*row) for row in EDGE_CASE_ROWS)
    assert collect_tuples(result_df.filter("kept"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (1,),
        (7,),
    ]
