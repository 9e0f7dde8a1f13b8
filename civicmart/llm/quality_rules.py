"""Filter out low-quality lines and reject documents that lose too much text.

Filtering lines first preserves a good article below a navigation menu, which a document-level rule
would discard. All processing is map-side, with no shuffle.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.rows import batch_measure, with_text_metrics

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that mark a short line as a legal or technical notice.
NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)

_LINE_DROP_REASONS = ("navigation", "boilerplate", "punctuation")
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_SEPARATORS = "|»›•·"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_navigation_lines bigint, n_boilerplate_lines bigint, n_punctuation_lines bigint, lost_share double, text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_words_per_menu_entry: int = 3
    notice_phrases: tuple[str, ...] = NOTICE_PHRASES
    max_notice_words: int = 25
    max_marks_per_word: float = 0.5

    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def fault(self, line: str, n_words: int) -> str | None:
        """Return the first rule that a non-blank line violates, or None if it passes.

        ``navigation`` matches link labels and menus of short entries, and ``boilerplate`` matches short
        notices. ``punctuation`` matches lines with too many symbols and exclamation marks, or with more
        than half of their characters outside a terminated sentence.
        """
        normalized = line.strip().lower()
        n_separators = sum(map(normalized.count, _SEPARATORS))
        is_menu = (
            n_separators >= 2
            and n_words - n_separators
            <= self.max_words_per_menu_entry * (n_separators + 1)
        )
        if is_menu or normalized in self.navigation_labels:
            return "navigation"
        if n_words <= self.max_notice_words and any(
            phrase in normalized for phrase in self.notice_phrases
        ):
            return "boilerplate"
        n_marks = sum(map(normalized.count, _SYMBOLS + "!"))
        last_sentence_end = max(map(normalized.rfind, _SENTENCE_TERMINATORS)) + 1
        if n_marks > max(
            1, self.max_marks_per_word * n_words
        ) or 2 * last_sentence_end < len(normalized):
            return "punctuation"
        return None


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove failing lines from ``text`` and add quality metrics and a ``kept`` flag.

    Words are split on ASCII whitespace. These metrics describe the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 5-gram). ``base_failed`` flags too few words or too
    many repeated words. The remaining metrics are the number of lines removed by each rule and the
    fraction of characters removed (``lost_share``). A document exactly at a threshold is kept. Blank
    lines are preserved, and null or empty text is rejected for having no words.
    """
    compute_metrics = batch_measure(
        lambda text: _compute_text_metrics(text) | _clean_text(text, rules)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_text_metrics(docs, "text", compute_metrics, _METRICS_SCHEMA)
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share),
        )
    )


def _clean_text(text: str, rules: QualityRules) -> dict:
    kept_lines = []
    drop_counts = Counter()
    dropped_chars = 0
    for line in text.split("\n"):
        n_words = len(line.encode().split())
        if reason := n_words and rules.fault(line, n_words):
            drop_counts[reason] += 1
            dropped_chars += len(line)
        else:
            kept_lines.append(line)
    metrics = {
        f"n_{reason}_lines": drop_counts[reason] for reason in _LINE_DROP_REASONS
    }
    return metrics | {
        "lost_share": dropped_chars / max(1, dropped_chars + sum(map(len, kept_lines))),
        "text": "\n".join(kept_lines),
    }


def _compute_text_metrics(text: str) -> dict:
    # Unlike str.split, bytes.split only splits on ASCII whitespace.
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(_WINDOW_WORDS)), strict=False)
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = covered_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + _WINDOW_WORDS - max(start, covered_end)
            covered_end = start + _WINDOW_WORDS
    return n_covered
