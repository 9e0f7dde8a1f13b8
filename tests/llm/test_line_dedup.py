"""Tests for boilerplate removal based on per-site line frequency."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicmart.llm.line_dedup import drop_boilerplate, extract_host
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    with_conflicting_columns,
)
from tests.samples import frame, collect_tuples


def brute_force_line_dedup(rows, max_ratio, min_pages, count_copies):
    def strip_line(line):
        return line.strip(" \t\r\x0b\x0c")

    def distinct_lines(text):
        return (
            ()
            if text is None
            else tuple(dict.fromkeys(map(strip_line, text.split("\n"))))
        )

    pages = [(site, distinct_lines(text)) for _, text, _, site, _ in rows]
    pages = pages if count_copies else set(pages)
    site_sizes = Counter(site for site, _ in pages)
    doc_freq = Counter((site, line) for site, lines in pages for line in lines)
    boilerplate = {
        key
        for key, freq in doc_freq.items()
        if key[1] and freq >= min_pages and freq / site_sizes[key[0]] > max_ratio
    }
    for doc_id, text, _, site, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if (site, strip_line(line)) not in boilerplate
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def test_drops_line_only_on_sites_where_it_exceeds_max_ratio(spark):
    pages = {
        "https://www.Shop.example/1": "Menu\nSocks\n\nMenu\nHalf",
        "https://shop.example/2": " Menu\r\nHalf",
        "http://shop.example:8080/3": "Menu",
        "https://shop.example/4": "Once\nOnce\nOnce",
        "https://blog.example/": "Menu",
    }
    df = frame(spark, "url string, text string", pages.items())
    cleaned = dict(
        collect_tuples(
            drop_boilerplate(df, extract_host("url"), max_ratio=0.5, min_pages=2),
            "url",
            "text",
        )
    )
    assert [cleaned[url] for url in pages] == [
        "Socks\n\nHalf",
        "Half",
        "",
        "Once\nOnce\nOnce",
        "Menu",
    ]


@pytest.mark.parametrize(("count_copies", "left"), [(True, ""), (False, "Story")])
def test_duplicated_page_keeps_content_only_when_copies_count_once(
    spark, count_copies, left
):
    rows = [(n, "Story\nFooter") for n in range(20)] + [
        (n, f"Note {n}\nFooter") for n in range(20, 24)
    ]
    cleaned = drop_boilerplate(
        documents(spark, rows), F.col("source"), count_copies=count_copies
    )
    assert Counter(row.text for row in cleaned.collect()) == {left: 20} | {
        f"Note {n}": 1 for n in range(20, 24)
    }


@pytest.mark.parametrize("count_copies", [True, False])
def test_random_and_edge_case_pages_match_brute_force(spark, count_copies):
    rng = random.Random(0)
    long_text = "\n".join(map(str, range(30_000)))
    rows = EDGE_CASE_ROWS + [(n, long_text, "mirror") for n in range(10, 13)]
    for n in range(100, 400):
        lines = (
            rng.choice(["", " "]) + f"line {int(rng.paretovariate(0.4))}"
            for _ in range(rng.randrange(8))
        )
        rows.append(
            (n, "\n".join(lines), rng.choice(["hot", "hot", "hot", "a", "b", None]))
        )
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned = drop_boilerplate(docs, F.col("source"), 0.05, 3, count_copies).collect()
    expected = Counter(
        brute_force_line_dedup([document(*row) for row in rows], 0.05, 3, count_copies)
    )
    assert (
        Counter((row.doc_id, row.text, row.n_lines_dropped) for row in cleaned)
        == expected
    )
    assert {(row.boilerplate, row.site, row.KEY, row["c`d"]) for row in cleaned} == {
        ("extra",) * 4
    }
