"""End-to-end tests for the jobs and the pipeline on sample tables, handcrafted cases and empty input."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from civicmart.cli import build_parser, discover_jobs
from civicmart.llm import jobs
from civicmart.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from civicmart.session import materialize, run_concurrently
from civicmart.sources.inputs import table_path
from tests.compare import STATEMENTS, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.samples import read_rows

JOBS = discover_jobs(jobs)


def run_all(spark, data_dir, job_fns):
    return dict(
        run_concurrently(
            spark,
            lambda name: (name, job_fns[name](spark, data_dir).toArrow()),
            job_fns,
        )
    )


@pytest.fixture(scope="module")
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all(spark, sample_dir, JOBS)


@pytest.fixture(scope="module")
def labelled(results, sample_dir):
    """Return a function that inner-joins the named job's output to the labels on ``doc_id``."""
    labels = {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}
    return lambda name: [
        row | labels[row["doc_id"]]
        for row in results[name].to_pylist()
        if row["doc_id"] in labels
    ]


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("check_quality_rules", "text_measures"),
        ("score_fluency", "unigram_scores"),
        ("drop_repeated_lines", "drop_repeated_lines"),
        ("archive_pages", "archive_pages"),
    ],
)
def test_job_output_matches_reference_query(results, sample_dir, name, statement):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(table_path(sample_dir, table)).create_view(table)
    ids = [row["doc_id"] for row in read_rows(sample_dir, "documents")]
    connection.register(
        "held_out_ids",
        pa.table({"doc_id": [n for n in ids if zlib.crc32(b"%d" % n) % 7 == 2]}),
    )
    expected = connection.sql(STATEMENTS[statement]).to_arrow_table()
    assert_same_rows(results[name].select(expected.column_names), expected)


@pytest.mark.parametrize("name", ["resample_by_quality", "check_quality_rules"])
def test_kept_flag_agrees_with_quality_labels(labelled, name):
    agreement = Counter(row["kept"] == row["quality"] for row in labelled(name))
    assert agreement[True] > 0.95 * agreement.total()


def test_toxicity_classifier_generalizes_to_held_out_documents(labelled):
    confusion = Counter(
        (row["toxic"], row["predicted"])
        for row in labelled("score_toxicity")
        if row["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )


def test_language_model_beats_baseline_on_held_out_documents(results):
    held_out = [row for row in results["score_fluency"].to_pylist() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > 0.97 * sum(
        row["base_score"] for row in held_out
    )


def test_contamination_flags_match_normalized_substring_search(results, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(sample_dir, "documents")
    }
    flagged_ids = {
        row["doc_id"]
        for row in results["find_contamination"].to_pylist()
        if row["contaminated"]
    }
    assert (
        flagged_ids
        == {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )


def test_main_text_matches_article_on_all_sample_pages(results, sample_dir):
    def parse_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        results["extract_main_text"],
        pa.Table.from_pylist(list(map(parse_article, read_rows(sample_dir, "pages")))),
    )


def test_empty_input_returns_empty_output_with_same_schema(spark, results, tmp_path):
    sample_results = results | {"pipeline": results["mix_sources"]}
    for name, result in run_all(
        spark, write_tables(tmp_path), JOBS | {"pipeline": corpus_pipeline.run}
    ).items():
        assert_same_rows(result, sample_results[name].slice(0, 0))


@pytest.mark.parametrize(
    "job", [jobs.mix_sources, jobs.drop_repeated_lines], ids=lambda job: job.__name__
)
def test_mixing_and_line_dedup_plans_have_no_python_operators(
    spark, sample_dir, capsys, job
):
    job(spark, sample_dir).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_cli_parses_job_subcommand_and_options():
    options = build_parser(JOBS).parse_args(
        ["mix_sources", "tables", "--weights", '{"web": 2}', "--epochs", "1.5"]
    )
    assert (options.job, options.weights, options.epochs) == (
        jobs.mix_sources,
        {"web": 2},
        1.5,
    )


def test_each_pipeline_stage_transforms_previous_output(spark, tmp_path):
    footer = "Thanks for reading our little paper."
    item = prose("item", 30)
    injected_rows = [
        (10, "buy | cheap | socks | and | hats | here | now"),
        (11, f"Home | News | Shop\n{prose(11)}\n{footer}"),
        (12, f"{footer}\n{prose(11).upper()}"),
        (13, f"{prose(13)} {item}\n{footer}"),
    ]
    data_dir = write_tables(tmp_path, benchmark=[(0, item)])
    docs = documents(spark, EDGE_CASE_ROWS + injected_rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir))
        stage_outputs.append(docs.orderBy("doc_id").collect())

    *filtered, mixed = stage_outputs
    assert [[row.doc_id for row in rows] for rows in filtered] == [
        [None, 1, 1, 1, 7, 11, 12, 13],
        [None, 1, 1, 1, 7, 11, 12, 13],
        [None, 1, 1, 7, 11, 13],
        [None, 1, 1, 7, 11],
    ]
    assert all(
        tuple(row.asDict()) == DOCUMENT_COLUMNS and row.n_chars == len(row.text)
        for rows in filtered
        for row in rows
    )
    assert filtered[-1][-1].text == prose(11)
    assert set() < {row[:5] for row in mixed} <= set(map(tuple, filtered[-1]))


def test_dedup_keeps_one_intact_copy_of_heavily_duplicated_document(spark, tmp_path):
    docs = documents(
        spark, [(n, prose("copied")) for n in range(10)] + [(10, prose(10))]
    )
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.simhash_near_dedup):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert {row.doc_id: row.text for row in docs.collect()} == {
        0: prose("copied"),
        10: prose(10),
    }
