"""Job entry points that run each corpus operator on the tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import importance, language_model, warc
from civicmart.llm.decontamination import LEAK_COLUMNS, with_contamination
from civicmart.llm.html_text import with_main_text
from civicmart.llm.lexicon import learn_lexicon
from civicmart.llm.line_dedup import MAX_RATIO, MIN_PAGES, drop_boilerplate
from civicmart.llm.mixing import mix
from civicmart.llm.quality_rules import apply_rules
from civicmart.llm.rows import sample_labelled_docs
from civicmart.llm.simhash import near_duplicate_groups
from civicmart.llm.tables import read_table, with_length
from civicmart.llm.toxicity import with_toxicity
from civicmart.session import scratch_folder

MAX_EXAMPLES = 50_000


def resample_by_quality(
    spark: SparkSession,
    data_dir: str,
    share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Sample the documents most similar to those labelled high quality.

    The target is the positive examples among at most ``max_examples`` labelled documents. ``share``
    defaults to the positive rate in those examples, or 1.0 if there are no labels.
    """
    docs = read_table(spark, data_dir, "documents")
    examples = sample_labelled_docs(
        docs, read_table(spark, data_dir, "labels"), "quality", max_examples
    )
    if share is None:
        share = (
            examples.agg(F.avg(F.col("label").cast("double"))).fillna(1.0).first()[0]
        )
    return importance.resample(
        docs, importance.compute_log_ratios(examples.filter("label"), docs), share, seed
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to match its weight, and put the documents in one random order.

    Without ``weights``, each source is weighted by the square root of its size.
    """
    return mix(
        read_table(spark, data_dir, "documents"), weights, epochs=epochs, seed=seed
    )


def score_fluency(
    spark: SparkSession, data_dir: str, order: int = language_model.ORDER
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained with 1/7 of the corpus held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = language_model.train_language_model(docs.filter(~held_out), order)
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        language_model.perplexity().alias("perplexity"),
    )


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Estimate each document's toxicity probability using a lexicon learned from the labels.

    A quarter of the documents are held out, and at most ``max_examples`` of the rest are used for training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    examples = sample_labelled_docs(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        "toxic",
        max_examples,
    )
    return with_toxicity(docs, learn_lexicon(examples)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "n_terms",
        "n_misspelled",
        "n_mentioned",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item and its position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = with_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged_df.select("doc_id", "contaminated", "n_items", *LEAK_COLUMNS)


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to compressed WARC files, then read them back and return a page index.

    Without ``archive_dir``, this is a trial run that writes to the shared scratch directory.
    """
    archive_dir = archive_dir or scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.page_index(warc.read_archives(spark, archive_dir))


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, the lines removed by cleaning, and whether it passes the rules."""
    return apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding navigation, ads and comments."""
    return with_length(
        with_main_text(read_table(spark, data_dir, "pages")).select(
            "page_id", "url", "text"
        )
    )


def drop_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines repeated across documents from the same site, using ``source`` as the site key."""
    docs = read_table(spark, data_dir, "documents")
    return with_length(drop_boilerplate(docs, F.col("source"), max_ratio, min_pages))


def _is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents by the CRC32 of its id, so other tools can reproduce the split. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
