"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return only the ``documents`` columns, with ``n_chars`` matching the current text.
The first stage drops null and empty texts, and the third drops duplicate rows. A null ID, language
or source is passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm.decontamination import drop_contaminated
from civicmart.llm.line_dedup import drop_boilerplate
from civicmart.llm.mixing import mix
from civicmart.llm.quality_rules import apply_rules
from civicmart.llm.simhash import drop_near_duplicates
from civicmart.llm.tables import DOCUMENT_COLUMNS, read_table, with_length
from civicmart.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are too short, too repetitive or mostly low quality."""
    return with_length(apply_rules(docs).filter("kept")).select(*DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source. Documents are retained even if left empty.

    Duplicates count as one page, so a heavily duplicated text reaches the next stage, which keeps one copy.
    """
    return with_length(
        drop_boilerplate(docs, F.col("source"), count_copies=False)
    ).select(*DOCUMENT_COLUMNS)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight each source by the square root of its size, then shuffle. Adds ``copy`` and ``shuffle_key``."""
    return mix(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
