"""Input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.session import configure
from civicmart.sources.inputs import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the current length of ``text`` in code points."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))
