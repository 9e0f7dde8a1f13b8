"""Builders for small test corpora. All text, including any offensive or corrupted content, is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm.tables import SCHEMAS
from tests.samples import arrow_table, frame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Names that collide with operators' output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "KEY",
    "key_",
    "row",
    "count",
    "Score",
    "kept",
    "copy",
    "rate",
    "wins",
    "group",
    "site",
    "boilerplate",
    "fingerprint",
    "item_id",
    "label",
    "n_words",
    "n_lines_dropped",
    "log_weight",
    "payload",
    "a.b",
    "c`d",
)


def prose(seed: object, n_words: int = 60) -> str:
    """Generate a deterministic sentence of synthetic words."""
    rng = random.Random(str(seed))
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            for _ in range(n_words)
        ).capitalize()
        + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def document(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    return doc_id, text, "en", source, text if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with up to three partitions from ``(doc_id, text[, source])`` tuples."""
    return frame(
        spark, SCHEMAS["documents"], [document(*row) for row in rows]
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (1, prose("same id")),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (None, prose("no id")),
    (None, None, None),
    (-5, "One"),
    (2**62, "ÉCOLE École nbsp   İ 😀 \x00 ß\x1c\x85 #*$%&|<>"),
    (6, "a b c d e a b c d e a\nx y\n\nx y\nx y \nA B C D E", None),
    (7, prose("long", 80_000)),
]
