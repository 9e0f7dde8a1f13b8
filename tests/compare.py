"""Compare a job's output with a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from civicmart import cross_check

STATEMENTS = cross_check.load_statements()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def expected(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query against the input tables in ``data_dir``."""
    return connect(data_dir).sql(STATEMENTS[name]).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual, reference = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, reference)
    )
    assert _column_types(actual) == _column_types(reference)
    for got, want in zip(_sorted_rows(actual), _sorted_rows(reference), strict=False):
        assert all(map(_values_match, got.values(), want.values())), f"{got} != {want}"
    assert actual.num_rows == reference.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-8, abs_tol=1e-8)
    return got == want
