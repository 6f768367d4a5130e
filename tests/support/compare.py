"""Helpers for comparing results regardless of row order."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS
from tieout.definitions import build_definition_sql


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns or df.columns))
    return sorted((tuple(row.values()) for row in rows), key=_nulls_last_key)


def report_path(out_dir: str, name: str, business_id: int = 1) -> Path:
    """Return the output path of a business's April 2022 report."""
    return Path(out_dir, name, f"business_id={business_id}/tax_period=2022-04-01.txt")


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.register(
                table, dataset(f"{data_dir}/{table}.parquet").to_table()
            )
        return connection.sql(build_definition_sql(name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same rows, duplicate counts, column names and column order."""
    actual, expected = (_count_rows(rows) for rows in (actual, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def _count_rows(rows: DataFrame | list[dict]) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, _to_hashable(value)) for name, value in row.items())
        for row in rows
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row]
