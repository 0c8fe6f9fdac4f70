"""Helpers for comparing job output with the result of a reference SQL query."""

import math

import duckdb
import pyarrow as pa

from tests.support.tables import COLUMNS


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``, with ``overrides`` replacing tables by name."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.7f}" for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(found) == _column_types(expected)
    row_pairs = zip(_sorted_rows(found), _sorted_rows(expected), strict=False)
    mismatches = [
        (left, right)
        for left, right in row_pairs
        if not all(map(_values_match, left, right))
    ]
    assert not mismatches[:3]
    assert len(found) == len(expected)
