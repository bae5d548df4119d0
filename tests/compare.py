"""Helpers for comparing Spark results with DuckDB reference queries."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and any named Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}', can_have_nan = true)"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors cannot misalign the compared rows."""
    float_cols = [
        name for name in table.column_names if pa.types.is_floating(table[name].type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {
        name: pc.cast(table[name], pa.float32(), safe=False) for name in float_cols
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def to_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by all columns with nulls first."""
    return [tuple(row) for row in rows.orderBy(*rows.columns).collect()]


def plan_text(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final executed plan if ``rows`` has been collected."""
    with redirect_stdout(StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue().split("== Initial Plan ==")[0]
