"""Shared test helpers for locating sample data and comparing results."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def get_sample_data_dir(name: str) -> str:
    """Return the directory containing the tables of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    return pa.table(connect_duckdb(data_dir).sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by exact columns first, then by rounded doubles, so floating-point noise does not affect the order."""
    double_columns = [
        field.name for field in table.schema if field.type == pa.float64()
    ]
    exact_columns = [
        field.name
        for field in table.schema
        if field.name not in double_columns and not field.type.num_fields
    ]
    sort_keys = {name: table[name] for name in exact_columns} | {
        name: pc.round(table[name], 6) for name in double_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        _sort_rows(side.toArrow() if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type or actual_col.type.num_fields
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if actual_col.type == pa.float64():
            is_close = np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
            is_equal = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_top_k(
    scores: np.ndarray, k: int, allowed: np.ndarray
) -> list[tuple[int, int, int, float]]:
    """Return ``(row, rank, column, score)`` for each row's top ``k`` allowed cells; the lowest column wins ties."""
    top_k = []
    for row, row_scores in enumerate(scores):
        ranked = sorted(
            np.flatnonzero(allowed[row]),
            key=lambda column: (-round(row_scores[column], 9), column),
        )
        top_k += [
            (row, rank, int(column), float(row_scores[column]))
            for rank, column in enumerate(ranked[:k], 1)
        ]
    return top_k


def assert_same_ranking(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the tuples match in order, comparing the last field (the score) with a tolerance."""
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], atol=1e-9
    )


def cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity of the rows; all-zero rows have similarity 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    return unit_vectors @ unit_vectors.T
