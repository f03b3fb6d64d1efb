"""Builders for small test tables and files. All ids, names and malformed values are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlens.schema import DUMP_FIELDS

NOON = datetime(2024, 3, 4, 12)

LINE_SCHEMA = pa.schema(
    {
        "line_item_id": pa.int64(),
        "order_group_id": pa.int64(),
        "customer_id": pa.string(),
        "catalog_entry_id": pa.string(),
        "product_name": pa.string(),
        "quantity": pa.float64(),
        "placed_price": pa.float64(),
        "extended_price": pa.float64(),
        "line_item_ordering": pa.timestamp("us"),
        "order_status": pa.string(),
        "market_id": pa.string(),
    }
)
# Default values for the columns after the line id, keyed by short alias in schema order.
DEFAULT_LINE = {
    "order": 1,
    "customer": "ann",
    "item": "A",
    "name": "red bolt",
    "quantity": 1.0,
    "price": 10.0,
    "amount": 10.0,
    "time": NOON,
    "status": "Completed",
    "market": "NORTH",
}
# Covers nulls, empty strings, Unicode and special characters, a refund, a timestamp in a DST gap, and duplicates.
EDGE_CASE_LINES = [
    dict.fromkeys(DEFAULT_LINE),
    {
        "customer": "no orders",
        "order": None,
        "time": None,
        "amount": None,
        "market": None,
    },
    {
        "customer": "no orders",
        "order": None,
        "time": None,
        "item": "unpriced",
        "price": None,
        "name": None,
    },
    {"customer": "", "item": "", "name": "", "market": ""},
    {
        "customer": "\U0001f33f",
        "item": "\uffee",
        "name": "\u3000the of\xa0",
        "market": "\tnorth ",
    },
    {
        "customer": "\uffee",
        "item": "\U0001f33f",
        "name": 'two\nlines, "quoted" \\',
        "price": 1000.0,
    },
    {"customer": "refunder", "quantity": -5.0, "amount": -1.0},
    {"customer": "night owl", "time": datetime(2024, 3, 10, 2, 30)},
    *[{"id": -1, "customer": "copier"}] * 7,
]


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_order_lines_table(lines: Sequence[Mapping], first_id: int = 1) -> pa.Table:
    """Build an Arrow table of order lines from ``DEFAULT_LINE`` overrides. Ids are sequential unless ``id`` is set."""
    rows = (
        [
            line.get("id", line_id),
            *(line.get(name, default) for name, default in DEFAULT_LINE.items()),
        ]
        for line_id, line in enumerate(lines, first_id)
    )
    return pa.Table.from_pylist(
        [dict(zip(LINE_SCHEMA.names, row)) for row in rows], LINE_SCHEMA
    )


def make_order_lines_df(spark: SparkSession, lines: Sequence[Mapping]) -> DataFrame:
    """Return the result of ``make_order_lines_table`` as a DataFrame."""
    arrow_to_spark_types = {"int64": "bigint", "timestamp[us]": "timestamp_ntz"}
    schema = ", ".join(
        f"{field.name} {arrow_to_spark_types.get(str(field.type), field.type)}"
        for field in LINE_SCHEMA
    )
    return spark.createDataFrame(make_order_lines_table(lines), schema)


def make_entries_df(
    spark: SparkSession, matrix: np.ndarray, names: str = "id feature weight"
) -> DataFrame:
    """Return the non-zero entries of a matrix in coordinate (COO) format: row index, column index and value."""
    row_idx, col_idx = np.nonzero(matrix)
    return spark.createDataFrame(
        pa.table(
            [row_idx, col_idx, matrix[row_idx, col_idx].astype(float)], names.split()
        )
    )


def make_vectors_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return the rows of a matrix as an ``(id, vector)`` DataFrame."""
    return table(
        spark, "id bigint, vector array<double>", list(enumerate(matrix.tolist()))
    )


def make_skewed_matrix(seed: int, n_rows: int = 90, n_columns: int = 70) -> np.ndarray:
    """Build a sparse matrix of search edge cases: hot columns, a dense row, duplicate rows, ties and an empty row."""
    rng = np.random.default_rng(seed)
    density = np.append([0.9, 0.5, 0.3, 0.2], np.full(n_columns - 4, 0.025))
    matrix = (rng.random((n_rows, n_columns)) < density) * rng.integers(
        1, 4, (n_rows, n_columns)
    )
    matrix[0] = rng.integers(1, 4, n_columns)
    matrix[1] = 0
    matrix[5:60:4] = 0
    matrix[5:60:4, 0] = 2
    matrix[62:70] = matrix[61]
    return matrix.astype(float)


def make_clustered_order_lines(seed: int, n_customers: int = 120) -> list[dict]:
    """Generate order lines in which each customer buys from only one of six product ranges."""
    rng = np.random.default_rng(seed)
    return [
        {
            "order": customer * 10 + day,
            "customer": f"c{customer:03}",
            "item": f"i{customer % 6}_{item}",
            "name": f"range{customer % 6} model{item}",
            "quantity": float(rng.integers(1, 5)),
            "price": 5.0 + item,
            "time": NOON + timedelta(days=day),
        }
        for customer in range(n_customers)
        for day, item in enumerate(rng.choice(12, 7, replace=False))
    ]


def make_dump_text(lines: Sequence[Mapping[str, str]], width: int = 40) -> str:
    """Render a fixed-width dump with a header and a separator row. Missing fields are written as NULL."""
    data_rows = ([line.get(field, "NULL") for field in DUMP_FIELDS] for line in lines)
    rows = [DUMP_FIELDS, ["-" * width] * len(DUMP_FIELDS), *data_rows]
    return "".join(" ".join(value.ljust(width) for value in row) + "\n" for row in rows)


def to_dump_lines(lines: Sequence[Mapping]) -> list[dict[str, str]]:
    """Convert the rows built by ``make_order_lines_table`` to dump fields."""
    return [
        {
            "OrderGroupId CustomerId": f"{line['order_group_id']} {line['customer_id'] or 'NULL'}",
            "MarketId LineItemId": f"{line['market_id']} {line['line_item_id']}",
            "OrderStatus": line["order_status"],
            "CatalogEntryId": line["catalog_entry_id"] or "NULL",
            "ProductName": line["product_name"],
            "Quantity": str(line["quantity"]),
            "PlacedPrice": str(line["placed_price"]),
            "ExtendedPrice": str(line["extended_price"]),
            "LineItemOrdering": str(line["line_item_ordering"]),
        }
        for line in make_order_lines_table(lines).to_pylist()
    ]
