"""Check reports, features and review recommenders against hand-computed values on a small synthetic dataset."""

import math
from datetime import datetime
from hashlib import md5

import numpy as np
import pytest
from pytest import approx

from basketlens.jobs import extracts
from basketlens.operators import features, interactions, products, sampling, text
from basketlens.recommenders import hybrid
from tests.builders import make_entries_df, make_order_lines_df, table
from tests.support import rows

MONDAY = datetime(2024, 3, 4, 12)
SATURDAY = datetime(2024, 4, 6, 9)
NEXT_YEAR = datetime(2025, 3, 4, 12)
_FIELDS = (
    "order",
    "customer",
    "item",
    "name",
    "quantity",
    "price",
    "amount",
    "time",
    "market",
)
LINES = [
    dict(zip(_FIELDS, line))
    for line in [
        (1, "ann", "A", "bolt", 1.0, 10.0, 10.0, MONDAY, "NORTH"),
        (1, "ann", "B", "nut", 3.0, 60.0, 180.0, MONDAY, " north"),
        (2, "ann", "A", " bolt", 3.0, 20.0, 60.0, SATURDAY, "NORTH"),
        (3, "bob", "A", "bolt", 3.0, 60.0, 180.0, NEXT_YEAR, "SOUTH"),
    ]
]
EXPECTED_CUSTOMER_METRICS = [
    ("ann", 2, 2, 7, 250, MONDAY, SATURDAY, 125),
    ("bob", 1, 1, 3, 180, NEXT_YEAR, NEXT_YEAR, 180),
]
EXPECTED_PRODUCT_METRICS = [
    ("A", "bolt", 2, 3, 7, 30, approx(700**0.5), 250, 7 / 3),
    ("B", "nut", 1, 1, 3, 60, None, 180, 3),
]
EXPECTED_MARKET_METRICS = [
    ("NORTH", 1, 2, 250, 7, 125, 1, 2),
    ("SOUTH", 1, 1, 180, 3, 180, 2, 1),
]
EXPECTED_TEMPORAL_PROFILE = [
    *[("date", "2024-03-04", 2), ("date", "2024-04-06", 1), ("date", "2025-03-04", 1)],
    *[("month", "2024-03", 2), ("month", "2024-04", 1), ("month", "2025-03", 1)],
    *[
        ("weekday", "0", 2),
        ("weekday", "1", 1),
        ("weekday", "5", 1),
        ("weekend", "0", 3),
        ("weekend", "1", 1),
    ],
    *[("year", "2024", 3), ("year", "2025", 1)],
]


@pytest.fixture
def lines(spark):
    return make_order_lines_df(spark, LINES)


def test_analyze_orders_writes_all_reports(lines, tmp_path):
    reports = {
        name: rows(report_df)
        for name, report_df in extracts.analyze_orders(lines, str(tmp_path)).items()
    }
    assert {path.parent.name for path in tmp_path.glob("*/_SUCCESS")} == reports.keys()
    correlations = {row[:3]: row[3:] for row in reports.pop("correlation_matrices")}
    assert len(correlations) == 4 * 4 + 5 * 5
    assert correlations["line", "quantity", "placed_price"] == (
        4,
        approx(55 / (3 * 2075) ** 0.5),
    )
    summary_stats = [row[:4] for row in reports.pop("price_quantity_stats")]
    assert summary_stats == [("placed_price", 4, 37.5, 40), ("quantity", 4, 2.5, 3)]
    assert reports == {
        "customer_metrics": EXPECTED_CUSTOMER_METRICS,
        "repeat_customer_mix": [("active", 1, 0.5), ("one_time", 1, 0.5)],
        "recency_buckets": [
            ("R1", 1, 0.5),
            ("R2", 0, 0),
            ("R3", 0, 0),
            ("R4", 0, 0),
            ("R5", 1, 0.5),
        ],
        "product_metrics": EXPECTED_PRODUCT_METRICS,
        "market_metrics": EXPECTED_MARKET_METRICS,
        "temporal_profile": EXPECTED_TEMPORAL_PROFILE,
        "activity_summary": [(MONDAY, NEXT_YEAR, 3, 3, 4 / 3)],
        "key_figures": [(4, 2, 2, 3, 430, 215, 1.5, 0)],
    }


def test_clean_orders_writes_audit_table(spark, tmp_path):
    dirty_lines = [
        *LINES,
        LINES[0],
        {"status": "Paid"},
        {"price": -1.0},
        {"quantity": 500.0},
    ]
    outputs = extracts.clean_orders(
        make_order_lines_df(spark, dirty_lines), str(tmp_path)
    )
    audit = rows(
        outputs["cleaning_audit"].filter("rows_removed > 0"),
        "step",
        "rule",
        "rows_in",
        "rows_out",
        "cutoff",
    )
    assert [row[2:] for row in audit] == [
        (8, 7, None),
        (7, 6, None),
        (6, 5, approx(3 + 0.95 * 497)),
        (5, 4, None),
    ]
    assert audit[-1][1] == "duplicate" and outputs["cleaned_lines"].count() == 4


def test_line_features_and_history(lines):
    columns = [
        "line_item_id",
        "implicit_rating",
        "price_category",
        "customer_segment",
        "product_popularity",
    ]
    assert rows(features.add_line_features(lines), *columns) == [
        (1, 0, "low", "active", 2),
        (2, 1, "medium", "active", 1),
        (3, 1, "low", "active", 2),
        (4, 1, "medium", "one_time", 2),
    ]
    assert rows(hybrid.get_recent_history(lines, 2)) == [
        ("ann", 1, 2, "B"),
        ("ann", 2, 3, "A"),
        ("bob", 1, 4, "A"),
    ]


def test_matrix_preview_zero_fills_and_omits_top_ids_with_no_entries_in_submatrix(
    spark,
):
    matrix = np.array([[6, 5, 0, 0, 0], [0, 0, 3, 3, 3], [0, 4, 0, 0, 0]])
    preview_df = interactions.matrix_preview(
        make_entries_df(spark, matrix, "customer_id catalog_entry_id score"), 2
    )
    assert rows(preview_df) == [(0, 0, 1, 2, 6), (0, 1, 1, 1, 5)]
    preview_df = interactions.matrix_preview(
        make_entries_df(spark, matrix[::2], "customer_id catalog_entry_id score"), 2
    )
    assert rows(preview_df)[2:] == [(1, 0, 2, 2, 0), (1, 1, 2, 1, 4)]


def test_split_cells_assigns_test_set_by_id_hash(spark):
    split_rows = rows(
        sampling.split_cells(
            make_entries_df(
                spark, np.ones((20, 20)), "customer_id catalog_entry_id weight"
            )
        )
    )
    hash_fractions = [
        int(md5(f"42:{customer}:{item}".encode()).hexdigest()[:8], 16) / 2**32
        for customer, item, *_ in split_rows
    ]
    assert [split == "test" for *_, split in split_rows] == [
        fraction < 0.2 for fraction in hash_fractions
    ] and len(split_rows) == 400
