from datetime import datetime

import pytest

from basketlens.operators import cleaning
from basketlens.schema import SOLD_STATUSES, MissingColumnsError
from tests.builders import make_order_lines_df, table
from tests.support import rows


def test_merged_columns_are_split_on_first_whitespace(spark):
    merged_df = table(spark, "`A B` string", [["1 \t x y"], ["2"], [None]])
    assert rows(cleaning.split_merged_columns(merged_df, ["A B"]), "A", "B") == [
        (None, None),
        ("1", "x y"),
        ("2", None),
    ]


def test_drops_separator_rows_and_keeps_null_ids(spark):
    ids_df = table(spark, "order_group_id string", [["----"], ["-7"], ["7"], [None]])
    assert rows(cleaning.drop_separator_rows(ids_df)) == [(None,), ("7",)]


def test_columns_are_selected_and_renamed(spark):
    raw_df = table(spark, "OrderId int, `Product Name` int, Other int", [])
    renamed_df = cleaning.standardize_columns(
        raw_df, ["OrderId", "Product Name"], {"Product Name": "name", "Absent": "x"}
    )
    assert renamed_df.columns == ["order_id", "name"]


def test_coercion_skips_missing_columns_and_converts_nan_to_null(spark):
    raw_df = table(spark, "a string, b double, c int", [("1e1", float("nan"), 3)])
    assert rows(cleaning.coerce_timestamp(cleaning.coerce_numeric(raw_df, "abcd"))) == [
        (10.0, None, 3.0)
    ]


def test_defaults_fill_only_nulls(spark):
    lines_df = make_order_lines_df(
        spark,
        [
            {
                "customer": None,
                "name": "",
                "quantity": None,
                "time": None,
                "market": None,
            }
        ],
    )
    columns = [
        "customer_id",
        "product_name",
        "quantity",
        "line_item_ordering",
        "market_id",
    ]
    filled_rows = rows(cleaning.fill_defaults(lines_df), *columns)
    assert filled_rows == [("0", "", 0.0, datetime(1970, 1, 1), None)]


def test_price_cutoff_is_computed_after_quantity_filter(spark):
    lines_df = make_order_lines_df(
        spark,
        [
            {"status": "completed"},
            {"customer": None, "item": None},
            {"item": None},
            {"quantity": None},
            {"price": None},
            {"quantity": 0.0},
            {"item": "bulk", "quantity": 100.0, "price": 900.0},
            {"item": "dear", "price": 110.0},
            {"order": None, "price": 0.0, "name": " first\t", "market": " north"},
            {"order": None, "name": "second"},
        ],
    )
    rules = cleaning.fit_cleaning_rules(lines_df, SOLD_STATUSES)
    assert [rule.cutoff for rule in rules[-2:]] == pytest.approx([97.03, 108.0])
    audit_rows = rows(
        cleaning.cleaning_audit(lines_df, rules),
        "step",
        "rows_in",
        "rows_removed",
        "rows_out",
    )
    assert audit_rows == [(step, 11 - step, 1, 10 - step) for step in range(1, 10)]
    cleaned_df = cleaning.apply_cleaning_rules(lines_df, rules)
    assert rows(
        cleaned_df, "line_item_id", "product_name", "market_id", "order_dayofweek"
    ) == [(9, "first", "NORTH", 0)]


def test_cleaning_raises_on_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="placed_price"):
        cleaning.clean_lines(make_order_lines_df(spark, [{}]).drop("placed_price"))
