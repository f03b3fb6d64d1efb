from collections import Counter
from datetime import timedelta
from hashlib import md5

from basketlens.operators import sampling
from tests.builders import NOON, make_order_lines_df
from tests.support import rows


def test_stratified_sample_meets_quotas_regardless_of_input_order(spark, tight_limits):
    markets = ["big"] * 300 + [None] * 98 + ["rare"] * 2
    population = [
        {"id": line_id, "market": market} for line_id, market in enumerate(markets)
    ]
    population += [{"id": -1, "market": "big"}] * 300
    columns = ["market_id", "line_item_id", "quota"]
    sample, reversed_input_sample = (
        rows(
            sampling.stratified_sample(
                make_order_lines_df(spark, lines), ["market_id"], 140
            ),
            *columns,
        )
        for lines in (population, population[::-1])
    )
    assert sample == reversed_input_sample
    assert Counter((market, quota) for market, _, quota in sample) == {
        ("big", 120): 120,
        (None, 19): 19,
    }
    counts_by_line_id = Counter(line_id for _, line_id, _ in sample)
    assert (
        40 <= counts_by_line_id.pop(-1) <= 80
    ), "copies are half of their stratum, and each has its own chance"
    assert set(counts_by_line_id.values()) == {1}


def test_too_tight_threshold_is_widened_and_yields_same_sample(spark, monkeypatch):
    lines_df = make_order_lines_df(
        spark, [{"market": str(i % 10)} for i in range(2000)]
    )
    sample = rows(sampling.stratified_sample(lines_df, ["market_id"], 100))
    monkeypatch.setattr(sampling, "_SAFETY_DEVIATIONS", 0)
    assert (
        rows(sampling.stratified_sample(lines_df, ["market_id"], 100)) == sample
        and len(sample) == 100
    )


def test_returns_all_rows_when_population_is_smaller_than_sample_size(spark):
    lines_df = make_order_lines_df(
        spark, [{"id": 1}, {"id": 1}, {"id": 2, "market": None}]
    )
    assert rows(
        sampling.stratified_sample(lines_df, ["market_id"], 10), *lines_df.columns
    ) == rows(lines_df)


def test_split_holds_out_first_20_percent_per_customer_in_hash_order(spark):
    n_test_by_size = {1: 0, 2: 1, 5: 1, 6: 2, 15: 3, 9000: 1800}
    lines_df = make_order_lines_df(
        spark, [{"customer": str(size)} for size in n_test_by_size for _ in range(size)]
    )
    split_rows = rows(
        sampling.split_by_customer(lines_df), "customer_id", "line_item_id", "split"
    )
    for size, n_test in n_test_by_size.items():
        customer_rows = [
            (md5(f"42:{line_id}".encode()).hexdigest(), split)
            for customer_id, line_id, split in split_rows
            if customer_id == str(size)
        ]
        assert [split for _, split in sorted(customer_rows)] == ["test"] * n_test + [
            "train"
        ] * (size - n_test)


def test_leave_last_out_holds_out_one_latest_row_breaking_ties_by_lowest_id(spark):
    lines = [
        {"id": 1, "time": None},
        {"id": 3},
        {"id": 3},
        {"id": 4},
        {"id": 2, "time": NOON - timedelta(1)},
    ]
    split_df = sampling.leave_last_out(
        make_order_lines_df(
            spark, [*lines, {"id": 9, "customer": "once", "time": None}]
        )
    )
    expected = [
        (1, "train"),
        (2, "train"),
        (3, "test"),
        (3, "train"),
        (4, "train"),
        (9, "test"),
    ]
    assert rows(split_df, "line_item_id", "split") == expected
