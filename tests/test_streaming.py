"""Streaming output must match the batch result across restarts, failures and replayed micro-batches."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from basketlens.operators.cleaning import filter_purchases
from basketlens.operators.interactions import interaction_scores
from basketlens.streaming import orders
from basketlens.streaming.dumps import DumpIngest
from basketlens.streaming.sinks import UpsertTable
from tests.builders import (
    NOON,
    to_dump_lines,
    make_dump_text,
    make_order_lines_table,
    make_order_lines_df,
    table,
)
from tests.support import assert_same_rows, rows

FIRST_DAY, LAST_DAY, LATER = (NOON + timedelta(days) for days in (0, 29, 30))
INPUT_BATCHES = [
    [
        {"id": 1, "item": "A", "time": LAST_DAY},
        {"id": 2, "item": "B", "time": LATER, "order": 2},
        {
            "id": 3,
            "customer": "bob",
            "item": "C",
            "time": None,
            "order": None,
            "amount": None,
        },
    ],
    [{"id": 9, "status": "Cancelled"}],
    [
        {"id": 1, "item": "A", "time": LAST_DAY},
        *(
            {
                "id": line_id,
                "item": "late",
                "time": FIRST_DAY,
                "order": 2,
                "quantity": 5.0,
            }
            for line_id in (4, 5, 6)
        ),
    ],
]


def inject_failure_before_commit(job):
    """Make the next batch fail between its write and its commit, so that a restart replays it."""
    original_store = job.store

    def store_then_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_then_fail
    return job


@pytest.fixture
def follow(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()

    def process_available(job):
        job.start(
            orders.read_order_stream(spark, str(input_dir), files_per_batch=1)
        ).awaitTermination()
        return job.read()

    def run_with_replay(job_class):
        for i in (0, 1):
            pq.write_table(
                make_order_lines_table(INPUT_BATCHES[i]), input_dir / f"{i}.parquet"
            )
        process_available(job_class(spark, output_dir))
        pq.write_table(
            make_order_lines_table(INPUT_BATCHES[2]), input_dir / "2.parquet"
        )
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            process_available(
                inject_failure_before_commit(job_class(spark, output_dir))
            )
        return process_available(job_class(spark, output_dir))

    return run_with_replay


def test_monthly_sales_deduplicate_redelivered_lines(follow):
    assert rows(follow(orders.MonthlySales)) == [
        ("2024-03", 3, 30.0),
        ("2024-04", 2, 20.0),
    ]


def test_interactions_match_batch_result(spark, follow):
    lines_df = make_order_lines_df(
        spark, [line for batch in INPUT_BATCHES for line in batch]
    )
    assert_same_rows(
        follow(orders.Interactions), interaction_scores(filter_purchases(lines_df))
    )


def test_late_data_updates_trending_items_within_30_day_window(follow):
    assert rows(follow(orders.TrendingItems)) == [
        (FIRST_DAY.date(), 1, "late", 15.0),
        (LAST_DAY.date(), 1, "late", 15.0),
        (LAST_DAY.date(), 2, "A", 2.0),
        (LATER.date(), 1, "A", 2.0),
        (LATER.date(), 2, "B", 1.0),
    ]


def test_profiles_count_distinct_orders_and_keep_five_items(follow):
    assert rows(follow(orders.CustomerProfiles)) == [
        ("ann", LATER, 2, 60.0, ["late", "late", "A", "A", "B"]),
        ("bob", None, 0, 0.0, ["C"]),
    ]


def test_each_dump_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    job = DumpIngest(spark, output_dir)
    assert job.read().isEmpty()
    (input_dir / "a.csv").write_text(
        make_dump_text(to_dump_lines([{"id": 1}, {"id": 1}]))
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_failure_before_commit(DumpIngest(spark, output_dir)).start(
            str(input_dir)
        ).awaitTermination()
    (input_dir / "b.csv").write_text(
        make_dump_text(to_dump_lines([{"id": 2}]), width=33)
    )
    os.utime(input_dir / "b.csv", (10**9, 10**9))
    job.start(str(input_dir)).awaitTermination()
    assert rows(job.read(), "file_name", "line_item_id") == [
        ("a.csv", "1"),
        ("a.csv", "1"),
        ("b.csv", "2"),
    ]


def test_upsert_handles_snapshots_replays_and_partial_writes(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_interval=2)
    batches = [[("a", 0), ("b", 0)], [("a", 1)], [("b", 2), ("c", 2)]]
    for batch_id in (0, 1, 1, 2):
        upsert_table.upsert(
            table(spark, "key string, value int", batches[batch_id]), batch_id
        )
    (tmp_path / "batch-3").mkdir()
    (tmp_path / "batch-3" / "part-0.parquet").write_text("cut off by a made-up crash")
    assert (tmp_path / "snapshot-1" / "_SUCCESS").exists()
    assert rows(upsert_table.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert rows(upsert_table.read(before=1)) == [("a", 0), ("b", 0)]


def test_read_by_keys_prunes_unrelated_partitions(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["key"], snapshot_interval=2, part=col("key") % 3
    )
    for batch_id in range(3):
        upsert_table.upsert(
            table(
                spark,
                "key int, value int",
                [(key, batch_id) for key in range(3 * batch_id, 9)],
            ),
            batch_id,
        )
    for unrelated_file in [
        *tmp_path.glob("snapshot-1/part=0/*.parquet"),
        *tmp_path.glob("batch-0/*.parquet"),
    ]:
        unrelated_file.write_text("made-up damage")
    assert rows(upsert_table.read(3, table(spark, "key int", [[1], [5], [7]]))) == [
        (1, 0),
        (5, 1),
        (7, 2),
    ]
