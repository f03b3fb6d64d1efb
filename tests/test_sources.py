"""Tests for readers and writers. All file contents, including malformed lines, are synthetic."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from basketlens.sources import storage, tables
from basketlens.sources.database import read_database_table
from basketlens.sources.stages import compute_input_fingerprint, create_resumable_store
from tests.builders import table
from tests.support import rows


def make_text_lines_df(spark, **files):
    lines = [
        (file_name, line_no, line)
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return table(spark, "file_name string, line_no bigint, line_text string", lines)


def test_csv_round_trip_is_lossless_and_overwrites_only_target_table(spark, tmp_path):
    texts = [
        None,
        "",
        " padded\t",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "old\r\nbreak\r",
        "#note",
        "NULL",
        '"',
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    df = table(
        spark,
        "text string, x double, time timestamp_ntz",
        [(text, 0.1 + 0.2, timestamp) for text in texts],
    )
    (tmp_path / "bystander").write_text("stays")
    tables.write_csv(df.limit(1), str(tmp_path), "t")
    assert rows(tables.write_csv(df, str(tmp_path), "t")) == rows(df)
    assert (tmp_path / "bystander").exists()


def test_stages_are_rebuilt_only_when_incomplete(spark, tmp_path):
    store = create_resumable_store(spark, str(tmp_path))
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "part-0.parquet").write_text("cut off by a crash")
    assert rows(store("numbers", lambda: spark.range(2))) == [(0,), (1,)]
    assert rows(store("numbers", lambda: pytest.fail("built twice"))) == [(0,), (1,)]


def test_fingerprint_changes_with_files_and_parameters(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a")
    baseline = compute_input_fingerprint(spark, str(tmp_path), 1)
    assert (
        baseline
        == compute_input_fingerprint(spark, str(tmp_path), 1)
        != compute_input_fingerprint(spark, str(tmp_path), 2)
    )
    (tmp_path / "b.txt").write_text("b")
    assert baseline != compute_input_fingerprint(spark, str(tmp_path), 1)


@pytest.mark.parametrize("configured", ["hdfs:///shared", None])
def test_shared_dir_on_cluster_requires_configured_checkpoint_dir(configured):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured}
    )
    if configured:
        assert storage.get_shared_dir(cluster_session) == configured
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_shared_dir(cluster_session)


def test_jdbc_read_is_partitioned_by_id_range(spark):
    """Use a stub JDBC reader to record the options passed to each load call."""
    load_calls = []

    def fake_load(**options):
        load_calls.append(options)
        if "query" in options:
            return table(spark, "low int, high int", [(3, 90)])
        return table(spark, "OrderGroupId int", [])

    session = SimpleNamespace(read=SimpleNamespace(load=fake_load))
    orders_df = read_database_table(
        session, "jdbc:made-up", "Orders", connections=4, options={"user": "nobody"}
    )
    assert orders_df.columns == ["order_group_id"]
    expected_options = {
        "partitionColumn": "OrderGroupId",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert (
        load_calls[-1].items() >= expected_options.items()
        and load_calls[-1]["user"] == "nobody"
    )
