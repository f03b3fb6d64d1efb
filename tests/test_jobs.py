"""End-to-end tests for the batch jobs and CLI. All input data, including the malformed records, is synthetic."""

import csv

import pytest

from basketlens import cli
from basketlens.jobs import extracts
from basketlens.schema import EXTRACT_FIELDS, MissingColumnsError
from tests.builders import make_order_lines_df, table
from tests.support import rows


def read_csv_records(directory):
    part_files = sorted(directory.glob("part-*"))
    return [
        record
        for part_file in part_files
        for record in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_empty_export_raises_without_overwriting_previous_export(spark, tmp_path):
    export = extracts.export_orders(
        make_order_lines_df(spark, [{}, {}, {"quantity": 0.0}]), str(tmp_path)
    )
    assert export.n_rows == 2 and list(
        (tmp_path / "order_extract").glob("*.snappy.parquet")
    )
    with pytest.raises(ValueError, match="nothing to export"):
        extracts.export_orders(
            make_order_lines_df(spark, [{"status": "Paid"}]), str(tmp_path)
        )
    assert export.rows.count() == 2


def test_sample_is_written_with_csv_copy_and_strata_summary(spark, tmp_path):
    outputs = extracts.sample_orders(
        make_order_lines_df(spark, [{}] * 30 + [{"status": "Shipped"}] * 10),
        str(tmp_path),
        size=8,
    )
    assert rows(outputs["sample"]) == rows(outputs["sample_csv"])
    assert rows(outputs["sample_strata"]) == [
        ("NORTH", "Completed", 30, 6, 6),
        ("NORTH", "Shipped", 10, 2, 2),
    ]


def test_extract_cleaning_reports_rejected_and_removed_rows(spark, tmp_path):
    valid_line = "1,ann,A,bolt,1,NULL,5,north,2024-03-04 12:00:00,OnHold"
    (tmp_path / "extract.csv").write_text(
        "\n".join(
            [
                ",".join(EXTRACT_FIELDS),
                valid_line,
                valid_line,
                valid_line + ",surplus",
                "2,bob",
            ]
        )
    )
    cli.main(
        [
            "clean-extracts",
            "--extract",
            str(tmp_path / "extract.csv"),
            "--output",
            str(tmp_path),
        ]
    )
    assert [
        record["market_id"] for record in read_csv_records(tmp_path / "cleaned_lines")
    ] == ["NORTH"]
    assert [
        record["line_no"] for record in read_csv_records(tmp_path / "rejected_lines")
    ] == ["4"]
    triggered_rules = {
        record["rule"]
        for record in read_csv_records(tmp_path / "cleaning_audit")
        if record["rows_removed"] == "1"
    }
    assert triggered_rules == {"missing_item", "duplicate"}
    assert (
        read_csv_records(tmp_path / "missing_values")[0]["column_name"]
        == "extended_price"
    )


def test_analysis_raises_on_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="market_id"):
        extracts.analyze_orders(
            make_order_lines_df(spark, [{}]).drop("market_id"), str(tmp_path)
        )
