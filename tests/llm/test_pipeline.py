"""End-to-end tests for the corpus pipeline, from documents to tokens. The low-quality texts are synthetic."""

from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from basketlens.llm.piece_encoding import read_model
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import rows


def _write_tables(spark, data_dir, doc_rows, labels, items):
    docs_df = make_documents_df(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = {
        doc_id: make_random_text(100 + doc_id, 120, 300) for doc_id in range(60)
    }
    low_quality_texts = {
        doc_id: make_random_text(doc_id, 120, 300).replace(" ", "$$$ ")
        for doc_id in range(60, 80)
    }
    item = make_random_text(900, 25, 300)
    unique_line = make_random_text(901, 100, 300)
    overlapping_texts = {
        80: f"{clean_texts[0]}\n{unique_line}",
        81: clean_texts[1],
        82: clean_texts[2].replace(" ", "  "),
        83: f"{make_random_text(902, 90, 300)} {item}",
    }
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(75)]
    docs_df = _write_tables(
        spark,
        tmp_path,
        [
            *(clean_texts | low_quality_texts | overlapping_texts).items(),
            *make_edge_case_rows(),
        ],
        labels,
        [(0, item)],
    )

    tokens_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).filter("doc_id BETWEEN 0 AND 99")
    remaining_ids = set(clean_texts | low_quality_texts | overlapping_texts)
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, (set(low_quality_texts), {81}, {82}, {83})
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / "out" / stage_name)),
            remaining_ids - removed_ids,
        )
        assert (
            stage_df.dtypes == docs_df.dtypes
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        assert {
            doc_id
            for (doc_id,) in rows(stage_df.filter("doc_id BETWEEN 0 AND 99"), "doc_id")
        } == remaining_ids
    encode = SentencePieceProcessor(model_proto=read_model()).encode
    expected = [
        (doc_id, encode(text), True)
        for doc_id, text in (clean_texts | {80: unique_line}).items()
    ]
    assert rows(tokens_df, "doc_id", "token_ids", "round_trip") == expected


def test_detects_benchmark_item_after_line_dedup_removes_its_inner_lines(
    spark, tmp_path
):
    first_line = make_random_text(900, 9)
    last_line = make_random_text(901, 4)
    item = "\n".join(
        [first_line, make_random_text(902, 30), make_random_text(903, 30), last_line]
    )
    contaminated_rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, 60)} {item} {make_random_text(10 + doc_id, 60)}",
        )
        for doc_id in range(2)
    ]
    _write_tables(
        spark,
        tmp_path,
        [*contaminated_rows, (2, make_random_text(2, 120))],
        [],
        [(0, item)],
    )

    tokens_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    deduplicated_texts = dict(
        rows(
            spark.read.parquet(str(tmp_path / "out" / "simhash_near_dedup")),
            "doc_id",
            "text",
        )
    )
    assert (
        item in deduplicated_texts[0]
        and f"{first_line}\n{last_line}" in deduplicated_texts[1]
    )
    assert rows(tokens_df, "doc_id") == [(2,)]


def test_empty_tables(spark, tmp_path):
    _write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
