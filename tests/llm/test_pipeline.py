import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from farelake.llm.__main__ import JOBS, main
from farelake.llm.token_shards import TokenShards
from farelake.storage.files import exists
from farelake.storage.scratch import materialize, new_folder_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    COLUMNS,
    documents,
    make_document_rows,
    prose,
    replace_words,
    with_edge_case_rows,
)
from tests.shuffles import collect_shuffle_metrics

BENCHMARK_ITEM = prose(500, 30)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus where document 0 is too short, 1 is contaminated, 2-59 are valid and 60-61 are (near) duplicates of 2."""
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        "too short",
        f"{prose(1)} {BENCHMARK_ITEM}",
        *map(prose, range(2, 60)),
        prose(2),
        replace_words(prose(2), [50]),
    ]
    rows = [
        (doc_id, text, "en", "src0" if 10 <= doc_id < 60 else "src16")
        for doc_id, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in (
        "documents.parquet",
        "pages.parquet",
        "benchmark.parquet",
        "labels.parquet",
    ):
        pq.write_table(
            pq.read_schema(Path(sample_dir) / name).empty_table(), data_dir / name
        )
    return str(data_dir)


def test_output_shards_reflect_every_stage(spark, corpus_dir, tmp_path):
    manifest = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/shards")
    assert_same_rows(TokenShards(spark, f"{tmp_path}/shards").manifest(), manifest)
    retained_ids = {row.doc_id for row in manifest.collect()}
    # The small source is used in full, so the 20% that is dropped comes entirely from the large source.
    assert retained_ids - set(range(10, 60)) == set(range(2, 10))
    assert len(retained_ids) == 47


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, corpus_dir, name, stage
):
    docs = documents(spark, with_edge_case_rows([prose(seed) for seed in range(4)]))
    filtered = materialize(stage(spark, docs, corpus_dir))
    assert filtered.dtypes == docs.dtypes
    assert set() < set(filtered.collect()) < set(docs.collect())


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=[*JOBS, "pipeline"]
)
def test_empty_input_returns_no_rows_and_executors_need_no_installed_package(
    spark, no_rows_dir, monkeypatch, job
):
    payloads, original_dumps = [], cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: payloads.append(original_dumps(*args)) or payloads[-1],
    )
    result = job(spark, no_rows_dir)
    assert result.columns[0] in ("doc_id", "page_id") and result.collect() == []
    assert not re.search(rb"farelake\.(?!llm)", b"".join(payloads))


def test_job_runs_from_command_line(spark, corpus_dir, tmp_path):
    main(["license_scan", corpus_dir, "--output", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out").num_rows == 62


def test_drops_rejected_document_that_shares_id_with_valid_document(spark, corpus_dir):
    valid_rows = make_document_rows([prose(seed) for seed in range(3)])
    docs = documents(
        spark,
        [*valid_rows, (0, None, "en", "src0"), (1, "buy now " * 100, "en", "src0")],
    )
    assert_same_rows(
        corpus_pipeline.quality_rules(spark, docs, corpus_dir).select(*COLUMNS),
        valid_rows,
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.near_dedup, corpus_pipeline.source_mixing]
)
def test_keeps_longest_text_for_duplicate_id(spark, corpus_dir, stage):
    docs = documents(
        spark, [(7, text, "en", "src0") for text in (None, "a few words", prose(1))]
    )
    assert [row.text for row in stage(spark, docs, corpus_dir).collect()] == [prose(1)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_applies_filter_without_shuffling_text(
    spark, corpus_dir, name, stage
):
    filtered = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert [
        row_count
        for row_count, row_width in collect_shuffle_metrics(filtered)
        if row_width > 100
    ] == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_leaves_only_id_tables_in_scratch_dir(
    spark, corpus_dir, monkeypatch, name, stage
):
    written_paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or original_write(writer, path),
    )
    stage(spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir)
    remaining_tables = [
        spark.read.parquet(path) for path in written_paths if exists(spark, path)
    ]
    assert remaining_tables and all(
        set(table.columns) <= {"doc_id", "content_hash", "count"}
        for table in remaining_tables
    )
