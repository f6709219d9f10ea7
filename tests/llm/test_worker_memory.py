"""Tests that Python workers process text in small batches and release memory after each task."""

import mmap
from pathlib import Path

import numpy as np

from farelake.llm import token_shards
from farelake.llm.text_arrays import slices
from farelake.llm.worker_memory import releasing_memory
from tests.llm.corpora import documents, make_document_rows, prose


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_completed_task_releases_memory():
    retained_arrays = []

    @releasing_memory
    def task(batches):
        arrays = [np.ones(100_000, np.uint8) for _ in range(2001)]
        # Retain some arrays to fragment the heap so the allocator cannot trim it automatically.
        retained_arrays.extend(arrays[::50])
        yield resident_bytes()

    [rss_during_task] = task(iter([]))
    assert rss_during_task - resident_bytes() > 100_000_000


def test_tokenizer_input_batch_size_is_bounded(spark, monkeypatch, tmp_path):
    def slice_with_size_check(batches, size):
        for batch in batches:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from slices([batch], size)

    monkeypatch.setattr(token_shards, "slices", slice_with_size_check)
    docs_df = documents(
        spark, make_document_rows([prose(seed) + " " * 100_000 for seed in range(100)])
    )
    skewed_df = docs_df.selectExpr("1L AS doc_id", "text")
    assert (
        token_shards.write_token_shards(skewed_df, str(tmp_path / "shards"))
        .manifest()
        .count()
        == 100
    )
