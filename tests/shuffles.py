"""Helpers for measuring a query's shuffle volume at runtime."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path


def collect_shuffle_metrics(df):
    """Execute ``df`` and yield the row count and bytes per row of each non-empty shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "Exchange" and (
            row_count := node.metrics().apply("shuffleRecordsWritten").value()
        ):
            yield row_count, node.metrics().apply("dataSize").value() / row_count
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        nodes += (
            [node.plan()]
            if name.endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )


def measure_peak_shuffle_bytes(spark, action):
    """Run ``action`` and return the peak disk usage of its shuffle files, in bytes."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.1).not_done:
            with suppress(FileNotFoundError):
                peak_bytes = max(
                    peak_bytes,
                    sum(
                        path.stat().st_size
                        for path in list_shuffle_files() - existing_files
                    ),
                )
    future.result()
    return peak_bytes
