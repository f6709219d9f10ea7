"""Release unused memory in Python workers, which are reused across tasks and would otherwise stay at peak usage."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing_memory(task: Task) -> Task:
    """Wrap ``task`` so that memory freed by Arrow and NumPy is returned to the OS before and after it runs."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from task(batches)
        _release_memory()

    return wrapper
