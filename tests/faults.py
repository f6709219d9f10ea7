"""Fault injection helpers that make a job fail mid-run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INJECTED_FAILURE_MESSAGE = "stopped for the test"


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter to ``df`` that fails its tasks, so a write starts but cannot finish."""
    return df.repartition(2).filter(
        F.assert_true(F.spark_partition_id() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


def expect_injected_failure():
    """Expect the block to raise the injected failure, whichever exception type Spark wraps it in."""
    return pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE)


@contextmanager
def stop_after(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject and expect a failure right after a call to ``owner.name`` whose positional arguments satisfy ``when``."""
    original = getattr(owner, name)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch, expect_injected_failure():
        patch.setattr(owner, name, call_then_fail)
        yield
