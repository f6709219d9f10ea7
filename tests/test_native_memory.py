"""Test that multi-step jobs return native memory freed by the JVM to the OS."""

import re
from pathlib import Path

from farelake import session
from farelake.storage.scratch import materialize

BLOCK_BYTES = 100_000


def resident_bytes(spark, addresses):
    """Return the resident set size (RSS) in bytes of the JVM memory mappings that contain ``addresses``."""
    smaps = Path(
        spark._jvm.java.io.File("/proc/self/smaps").getCanonicalPath()
    ).read_text()
    mappings = re.findall(
        r"^([0-9a-f]+)-([0-9a-f]+) .*?^Rss: +(\d+) kB", smaps, re.MULTILINE | re.DOTALL
    )
    sizes = {
        range(int(start, 16), int(end, 16)): 1024 * int(size)
        for start, end, size in mappings
    }
    return sum(
        size
        for mapping, size in sizes.items()
        if any(address in mapping for address in addresses)
    )


def test_materialize_returns_freed_native_memory_to_os(spark):
    platform = getattr(spark._jvm, "org.apache.spark.unsafe.Platform")
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    blocks = [allocate(BLOCK_BYTES) for _ in range(2001)]
    for block in blocks:
        fill(block, 1, BLOCK_BYTES)
    # Keep some blocks allocated so that the allocator cannot trim the heap automatically.
    live_blocks = blocks[::50]
    for block in set(blocks).difference(live_blocks):
        free(block)
    try:
        rss_before = resident_bytes(spark, live_blocks)
        materialize(spark.range(1))
        assert (
            rss_before - resident_bytes(spark, live_blocks)
            > len(blocks) * BLOCK_BYTES / 2
        )
    finally:
        for block in live_blocks:
            free(block)


def test_materialize_succeeds_when_jvm_cannot_trim_native_heap(spark, monkeypatch):
    monkeypatch.setattr(session, "_TRIM_COMMAND", "noSuchCommand")
    assert materialize(spark.range(3)).count() == 3
