"""Memory of the Python workers between tasks."""

from __future__ import annotations

import os

import pyarrow as pa

from fundlens.llm import blocks


def resident() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def freed_below_one_in_use() -> bytes:
    """Free 100 MB in small parts, but not the last one, so that the C library keeps them."""
    parts = [b"%d" % k * 1_000 for k in range(100_000, 117_000)]
    return parts[-1]


def test_slices_give_freed_memory_back_before_and_after():
    batch = pa.record_batch([pa.array(["some text"])], names=["text"])
    kept = freed_below_one_in_use()
    before = resident()
    given = blocks.slices(iter([batch]))
    next(given)
    during = resident()
    kept = [kept, freed_below_one_in_use()]
    again = resident()
    assert list(given) == []
    assert before - during > 50_000_000
    assert again - resident() > 50_000_000
    assert len(kept) == 2
