"""Test that each pipeline stage returns freed memory to the OS. All test data is synthetic."""

import ctypes
import mmap
import os
from contextlib import contextmanager

import pytest

import corpus_pipeline
from salesmart.llm import memory
from tests.llm.corpora import documents

BLOCK_BYTES = 96 << 10


@contextmanager
def freed_blocks(allocate, fill, free):
    """Yield addresses in used, then freed blocks, interleaved with live ones to fragment the heap."""
    blocks = [allocate(BLOCK_BYTES) for _ in range(201)]
    for block in blocks:
        fill(block, 1, BLOCK_BYTES)
    for block in blocks[1::2]:
        free(block)
    yield [block + BLOCK_BYTES // 2 for block in blocks[1::2]]
    for block in blocks[::2]:
        free(block)


def measure_resident_pages(pid, addresses):
    """Return the fraction of addresses in resident pages, according to the process's pagemap."""
    with open(f"/proc/{pid}/pagemap", "rb") as pagemap:
        entries = [
            os.pread(pagemap.fileno(), 8, addr // mmap.PAGESIZE * 8)
            for addr in addresses
        ]
    return sum(int.from_bytes(entry, "little") >> 63 for entry in entries) / len(
        entries
    )


def c_allocator():
    libc = ctypes.CDLL(None)
    libc.malloc.restype, libc.malloc.argtypes = ctypes.c_void_p, [ctypes.c_size_t]
    libc.free.argtypes = [ctypes.c_void_p]
    return libc.malloc, ctypes.memset, libc.free


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_releases_freed_pages_in_python_and_jvm(spark, tmp_path, name):
    docs = documents(spark, [(1, "a few plain words", "en", "src1")])
    benchmark = spark.sql("SELECT 1L AS item_id, 'some other words' AS text")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    with (
        freed_blocks(
            platform.allocateMemory, platform.setMemory, platform.freeMemory
        ) as jvm_addresses,
        freed_blocks(*c_allocator()) as python_addresses,
    ):
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        assert (
            measure_resident_pages(
                spark._jvm.java.lang.ProcessHandle.current().pid(), jvm_addresses
            )
            < 0.8
        )
        assert measure_resident_pages(os.getpid(), python_addresses) < 0.8


def test_stage_runs_when_jvm_heap_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "_TRIM_COMMAND", "noSuchCommand")
    with memory.releasing_memory(spark):
        assert spark.range(3).count() == 3
