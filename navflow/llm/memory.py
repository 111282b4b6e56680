"""Utilities for reducing the memory footprint of an executor's Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses idle workers for later tasks, so each would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
