"""Keeping the Python workers of an executor small."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back, or a worker that waits for its next task keeps its peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
