"""Python workers that give memory back between tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returning_memory(run: BatchFunction) -> BatchFunction:
    """``run``, with the worker's unused memory returned to the system when its task ends.

    Spark keeps workers for later stages. Without this, each holds what the largest task
    so far needed, on top of what the next one takes.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            # Only the C library of most Linux systems has this.
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return task
