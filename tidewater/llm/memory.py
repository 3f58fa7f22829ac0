"""Python workers that give their memory back.

Spark reuses Python workers. What a task freed stays with its process, next to
the memory that the executor's own tasks need, unless it is handed back.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def give_back_memory() -> None:
    """Return freed memory to the system, as far as the C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The function of a mapInArrow step, followed by giving back its memory."""

    @wraps(task)
    def run(batches: Batches) -> Batches:
        try:
            yield from task(batches)
        finally:
            give_back_memory()

    return run
