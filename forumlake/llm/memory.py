"""Memory of the Python workers that a cluster keeps between jobs."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return what this process has freed to the system.

    An idle worker otherwise holds on to the largest batch it has met, and
    an executor may have several such workers.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
