"""Python worker memory management. Spark reuses workers, so memory retained by one stage affects all later stages."""

import ctypes
import gc
import sys
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext

Built = TypeVar("Built")

# Only glibc provides malloc_trim, and only glibc retains enough freed memory to need it.
_TRIM_HEAP = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

_stage_cache: dict[tuple, object] = {}


def get_stage_cached(factory: Callable[..., Built], spec: Hashable) -> Built:
    """Return `factory(spec)`, cached across all tasks of the current stage that run on this worker."""
    key = TaskContext.get().stageId(), factory, spec
    if key not in _stage_cache:
        _stage_cache[key] = factory(spec)
    return _stage_cache[key]


def evict_other_stages() -> None:
    """Evict the cache entries of all stages except the current one, and free their memory."""
    if stale_keys := [
        key for key in _stage_cache if key[0] != TaskContext.get().stageId()
    ]:
        for key in stale_keys:
            del _stage_cache[key]
        gc.collect()
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory held by the allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if _TRIM_HEAP:
        _TRIM_HEAP(0)
