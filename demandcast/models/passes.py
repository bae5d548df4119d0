"""Reduce per-task overhead for the many short training passes that run on reused Spark Python workers."""

import gc
from collections.abc import Callable, Iterable

import numpy as np

# Just below the upper limit of the C allocator's dynamic mmap threshold.
WORKING_MEMORY_BYTES = 30 * 2**20

# More GC-tracked objects than this means the worker has imported libraries since the last gc.freeze().
GC_OBJECT_THRESHOLD = 20_000


def on_warm_worker(blocks: Iterable, task: Callable[[Iterable], list]) -> list:
    """Run ``task`` on a partition's blocks with reduced garbage collection and memory allocation overhead.

    Workers run garbage collection after each task, which traverses all objects of imported libraries unless they are
    frozen. The allocator also releases each block's memory to the OS until a larger buffer has been freed once.
    """
    if len(gc.get_objects()) > GC_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()
    np.empty(WORKING_MEMORY_BYTES, dtype=np.uint8)
    return task(blocks)
