"""Garbage collection in a Python worker after a training pass."""

import gc
import weakref

from demandcast.models import passes


def test_imported_libraries_are_frozen_but_later_garbage_is_still_collected():
    class ReferenceCycle:
        def __init__(self):
            self.itself = self

    try:
        assert passes.on_warm_worker(iter([1, 2]), list) == [1, 2]
        assert len(gc.get_objects()) < passes.GC_OBJECT_THRESHOLD
        (cycle_ref,) = passes.on_warm_worker(
            [ReferenceCycle()], lambda blocks: list(map(weakref.ref, blocks))
        )
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
