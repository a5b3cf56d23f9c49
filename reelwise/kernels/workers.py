"""Reduce the overhead of short tasks in Python workers."""

import gc

# More objects than the interpreter freezes by itself, but fewer than NumPy and PyArrow create.
_GC_FREEZE_THRESHOLD = 10_000


def freeze_worker_gc() -> None:
    """Exclude a worker's imported libraries from the garbage collection run after every task.

    Scanning their objects takes about as long as solving a small block. The freeze happens once per
    process, so garbage from all later tasks is collected as usual.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()
