"""Tuning for Python workers that run many short NumPy tasks."""

import gc
import os

import numpy as np

_WORKER_READY_ENV_VAR = "FLOWWARDEN_WORKER_READY"
_MALLOC_THRESHOLD_BYTES = 31 << 20


def initialize_worker() -> None:
    """Tune garbage collection and malloc once per worker, as their overhead would otherwise dominate every task."""
    if _WORKER_READY_ENV_VAR not in os.environ:
        os.environ[_WORKER_READY_ENV_VAR] = "1"
        # Garbage collection runs after every task; freezing keeps it from rescanning the imported modules.
        gc.freeze()
        # Freeing an array this large raises glibc's mmap threshold, so smaller arrays reuse heap memory.
        np.empty(_MALLOC_THRESHOLD_BYTES, np.uint8)
