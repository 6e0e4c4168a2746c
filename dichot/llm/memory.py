"""What a Python worker remembers between tasks.

Workers outlive the stages that use them. A worker therefore keeps one memory at a time, and the stage that needs
another frees it."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def remembered(key: Hashable, make: Callable[[], T]) -> T:
    """What this worker keeps under ``key``; a new one takes the place of all others."""
    if key not in _kept:
        forget()
        _kept[key] = make()
    return _kept[key]


def forget() -> None:
    """Give the worker's room back, for tasks that remember nothing."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed memory unless told otherwise
        trim(0)
