"""What a Python worker keeps between batches.

Spark hands the same workers to one job after the other. An encoder with its remembered tokens takes hundreds of
megabytes, so a worker holds one such object at a time and lets go of it as soon as it turns to other work.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

from parcelworks.llm.text_arrays import powers

Held = TypeVar("Held")
_held: dict = {}
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library's own; not every one has it


def held(kind: Callable[[str], Held], text: str) -> Held:
    """``kind(text)``, made once and kept until the worker holds something else."""
    key = (kind, text)
    if key not in _held:
        let_go()
        powers.cache_clear()
        _held[key] = kind(text)
    return _held[key]


def let_go() -> None:
    """Free what the worker holds, and give memory that earlier jobs no longer use back to the system."""
    _held.clear()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
