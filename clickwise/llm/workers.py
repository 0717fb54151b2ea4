"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object made for ``key``, kept for the worker's next tasks; it takes the place of any other.

    Spark hands idle workers from stage to stage.  A vocabulary with its caches fills
    hundreds of megabytes, so it must not stay once the worker does other work.
    """
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Free what earlier tasks kept; for work that needs the memory and keeps nothing itself."""
    _held.clear()
