"""Independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor


def parallel(tasks: Iterable[Callable], parallelism: int = 8) -> list:
    """Run zero-argument callables concurrently (each submits its own Spark jobs); results in order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda f: f(), tasks))
