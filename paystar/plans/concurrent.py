"""Submit independent Spark jobs together.

Writes of unrelated tables do not depend on each other, so they are started
from a small thread pool; the scheduler runs their tasks side by side on the
same executors instead of leaving them idle between sequential jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

K = TypeVar("K", bound=Hashable)
T = TypeVar("T")

MAX_CONCURRENT_JOBS = 4


def run_all(steps: dict[K, Callable[[], T]],
            max_workers: int = MAX_CONCURRENT_JOBS) -> dict[K, T]:
    """Run every step, return results by name; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: fut.result() for name, fut in futures.items()}
