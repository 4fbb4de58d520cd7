"""Run independent Spark actions side by side.

Each task runs in its own Python thread and submits its own Spark jobs; the
scheduler shares the cores (or the cluster) between them, so small
queries do not wait for each other's job start-up.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(tasks: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, tuple[bool, object]]:
    """name -> (ok, result or exception), in the order of ``tasks``; one failure does not stop others."""

    def guarded(fn):
        try:
            return True, fn()
        except Exception as exc:  # reported to the caller, who decides what a failure means
            return False, exc

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(guarded, fn) for name, fn in tasks.items()}
        return {name: futures[name].result() for name in tasks}
