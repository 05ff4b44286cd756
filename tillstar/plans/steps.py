"""Resumable runs: each completed step writes a marker file to shared storage and is skipped on restart."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from tillstar.reporting import log
from tillstar.storage import list_entry_names, touch


def run_steps(
    spark: SparkSession,
    checkpoint_dir: str,
    steps: Mapping[str, Callable[[], object]],
    stop_after: str | None = None,
    retry_delay: float = 0,
) -> bool:
    """Run steps in order, skipping those with a marker in `checkpoint_dir`. Return whether all are complete.

    Steps must be idempotent. A failed step is retried once after `retry_delay` seconds; if it fails again,
    the exception propagates and later steps do not run until a restart.
    """
    if stop_after is not None and stop_after not in steps:
        raise ValueError(
            f"No step is named {stop_after!r}; the steps are {list(steps)}."
        )
    completed_steps = set(list_entry_names(spark, checkpoint_dir))
    for name, step in steps.items():
        if name in completed_steps:
            log.info("Step %s is already done", name)
        else:
            _run_with_retry(name, step, retry_delay)
            touch(spark, f"{checkpoint_dir}/{name}")
            completed_steps.add(name)
        if name == stop_after:
            break
    return completed_steps >= set(steps)


def _run_with_retry(name: str, step: Callable[[], object], retry_delay: float) -> None:
    try:
        step()
    except Exception as error:
        log.warning("Step %s failed and is tried once more: %s", name, error)
        time.sleep(retry_delay)
        step()
