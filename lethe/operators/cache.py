"""Caching intermediate results for the length of a job, and not much longer.

Jobs persist key sets and other intermediates that several steps reuse. Leaving them persisted
for the rest of the session would hold executor memory (and disk) without bound, so every
persisted intermediate is recorded in the innermost open scope:

* ``releasing`` (around each job): the job's intermediates stay cached after it returns, so the
  DataFrame it returns is cheap to use right away, and are released when the next job starts.
  Memory therefore holds at most one job's intermediates. A returned DataFrame used after later
  jobs is recomputed from its lineage, with the same result.
* ``job_scope`` (around one step of a long-running job, such as a streaming micro-batch):
  everything is released as soon as the step ends.

Scopes are shared by the driver threads a job starts, so intermediates cached by its thread
pools are released with it.
"""

from __future__ import annotations

import functools
import threading
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lethe.session import new_run_dir

_LOCK = threading.Lock()
_SCOPES: list[list[DataFrame]] = []
_PREVIOUS_JOB: list[DataFrame] = []


def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` for the length of the innermost open scope."""
    df = df.persist(level)
    with _LOCK:
        if _SCOPES:
            _SCOPES[-1].append(df)
    return df


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the work folder and read back, so that its plan is a mere file scan.

    A cached table brings its whole plan into every query that reads it, once for each time it is
    read. Over a few such steps these plans grow to many megabytes, all in the driver's memory.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'intermediate')}/rows"  # one level down: outputs may not lie beside an input
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _unpersist(frames: list[DataFrame]) -> None:
    for frame in frames:
        frame.unpersist(blocking=False)


def release_cached() -> None:
    """Release the intermediates kept from the last finished job."""
    with _LOCK:
        frames = list(_PREVIOUS_JOB)
        _PREVIOUS_JOB.clear()
    _unpersist(frames)


@contextmanager
def job_scope():
    """Release everything ``cached`` inside the block when it ends."""
    with _LOCK:
        _SCOPES.append([])
    try:
        yield
    finally:
        with _LOCK:
            frames = _SCOPES.pop()
        _unpersist(frames)


def releasing(fn):
    """Run a job in its own scope; its intermediates live until the next job starts."""

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        with _LOCK:
            outermost = not _SCOPES
        if outermost:
            release_cached()
        with _LOCK:
            _SCOPES.append([])
        try:
            return fn(*args, **kwargs)
        finally:
            with _LOCK:
                frames = _SCOPES.pop()
                # A job called by another job hands its intermediates to the caller's scope.
                (_SCOPES[-1] if _SCOPES else _PREVIOUS_JOB).extend(frames)

    return wrapper
