"""Join helpers with a measured broadcast decision."""

from __future__ import annotations

import contextlib
import contextvars

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_scope: contextvars.ContextVar[list | None] = contextvars.ContextVar("measured_scope", default=None)


@contextlib.contextmanager
def measured_scope():
    """Unpersist every side measured inside the block when it ends (for repeated batches)."""
    kept: list[DataFrame] = []
    token = _scope.set(kept)
    try:
        yield
    finally:
        _scope.reset(token)
        for df in kept:
            df.unpersist()


def persist_measured(df: DataFrame, weight: str | None = None) -> tuple[DataFrame, int]:
    """Persist ``df`` and return it with its measured size.

    The size is the row count, or the sum of the ``weight`` column when given
    (for rows of very different widths).  Persisting keeps the measurement
    from recomputing the side; a lost executor recomputes it from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    scope = _scope.get()
    if scope is not None:
        scope.append(kept)
    if weight is None:
        size = kept.count()
    else:
        size = kept.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("w")).first()["w"]
    return kept, int(size)


def broadcast_if_within(df: DataFrame, limit: int, weight: str | None = None) -> DataFrame:
    """``broadcast(df)`` when its measured size is at most ``limit``.

    Beyond the bound the DataFrame is returned as is, so the planner uses a
    shuffle join (sort-merge, with adaptive skew splitting).
    """
    kept, size = persist_measured(df, weight)
    return F.broadcast(kept) if size <= limit else kept
