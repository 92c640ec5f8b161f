"""Top-k rankings with deterministic tie breaks.

``top_k_per`` ranks inside each bucket with ``row_number`` and a filter on
the rank, which Spark plans as a partial ``WindowGroupLimit`` before the
shuffle: each task sends at most k rows per bucket, so a bucket with
millions of keys never lands whole in one task. ``top_k`` plans as
``TakeOrderedAndProject`` (per-task top-k, then a merge of k rows per task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k_per(counts: DataFrame, by: str | Sequence[str], order: Sequence[Column | str], k: int,
              rank_col: str = "rank") -> DataFrame:
    """The first k rows of each ``by`` group under ``order``, numbered 1..k."""
    keys = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(counts: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k. The numbering window sees only k rows."""
    cols = _order(order)
    head = counts.orderBy(*cols).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def by_count(key: str | Sequence[str], n: str = "n") -> list[Column]:
    """Order: count descending, then the key columns ascending (code-point order)."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(n).desc()] + [F.col(k).asc() for k in keys]
