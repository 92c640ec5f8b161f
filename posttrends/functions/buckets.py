"""Hour buckets and 12-hour blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from posttrends.session import CAPTURE_START_MS, HOUR_MS


def event_hour(timestamp_ms: Column | str, origin_ms: int = CAPTURE_START_MS, width_ms: int = HOUR_MS) -> Column:
    """Whole hours since ``origin_ms``, rounding down also before the origin."""
    ts = F.col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms
    return F.floor((ts - F.lit(origin_ms)) / F.lit(width_ms)).cast("int")


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def blocks_of(hour: Column | str, size: int = 12, blocks: int = 2, inclusive_end: bool = True) -> Column:
    """Array of the block indexes an hour belongs to.

    Block b covers hours ``size*b`` to ``size*b + size - 1``; with
    ``inclusive_end`` it also takes hour ``size*(b+1)``, so a boundary hour
    belongs to two blocks. Only blocks ``0 .. blocks-1`` are returned, so hours
    outside every block give an empty array.
    """
    h = F.col(hour) if isinstance(hour, str) else hour
    own = F.floor(h / F.lit(size)).cast("int")
    candidates = [own]
    if inclusive_end:
        candidates.append(F.when((h % F.lit(size) == 0), own - 1))
    arr = F.array(*candidates)
    return F.filter(arr, lambda b: b.isNotNull() & (b >= 0) & (b < blocks))


def in_hour(hour: Column | str, h: int) -> Column:
    """One stored hour bucket."""
    c = F.col(hour) if isinstance(hour, str) else hour
    return c == F.lit(h)


def within_horizon(hour: Column | str, hours: int = 24) -> Column:
    h = F.col(hour) if isinstance(hour, str) else hour
    return (h >= 0) & (h < hours)
