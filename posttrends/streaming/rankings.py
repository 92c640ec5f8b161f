"""Live changes of each hour's leading hashtags.

Landing time is cut into slots. A keyed state per event hour holds the tags'
counts, the leaders, and the leaders at the end of the slot before; a batch
updates it and emits only tags whose rank changed. A slot that goes on in the
next batch is emitted again, and the later answer replaces the earlier one, so
it does not matter how lines are spread over files.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from posttrends.functions.buckets import epoch_ms, event_hour
from posttrends.operators.ingest import parse_feed, to_hashtags
from posttrends.session import CAPTURE_START_MS
from posttrends.sources.landing import stream_landed
from posttrends.streaming.jobs import start_batches

SLOT_MS = 600_000
CHANGES = "slot int, hour int, hashtag string, old_rank int, new_rank int"
# The slot that goes on, the leaders before it, and the counts of all the hour's tags.
_STATE = "slot int, before array<string>, tags array<string>, ns array<long>"


def _changes(k: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Update one event hour with its new tag rows and report whose rank among the first ``k`` changed."""
    def update(key: tuple, rows: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = pd.concat([part.groupby(["slot", "hashtag"]).size() for part in rows]).groupby(level=[0, 1]).sum()
        slot, before, tags, ns = state.get if state.exists else (-1 << 31, [], [], [])
        counts = dict(zip(tags, map(int, ns), strict=True))

        def leaders(among: Iterable[str]) -> list[str]:
            return heapq.nsmallest(k, among, key=lambda tag: (-counts[tag], tag))

        before, top, found = list(before), leaders(counts), []
        for current, new in seen.groupby(level=0):
            if current > slot:
                slot, before = int(current), top
            for (_, tag), n in new.items():
                counts[tag] = counts.get(tag, 0) + int(n)
            # Counts only grow, so the leaders are old ones or tags just seen.
            top = leaders({*top, *new.index.get_level_values(1)})
            old, now = ({tag: i for i, tag in enumerate(ranked, 1)} for ranked in (before, top))
            # The row without a tag says that this answer for the slot replaces earlier ones.
            found.append((slot, key[0], None, None, None))
            found += [(slot, key[0], tag, old.get(tag), now.get(tag)) for tag in {**old, **now} if old.get(tag) != now.get(tag)]
        state.update((slot, before, list(counts), list(counts.values())))
        yield pd.DataFrame(found, columns=["slot", "hour", "hashtag", "old_rank", "new_rank"]).astype(
            {"old_rank": "Int32", "new_rank": "Int32"})

    return update


def start_rank_changes(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, k: int = 15, hours: int = 24,
                       slot_ms: int = SLOT_MS, origin_ms: int = CAPTURE_START_MS, available_now: bool = True,
                       interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write the changes of each hour's top ``k`` hashtags; files must land in the order of their landing times."""
    slot = event_hour(epoch_ms("landed_at"), origin_ms, slot_ms)
    lines = parse_feed(stream_landed(spark, landing, max_files_per_trigger)).withColumn("slot", slot)
    tags = to_hashtags(lines, origin_ms, line="slot").where(F.col("hour").between(0, hours - 1)).select("slot", "hour", "hashtag")
    changes = tags.groupBy("hour").applyInPandasWithState(_changes(k), CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return start_batches(changes, write, checkpoint_dir, available_now, interval, mode="update")


def rank_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(slot, hour, hashtag, old_rank, new_rank): all changes so far; a rank outside the top is null."""
    log = spark.read.schema(f"{CHANGES}, batch_id long").parquet(out_dir)
    latest = log.withColumn("latest", F.max("batch_id").over(Window.partitionBy("slot", "hour")))
    return latest.where((F.col("batch_id") == F.col("latest")) & F.col("hashtag").isNotNull()).drop("batch_id", "latest")
