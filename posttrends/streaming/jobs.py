"""Streaming ingest and live counts over landed feed files.

Every query reads the landing folder with the declared feed-line schema,
takes files oldest first, and keeps its own checkpoint, so a restart on
the same checkpoint resumes exactly where the last committed batch ended.

* ``ingest``: two stateless append queries into hour-partitioned Parquet
  file sinks (posts, hashtags); each sink commits through its metadata
  log, so every line is written exactly once.
* live counts: a streaming aggregation in update mode; each micro-batch
  writes the keys it changed to ``<out>/batch_id=N`` (overwriting that
  folder if a failed batch is replayed), and the current value of a key is
  the one from its latest batch. No lateness limit applies, as a late line
  still updates its own event hour.
* ``dedup``: each micro-batch is compared with a ledger of message ids and
  landing times and writes the posts that are no redelivery.
* ``watermarked_counts``: hourly event-time windows under a watermark,
  appended once each hour closes; later rows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posttrends.functions.buckets import event_hour
from posttrends.functions.keywords import KeywordRule, keyword_label
from posttrends.functions.text import words
from posttrends.operators.counts import without_stop_words
from posttrends.operators.ingest import admitted, parse_feed, to_hashtags, to_posts
from posttrends.operators.ranking import by_count, top_k_per
from posttrends.session import CAPTURE_START_MS
from posttrends.sources.feed_files import stream_feed_files
from posttrends.sources.landing import stream_landed

DEDUP_WINDOW = "24 HOURS"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  available_now: bool = True, interval: str | None = None, mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch to ``write`` with its number, which a batch that is run again keeps."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def wait_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# Ingest -------------------------------------------------------------------------

def start_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                 origin_ms: int = CAPTURE_START_MS, available_now: bool = True,
                 interval: str | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the posts and hashtags ingest queries; returns both handles."""
    return _start_tables(stream_landed(spark, landing, max_files_per_trigger), "line_id", out_dir, checkpoint_dir,
                         origin_ms, available_now, interval)


def start_file_ingest(spark: SparkSession, folder: str, out_dir: str, checkpoint_dir: str,
                      origin_ms: int = CAPTURE_START_MS, available_now: bool = True,
                      interval: str | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """The same for a folder into which raw feed files land."""
    return _start_tables(stream_feed_files(spark, folder, max_files_per_trigger), "batch_file", out_dir, checkpoint_dir,
                         origin_ms, available_now, interval)


def _start_tables(lines: DataFrame, line: str, out_dir: str, checkpoint_dir: str, origin_ms: int, available_now: bool,
                  interval: str | None) -> list[StreamingQuery]:
    parsed = parse_feed(lines)
    queries = []
    for name, rows in (("posts", to_posts(parsed, origin_ms, line=line)),
                       ("hashtags", to_hashtags(parsed, origin_ms, line=line))):
        writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("hour")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                  .queryName(f"ingest_{name}_{abs(hash(out_dir)) % 10**8}"))
        queries.append(_trigger(writer, available_now, interval).start(f"{out_dir}/{name}"))
    return queries


# Live counts --------------------------------------------------------------------

def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_live_counts(counts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changelog folder."""
    return start_batches(counts, _changelog_writer(out_dir), checkpoint_dir, available_now, interval, mode="update")


def _latest(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    latest = F.max(F.struct(F.col("batch_id"), F.col(value).alias("v")))
    return log.groupBy(*keys).agg(latest["v"].alias(value), F.max("batch_id").alias("batch_id"))


def _snapshots(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_dir}_snapshots")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_counts(spark: SparkSession, out_dir: str, keys: list[str], value: str = "n") -> DataFrame:
    """The latest value of every key in a changelog folder.

    When snapshots exist, only the newest snapshot and the batches after it
    are read (the batch filter prunes the older batch folders), so the cost
    does not grow with the age of the stream.
    """
    log = spark.read.parquet(out_dir)
    snaps = _snapshots(spark, out_dir)
    if snaps is not None:
        upto = snaps.agg(F.max("upto")).first()[0]
        base = snaps.where(F.col("upto") == upto).select(*keys, value, F.col("upto").alias("batch_id"))
        log = log.where(F.col("batch_id") > upto).select(*keys, value, "batch_id").unionByName(base)
    return _latest(log, keys, value).select(*keys, value)


def snapshot_counts(spark: SparkSession, out_dir: str, keys: list[str], value: str = "n") -> int | None:
    """Fold the changelog into a new snapshot ``<out_dir>_snapshots/upto=N``.

    N is the newest committed batch; later readers start from it. Returns N,
    or None when there is nothing to fold. Safe to run while the stream is
    running: it reads only committed batch folders up to N.
    """
    log = spark.read.parquet(out_dir)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    snaps = _snapshots(spark, out_dir)
    if snaps is not None and snaps.agg(F.max("upto")).first()[0] == upto:
        return upto
    current = current_counts(spark, out_dir, keys, value)
    current.write.mode("overwrite").parquet(f"{out_dir}_snapshots/upto={upto}")
    return upto


def hashtag_counts_stream(spark: SparkSession, landing: str, origin_ms: int = CAPTURE_START_MS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    tags = to_hashtags(parse_feed(stream_landed(spark, landing, max_files_per_trigger)), origin_ms)
    return tags.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def keyword_counts_stream(spark: SparkSession, landing: str, rules: list[KeywordRule],
                          origin_ms: int = CAPTURE_START_MS, max_files_per_trigger: int | None = None) -> DataFrame:
    posts = to_posts(parse_feed(stream_landed(spark, landing, max_files_per_trigger)), origin_ms)
    return (posts.select("hour", keyword_label(F.col("text"), rules).alias("keyword"))
            .groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("n")))


def word_counts_stream(spark: SparkSession, landing: str, origin_ms: int = CAPTURE_START_MS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrences of every word per event hour, stop words included."""
    posts = to_posts(parse_feed(stream_landed(spark, landing, max_files_per_trigger)), origin_ms)
    return (posts.select("hour", F.explode(words("text")).alias("word"))
            .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n")))


def active_authors_stream(spark: SparkSession, landing: str, rsd: float = 0.01,
                          origin_ms: int = CAPTURE_START_MS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Estimated distinct authors per event hour; the state per hour is one
    HyperLogLog++ sketch, so it stays small however many authors post."""
    posts = to_posts(parse_feed(stream_landed(spark, landing, max_files_per_trigger)), origin_ms)
    return posts.groupBy("hour").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_est"))


def live_top_hashtags(spark: SparkSession, counts_dir: str, k: int = 15, hours: int = 24) -> DataFrame:
    """Top k tags per hour 0..hours-1 from the current live counts."""
    counts = current_counts(spark, counts_dir, ["hour", "hashtag"]).where(F.col("hour").between(0, hours - 1))
    return top_k_per(counts, "hour", by_count("hashtag"), k).select("hour", "rank", "hashtag", "n")


def live_top_words(spark: SparkSession, counts_dir: str, stop: DataFrame, k: int = 15, hours: int = 24) -> DataFrame:
    """Top k non-stop words per hour 0..hours-1 from the current live counts."""
    counts = current_counts(spark, counts_dir, ["hour", "word"]).where(F.col("hour").between(0, hours - 1))
    return top_k_per(without_stop_words(counts, stop), "hour", by_count("word"), k).select("hour", "rank", "word", "n")


# Dedup --------------------------------------------------------------------------

def _seen_before(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger).where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def start_dedup(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                origin_ms: int = CAPTURE_START_MS, window: str = DEDUP_WINDOW, available_now: bool = True,
                interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write posts under ``out_dir``, leaving out a message that landed within ``window`` before.

    ``<out_dir>_ledger`` holds when each message id landed. A batch compares
    its lines with each other and with the ledger rows of its time, however
    late it comes; nothing is dropped for being late. A batch that is run
    again overwrites its own folders. Lines without a message id are kept.
    """
    ledger = f"{out_dir}_ledger"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = admitted(batch).where(F.col("msg.id_str").isNotNull())
        path = f"{ledger}/batch_id={batch_id}"
        keyed.select(F.col("msg.id_str").alias("id_str"), "line_id", "landed_at").write.mode("overwrite").parquet(path)
        landed = session.read.parquet(path)
        lines = landed.withColumn("new", F.lit(True))
        earlier = _seen_before(session, ledger, batch_id)
        if earlier is not None:
            span = landed.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).first()
            since = F.lit(span["first"]) - F.expr(f"INTERVAL {window}")
            earlier = earlier.where(F.col("landed_at").between(since, F.lit(span["last"])))
            lines = lines.unionByName(earlier.select("id_str", "line_id", "landed_at", F.lit(False).alias("new")))
        last = F.lag("landed_at").over(Window.partitionBy("id_str").orderBy("landed_at", "line_id"))
        surplus = (lines.withColumn("last", last)
                   .where(F.col("new") & (F.col("landed_at") <= F.col("last") + F.expr(f"INTERVAL {window}"))))
        posts = to_posts(batch, origin_ms, with_id=True).join(surplus.select("line_id"), "line_id", "left_anti")
        posts.write.mode("overwrite").partitionBy("hour").parquet(f"{out_dir}/batch_id={batch_id}")

    lines = parse_feed(stream_landed(spark, landing, max_files_per_trigger))
    return start_batches(lines, write, checkpoint_dir, available_now, interval)


# Watermarked hourly counts -----------------------------------------------------------

def watermarked_counts_stream(spark: SparkSession, landing: str, delay: str = "30 minutes",
                              origin_ms: int = CAPTURE_START_MS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts per event hour, emitted once the watermark passes the hour's end."""
    posts = to_posts(parse_feed(stream_landed(spark, landing, max_files_per_trigger)), origin_ms)
    timed = posts.withColumn("event_time", F.timestamp_millis("timestamp_ms")).withWatermark("event_time", delay)
    counts = timed.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(event_hour(F.unix_millis(F.col("w.start")), origin_ms).alias("hour"),
                         F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts")
