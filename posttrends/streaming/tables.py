"""Live posts and hashtags tables that stay consistent with each other and with delete notices.

Both jobs parse a micro-batch once and write its rows to ``batch_id=N``
folders, which a batch that is run again overwrites.

* ``start_versions`` publishes both tables together: a batch counts only once
  its entry in ``versions`` is written, which is its last step. Every hour of
  landing time is one version, and all of them stay readable.
* ``start_purged_ingest`` keeps messages out that a delete notice withdraws,
  however long before or after the message the notice lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from posttrends.functions.buckets import epoch_ms, event_hour
from posttrends.operators.ingest import parse_feed, to_hashtags, to_posts, withdrawn_messages
from posttrends.schemas import DEDUP_POSTS_SCHEMA, INGESTED_HASHTAGS_SCHEMA, INGESTED_POSTS_SCHEMA
from posttrends.session import CAPTURE_START_MS
from posttrends.sources.landing import stream_landed
from posttrends.sources.stored import stored
from posttrends.streaming.jobs import start_batches

_BATCH = T.StructField("batch_id", T.LongType())
_LANDED = T.StructField("landed_hour", T.IntegerType())
VERSIONED = {"posts": INGESTED_POSTS_SCHEMA, "hashtags": INGESTED_HASHTAGS_SCHEMA}
PURGED = {"posts": DEDUP_POSTS_SCHEMA,
          "hashtags": T.StructType([*INGESTED_HASHTAGS_SCHEMA.fields[:2], T.StructField("id_str", T.StringType()),
                                    *INGESTED_HASHTAGS_SCHEMA.fields[2:]])}


# Versions -----------------------------------------------------------------------

def start_versions(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str, origin_ms: int = CAPTURE_START_MS,
                   available_now: bool = True, interval: str | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write posts and hashtags in step; files must land in the order of their landing times."""
    def write(batch: DataFrame, batch_id: int) -> None:
        landed = event_hour(epoch_ms("landed_at"), origin_ms).alias("landed_hour")
        lines = stored(batch.select("line_id", landed, "msg", "reason"), "versions-batch")
        origin = ("line_id", "landed_hour")
        for name, rows in (("posts", to_posts(lines, origin_ms, line=origin)), ("hashtags", to_hashtags(lines, origin_ms, line=origin))):
            rows.write.mode("overwrite").partitionBy("landed_hour").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        # The commit: one file that names the batch and its hours.
        lines.select("landed_hour").distinct().coalesce(1).write.mode("overwrite").parquet(
            f"{out_dir}/versions/batch_id={batch_id}")

    lines = parse_feed(stream_landed(spark, landing, max_files_per_trigger))
    return start_batches(lines, write, checkpoint_dir, available_now, interval)


def _committed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(T.StructType([_LANDED, _BATCH])).parquet(f"{out_dir}/versions")


def published_versions(spark: SparkSession, out_dir: str, ended: bool = False) -> DataFrame:
    """(landed_hour) of every complete version; the last hour is complete only when the feed has ``ended``."""
    hours = _committed(spark, out_dir).select("landed_hour").distinct()
    if ended:
        return hours
    last = hours.agg(F.max("landed_hour")).first()[0]
    return hours.where(F.col("landed_hour") < F.lit(last))


def read_version(spark: SparkSession, out_dir: str, table: str, landed_hour: int) -> DataFrame:
    """``posts`` or ``hashtags`` as of the end of an hour of landing time, with each row's own ``landed_hour``."""
    schema = T.StructType([*VERSIONED[table].fields, _BATCH, _LANDED])
    rows = spark.read.schema(schema).parquet(f"{out_dir}/{table}").where(F.col("landed_hour") <= landed_hour)
    return rows.join(_committed(spark, out_dir).select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")


def version_sizes(spark: SparkSession, out_dir: str, ended: bool = False) -> DataFrame:
    """(landed_hour, posts, hashtags): the rows of both tables in every complete version."""
    sizes = published_versions(spark, out_dir, ended)
    upto = sizes.agg(F.max("landed_hour")).first()[0]
    before = Window.orderBy("landed_hour").rowsBetween(Window.unboundedPreceding, 0)
    for name in VERSIONED:
        landed = read_version(spark, out_dir, name, -1 if upto is None else upto).groupBy("landed_hour").agg(F.count(F.lit(1)).alias(name))
        sizes = sizes.join(landed, "landed_hour", "left")
    return sizes.select("landed_hour", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in VERSIONED])


# Delete notices -----------------------------------------------------------------

def _live(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = T.StructType([*PURGED[table].fields, _BATCH])
    return spark.read.schema(schema).parquet(f"{out_dir}/{table}")


def read_purged(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The live ``posts`` or ``hashtags`` table."""
    return _live(spark, out_dir, table).where(F.col("line_id").isNotNull()).select(*PURGED[table].fieldNames())


def _take_out(rows: DataFrame, notices: DataFrame, path: str) -> None:
    """Rewrite those folders of a table that hold a withdrawn message.

    An empty row stands for each rewritten folder, so one that loses all its
    messages is replaced as well. Doing it again changes nothing.
    """
    folder = ["batch_id", "hour"]
    touched = stored(rows.join(notices, "id_str", "left_semi").select(*folder).distinct(), "purge-folders")
    if touched.isEmpty():
        return
    left = rows.where(F.col("line_id").isNotNull()).join(touched, folder, "left_semi").join(notices, "id_str", "left_anti")
    left = stored(left.select(*rows.columns).unionByName(touched, allowMissingColumns=True), "purge-survivors")
    left.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folder).parquet(path)


def start_purged_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                        origin_ms: int = CAPTURE_START_MS, available_now: bool = True, interval: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep posts and hashtags without withdrawn messages; messages without an id stay.

    All withdrawn ids are kept in ``withdrawn`` and held against each new
    batch. A batch with notices also looks for their messages among the
    stored ids and rewrites only the hours of earlier batches that hold one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = stored(batch.select("line_id", "msg", "reason"), "purge-batch")
        withdrawn_messages(lines).write.mode("overwrite").parquet(f"{out_dir}/withdrawn/batch_id={batch_id}")
        withdrawn = session.read.schema(T.StructType([T.StructField("id_str", T.StringType()), _BATCH])).parquet(f"{out_dir}/withdrawn")
        every, latest = withdrawn.select("id_str").distinct(), withdrawn.where(F.col("batch_id") == batch_id).select("id_str")
        for name, rows in (("posts", to_posts(lines, origin_ms, with_id=True)),
                           ("hashtags", to_hashtags(lines, origin_ms, extra=("id_str",)))):
            rows.join(every, "id_str", "left_anti").write.mode("overwrite").partitionBy("hour").parquet(
                f"{out_dir}/{name}/batch_id={batch_id}")
            _take_out(_live(session, out_dir, name).where(F.col("batch_id") < batch_id), latest, f"{out_dir}/{name}")

    lines = parse_feed(stream_landed(spark, landing, max_files_per_trigger))
    return start_batches(lines, write, checkpoint_dir, available_now, interval)
