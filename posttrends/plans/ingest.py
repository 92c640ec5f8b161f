"""Batch ingest jobs: landed feed lines -> posts, hashtags and quarantine tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.operators import ingest as I
from posttrends.plans.publish import publish_table
from posttrends.schemas import (
    DEDUP_POSTS_SCHEMA,
    FILE_HASHTAGS_SCHEMA,
    FILE_POSTS_SCHEMA,
    HASHTAGS_SCHEMA,
    INGESTED_HASHTAGS_SCHEMA,
    INGESTED_POSTS_SCHEMA,
    POSTS_SCHEMA,
    QUARANTINE_SCHEMA,
)
from posttrends.session import work_dir
from posttrends.sources.csv import read_hashtags_csv, read_posts_csv, write_hashtags_csv, write_posts_csv
from posttrends.sources.feed_files import read_feed_files
from posttrends.sources.stored import stored
from posttrends.sources.tables import (
    read_feed_lines,
    read_hashtags,
    read_partitioned,
    read_posts,
    write_partitioned,
)

def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parse_feed(read_feed_lines(spark, tables_dir))


def clean_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned best text of every admitted feed line: (line_id, text)."""
    return I.clean_texts(_parsed(spark, tables_dir))


def ingest_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, admit, clean and bucket feed lines; append them to an
    hour-partitioned posts table and return that table."""
    posts = I.to_posts(_parsed(spark, tables_dir))
    return publish_table(spark, posts, "posts", INGESTED_POSTS_SCHEMA, out_dir=out_dir)


def ingest_hashtags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per tag occurrence of every admitted line, appended to an
    hour-partitioned hashtags table."""
    tags = I.to_hashtags(_parsed(spark, tables_dir))
    return publish_table(spark, tags, "hashtags", INGESTED_HASHTAGS_SCHEMA, out_dir=out_dir)


def ingest_posts_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts under the collector's original admission (no short or tagged messages)."""
    return I.to_posts(_parsed(spark, tables_dir), legacy=True)


def ingest_hashtags_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags under the collector's original admission (extended_tweet and entities present)."""
    return I.to_hashtags(_parsed(spark, tables_dir), legacy=True)


def ingest_feed(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the posts, hashtags and quarantine tables of ``lines``.

    Each output parses the lines again, which costs less than keeping the
    whole parsed feed on the executors' disks.
    """
    parsed = I.parse_feed(lines)
    write_partitioned(I.to_posts(parsed), f"{out_dir}/posts")
    write_partitioned(I.to_hashtags(parsed), f"{out_dir}/hashtags")
    I.quarantine(parsed).write.mode("append").parquet(f"{out_dir}/quarantine")
    return {
        "posts": read_partitioned(spark, f"{out_dir}/posts", INGESTED_POSTS_SCHEMA),
        "hashtags": read_partitioned(spark, f"{out_dir}/hashtags", INGESTED_HASHTAGS_SCHEMA),
        "quarantine": spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine"),
    }


def load_feed_files(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """Append the messages of raw feed files, plain or gzip-compressed, to the posts and hashtags tables."""
    parsed = I.parse_feed(read_feed_files(spark, folder))
    write_partitioned(I.to_posts(parsed, line="batch_file"), f"{out_dir}/posts")
    write_partitioned(I.to_hashtags(parsed, line="batch_file"), f"{out_dir}/hashtags")
    return {"posts": read_partitioned(spark, f"{out_dir}/posts", FILE_POSTS_SCHEMA),
            "hashtags": read_partitioned(spark, f"{out_dir}/hashtags", FILE_HASHTAGS_SCHEMA)}


def ingest_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the full ingest and return the quarantine table: every rejected
    line with the first reason it failed."""
    tables = ingest_feed(spark, read_feed_lines(spark, tables_dir), out_dir or work_dir(spark, "ingest"))
    return tables["quarantine"]


def feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines per validation outcome ('ok' or the rejection reason)."""
    return I.validation_summary(_parsed(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids delivered on two or more admitted lines."""
    return I.duplicate_deliveries(_parsed(spark, tables_dir))


def dedup_feed_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts with redelivered messages removed (first line per message id),
    written partitioned by hour."""
    rows = I.dedup_posts(_parsed(spark, tables_dir))
    return publish_table(spark, rows, "dedup_posts", DEDUP_POSTS_SCHEMA, out_dir=out_dir)


def purge_deleted_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store posts and hashtags without the messages that delete notices withdraw; return the posts.

    A notice removes every copy of its message, landed before or after it.
    Messages without an id stay.
    """
    out = out_dir or work_dir(spark, "purged")
    parsed = _parsed(spark, tables_dir)
    withdrawn = stored(I.withdrawn_messages(parsed), "withdrawn")
    tags = I.to_hashtags(parsed, extra=("id_str",)).join(withdrawn, "id_str", "left_anti")
    write_partitioned(tags.select(*INGESTED_HASHTAGS_SCHEMA.fieldNames()), f"{out}/hashtags")
    posts = I.to_posts(parsed, with_id=True).join(withdrawn, "id_str", "left_anti")
    return publish_table(spark, posts, "posts", DEDUP_POSTS_SCHEMA, out_dir=f"{out}/posts")


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted lines that landed more than an hour after their timestamp."""
    return I.late_landings(_parsed(spark, tables_dir))


def _table_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _merge_new(spark: SparkSession, new: DataFrame, path: str, schema, key: list[str]) -> None:
    """Append the rows of ``new`` whose key is not yet in the table at ``path``.

    The batch is written once and compared with the hour partitions that it
    touches, so a rerun of the same batch adds nothing.
    """
    new = stored(new, "increment")
    existing = _table_or_none(spark, path, schema)
    if existing is not None:
        touched = existing.join(new.select("hour").distinct(), "hour", "left_semi")
        new = new.join(touched.select(*key), key, "left_anti")
    write_partitioned(new, path)


def ingest_increment(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Merge one batch of landed lines into the posts and hashtags tables under ``out_dir``.

    Late lines join the event-hour partitions earlier runs wrote; rows
    already present (same line) are skipped, so rerunning a batch changes
    nothing.
    """
    parsed = I.parse_feed(lines)
    _merge_new(spark, I.to_posts(parsed), f"{out_dir}/posts", INGESTED_POSTS_SCHEMA, ["hour", "line_id"])
    _merge_new(spark, I.to_hashtags(parsed), f"{out_dir}/hashtags", INGESTED_HASHTAGS_SCHEMA,
               ["hour", "line_id", "pos"])


# Landing-time split between the two runs: 2024-03-05 09:00:00 UTC.
INCREMENT_CUTOFF = dt.datetime(2024, 3, 5, 9, 0, 0, tzinfo=dt.timezone.utc)


def ingest_incremental_late(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            cutoff: dt.datetime = INCREMENT_CUTOFF) -> DataFrame:
    """Ingest lines landed before ``cutoff``, then merge the later landings
    (run twice, to show a rerun adds nothing); return the posts table."""
    out = out_dir or work_dir(spark, "incremental")
    lines = read_feed_lines(spark, tables_dir)
    before = F.col("landed_at") < F.lit(cutoff)
    ingest_increment(spark, lines.where(before), out)
    ingest_increment(spark, lines.where(~before), out)
    ingest_increment(spark, lines.where(~before), out)
    return read_partitioned(spark, f"{out}/posts", INGESTED_POSTS_SCHEMA)


def posts_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write posts as headerless five-column CSV and read it back."""
    path = out_dir or work_dir(spark, "posts_csv")
    write_posts_csv(read_posts(spark, tables_dir), path)
    return read_posts_csv(spark, path).select(*POSTS_SCHEMA.fieldNames())


def hashtags_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write hashtags as headerless three-column CSV and read it back."""
    path = out_dir or work_dir(spark, "hashtags_csv")
    write_hashtags_csv(read_hashtags(spark, tables_dir), path)
    return read_hashtags_csv(spark, path).select(*HASHTAGS_SCHEMA.fieldNames())
