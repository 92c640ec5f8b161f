"""Headerless CSV for table interchange and for report outputs.

Table sinks keep text exactly: leading and trailing spaces survive, and
each carriage return becomes a tab so no row splits in two when read back.
Reports quote every value and fail if their folder already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.schemas import HASHTAGS_SCHEMA, POSTS_SCHEMA

_KEEP_SPACES = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Every text in quotes, quotes doubled: line breaks inside a text are then part of it.
_EXACT = {**_KEEP_SPACES, "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "",
          "lineSep": "\n"}


def _write_table_csv(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).options(**_KEEP_SPACES).csv(path)


def write_posts_csv(posts: DataFrame, path: str, mode: str = "append") -> None:
    """Append posts as five headerless columns: user_id, username, text, hour, timestamp_ms."""
    out = posts.select(
        "user_id", "username",
        F.translate(F.col("text"), "\r", "\t").alias("text"),
        "hour", "timestamp_ms",
    )
    _write_table_csv(out, path, mode)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTS_SCHEMA).options(**_KEEP_SPACES).csv(path)


def write_hashtags_csv(hashtags: DataFrame, path: str, mode: str = "append") -> None:
    """Append hashtags as three headerless columns: hashtag, hour, timestamp_ms."""
    _write_table_csv(hashtags.select("hashtag", "hour", "timestamp_ms"), path, mode)


def read_hashtags_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HASHTAGS_SCHEMA).options(**_KEEP_SPACES).csv(path)


def write_report(df: DataFrame, path: str, by: str | None = None, single_file: bool = False) -> None:
    """Write a report as headerless CSV; fails when ``path`` already exists.

    Texts are written exactly, with edge spaces, quotes and line breaks of any
    kind (read them back with ``read_report``). With ``by`` the rows land in one
    sub-folder per bucket value. Reports are written by as many tasks as hold
    rows; ``single_file`` writes one file in the rows' order and is meant only
    for reports of bounded size (a top-k list).
    """
    if single_file:
        df = df.coalesce(1)
    elif by is not None:
        df = df.sortWithinPartitions(by)
    writer = df.write.mode("errorifexists").options(**_EXACT)
    if by is not None:
        writer = writer.partitionBy(by)
    writer.csv(path)


def replace_reports(df: DataFrame, path: str, by: list[str]) -> None:
    """Write report folders ``by`` name and bucket; of those already there only the ones in ``df`` are replaced."""
    writer = df.sortWithinPartitions(*by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**_EXACT).partitionBy(*by).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a written report; with buckets, name their column last in ``schema``."""
    return spark.read.schema(schema).options(**_EXACT, multiLine="true").csv(path)
