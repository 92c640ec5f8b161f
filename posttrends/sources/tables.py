"""Stored tables: one Parquet dataset per table name in a tables folder.

Every reader declares its columns, so column pruning and filter pushdown
reach the Parquet scan and no schema inference runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule, load_rules
from posttrends.schemas import (
    FEED_LINE_SCHEMA,
    HASHTAGS_SCHEMA,
    KEYWORD_RULES_SCHEMA,
    POSTS_SCHEMA,
    STOP_WORDS_SCHEMA,
)

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "feed_lines"), FEED_LINE_SCHEMA)


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "posts"), POSTS_SCHEMA)


def read_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "hashtags"), HASHTAGS_SCHEMA)


def read_keyword_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "keyword_rules"), KEYWORD_RULES_SCHEMA)


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "stop_words"), STOP_WORDS_SCHEMA)


def keyword_rules(spark: SparkSession, tables_dir: str) -> list[KeywordRule]:
    return load_rules(read_keyword_rules(spark, tables_dir))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased stop words, in column ``word``."""
    words = read_stop_words(spark, tables_dir).where(F.col("word").isNotNull())
    return words.select(F.lower("word").alias("word")).distinct()


def write_partitioned(df: DataFrame, path: str, by: str = "hour", mode: str = "append") -> None:
    """Write a table as Parquet partitioned by ``by`` (one folder per bucket).

    Rows are only sorted inside each task, so an hour spread over many tasks
    is written by all of them in parallel; no shuffle concentrates a busy
    hour in one task.
    """
    df.sortWithinPartitions(by).write.mode(mode).partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


TABLE_READERS = {
    "feed_lines": read_feed_lines,
    "posts": read_posts,
    "hashtags": read_hashtags,
    "keyword_rules": read_keyword_rules,
    "stop_words": read_stop_words,
}


def register_views(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("posts", "hashtags")) -> None:
    """Register stored tables as temporary views, so reports can also be
    written in SQL, e.g. ``spark.sql("... WHERE hour = :h", args={"h": 3})``."""
    for name in names:
        TABLE_READERS[name](spark, tables_dir).createOrReplaceTempView(name)
