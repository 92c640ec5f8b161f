"""Approximate report jobs: sketches and samples for very large captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posttrends.operators import approx as X
from posttrends.session import work_dir
from posttrends.sources.tables import keyword_rules, read_hashtags, read_posts, stop_words


def approx_active_authors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per hour 0-23 (HyperLogLog++)."""
    return X.approx_active_authors_hourly(read_posts(spark, tables_dir))


def approx_authors_any_span(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct authors of every span of hours 0-23.

    The hourly author sketches are written to ``out_dir``; spans are answered
    from them without reading posts again.
    """
    path = out_dir or work_dir(spark, "author_sketches")
    X.author_sketches(read_posts(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return X.authors_any_span(spark.read.schema("hour int, authors binary").parquet(path))


def approx_distinct_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-stop words per hour 0-23."""
    return X.approx_distinct_words_hourly(read_posts(spark, tables_dir), stop_words(spark, tables_dir))


def approx_top_hashtags_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags with at least 1% of all rows, counts within 0.1% of all rows."""
    return X.approx_top_hashtags(read_hashtags(spark, tables_dir))


def approx_author_post_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of posts per author."""
    return X.approx_author_post_quantiles(read_posts(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of text length per hour 0-23."""
    return X.approx_text_length_quantiles(read_posts(spark, tables_dir))


def sampled_keyword_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword shares of all posts estimated from a 10% sample."""
    return X.sampled_keyword_shares(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))
