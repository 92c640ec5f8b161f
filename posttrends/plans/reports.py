"""Batch report jobs over the stored posts and hashtags tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.functions.buckets import in_hour
from posttrends.operators import reports as R
from posttrends.plans.publish import exists, publish_report
from posttrends.session import work_dir
from posttrends.sources.csv import write_report
from posttrends.sources.stored import stored
from posttrends.sources.tables import keyword_rules, read_hashtags, read_posts, register_views, stop_words


def top_hashtags_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 15 hashtags in each hour 0-23, one CSV folder per hour."""
    report = R.top_hashtags_hourly(read_hashtags(spark, tables_dir))
    return publish_report(spark, report, "top_hashtags_hourly", by="hour", out_dir=out_dir)


def top_users_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 15 (user_id, username) pairs by posts in each hour 0-23."""
    report = R.top_users_hourly(read_posts(spark, tables_dir))
    return publish_report(spark, report, "top_users_hourly", by="hour", out_dir=out_dir)


def keyword_counts_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts per tracked keyword label (null = unmatched) in each hour 0-23."""
    report = R.keyword_counts_hourly(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))
    return publish_report(spark, report, "keyword_counts_hourly", by="hour", out_dir=out_dir)


def keyword_texts_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Health-related texts per hour 0-23 (any extracted rule matches)."""
    report = R.keyword_texts(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir), by="hour")
    return publish_report(spark, report, "keyword_texts_hourly", by="hour", out_dir=out_dir)


def top_words_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 15 non-stop words by occurrences in each hour 0-23."""
    report = R.top_words_hourly(read_posts(spark, tables_dir), stop_words(spark, tables_dir))
    return publish_report(spark, report, "top_words_hourly", by="hour", out_dir=out_dir)


def top_words_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's original word report, with its empty stop-word groups."""
    return R.top_words_legacy(read_posts(spark, tables_dir), stop_words(spark, tables_dir))


def top_users_block(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 15 authors per 12-hour block; hour 12 counts in both blocks."""
    report = R.top_users_block(read_posts(spark, tables_dir))
    return publish_report(spark, report, "top_users_block", by="block", out_dir=out_dir)


def top_users_block_disjoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 authors per 12-hour block, blocks not overlapping (hours 0-23)."""
    return R.top_users_block(read_posts(spark, tables_dir), inclusive_end=False)


def top_hashtags_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 hashtags per 12-hour block (hours 0-12 and 12-24)."""
    return R.top_hashtags_block(read_hashtags(spark, tables_dir))


def top_words_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 non-stop words per 12-hour block (hours 0-12 and 12-24)."""
    return R.top_words_block(read_posts(spark, tables_dir), stop_words(spark, tables_dir))


def keyword_texts_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export corpus: every health-related text over the whole capture."""
    report = R.keyword_texts(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir), by=None)
    return publish_report(spark, report, "keyword_texts_total", out_dir=out_dir)


def keyword_counts_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts per keyword label over the whole capture."""
    report = R.keyword_counts_total(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))
    return publish_report(spark, report, "keyword_counts_total", out_dir=out_dir)


def top_users_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 15 authors (name pairs) over the whole capture."""
    report = R.top_users_total(read_posts(spark, tables_dir))
    return publish_report(spark, report, "top_users_total", out_dir=out_dir)


def top_hashtags_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 15 hashtags over the whole capture."""
    report = R.top_hashtags_total(read_hashtags(spark, tables_dir))
    return publish_report(spark, report, "top_hashtags_total", out_dir=out_dir)


def top_words_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 non-stop words over the whole capture."""
    return R.top_words_total(read_posts(spark, tables_dir), stop_words(spark, tables_dir))


def chart_series_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most active authors as (rank, label, value) chart rows."""
    return R.chart_series_users(read_posts(spark, tables_dir))


def chart_series_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post count per tracked keyword as (label, value) chart rows."""
    return R.chart_series_keywords(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))


def chart_series_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most used hashtags as (rank, label, value) chart rows."""
    return R.chart_series_hashtags(read_hashtags(spark, tables_dir))


def single_hour_report(spark: SparkSession, tables_dir: str, hour: int = 12, out_dir: str | None = None) -> DataFrame:
    """The five hourly reports of one stored hour, as (report, rank, item, item2, n).

    Posts and hashtags are registered as SQL views. Each ranked report is also
    written as a single headerless CSV file in rank order, the texts as CSV;
    the run fails before writing when one of the folders exists.
    """
    out = out_dir or work_dir(spark, "single_hour_report")
    register_views(spark, tables_dir)
    posts, tags = (spark.table(name).where(in_hour("hour", hour)) for name in ("posts", "hashtags"))
    rules, until = keyword_rules(spark, tables_dir), hour + 1
    keyword_order = [F.col("n").desc(), F.col("keyword").asc_nulls_first()]
    keywords = R.keyword_counts_hourly(posts, rules, until).withColumn(
        "rank", F.row_number().over(Window.partitionBy("hour").orderBy(*keyword_order)))
    ranked = {
        "top_hashtags_hourly": (R.top_hashtags_hourly(tags, hours=until), "hashtag", None),
        "top_users_hourly": (R.top_users_hourly(posts, hours=until), "user_id", "username"),
        "keyword_counts_hourly": (keywords, "keyword", None),
        "top_words_hourly": (R.top_words_hourly(posts, stop_words(spark, tables_dir), hours=until), "word", None),
    }
    taken = [name for name in (*ranked, "keyword_texts_hourly") if exists(spark, f"{out}/{name}")]
    if taken:
        raise FileExistsError(f"report folders already exist in {out}: {taken}")
    none = F.lit(None)
    parts = []
    for name, (report, item, item2) in ranked.items():
        rows = stored(report.select("rank", F.col(item).alias("item"), (F.col(item2) if item2 else none.cast("string"))
                                    .alias("item2"), "n"), f"single-hour-{name}")
        lines = rows.orderBy("rank").select("rank", "item", *(["item2"] if item2 else []), "n")
        write_report(lines, f"{out}/{name}", single_file=True)
        parts.append(rows.select(F.lit(name).alias("report"), "*"))
    texts = R.keyword_texts(posts, rules, by="hour", hours=until).select("text")
    write_report(texts, f"{out}/keyword_texts_hourly")
    parts.append(texts.select(F.lit("keyword_texts_hourly").alias("report"), none.cast("int").alias("rank"),
                              F.col("text").alias("item"), none.cast("string").alias("item2"), none.cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)
