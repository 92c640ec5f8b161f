"""The report suite, incremental ingest and model jobs."""

import pytest
from pyspark.sql import functions as F

from posttrends.operators import reports as R
from posttrends.plans import ingest as J
from posttrends.plans.suite import report_suite
from posttrends.schemas import INGESTED_POSTS_SCHEMA
from posttrends.sources.csv import read_report
from posttrends.sources.tables import keyword_rules, read_feed_lines, read_hashtags, read_posts
from posttrends.sources.tables import read_partitioned


def test_suite_equals_single_reports_and_refuses_existing(spark, small_dir, scratch):
    out = f"{scratch}/suite"
    summary = {(r.report, r.bucket): (r.rows, r.total_n) for r in report_suite(spark, small_dir, out).collect()}
    posts = read_posts(spark, small_dir)
    single = R.top_users_hourly(posts)
    for r in single.groupBy("hour").agg(F.count(F.lit(1)).alias("c"), F.sum("n").alias("s")).collect():
        assert summary[("top_users_hourly", r.hour)] == (r.c, r.s)
    total = R.keyword_counts_total(posts, keyword_rules(spark, small_dir)).agg(F.sum("n")).first()[0]
    assert summary[("keyword_counts_total", None)][1] == total == posts.count()
    back = read_report(spark, f"{out}/top_hashtags_hourly", "rank int, hashtag string, n long, hour int")
    assert back.count() == sum(v[0] for k, v in summary.items() if k[0] == "top_hashtags_hourly")
    with pytest.raises(FileExistsError):
        report_suite(spark, small_dir, out)


def test_incremental_ingest_is_idempotent(spark, small_dir, scratch):
    out = f"{scratch}/inc"
    lines = read_feed_lines(spark, small_dir)
    cut = F.lit("2024-03-05 09:00:00").cast("timestamp")
    J.ingest_increment(spark, lines.where(F.col("landed_at") < cut), out)
    first = read_partitioned(spark, f"{out}/posts", INGESTED_POSTS_SCHEMA).count()
    J.ingest_increment(spark, lines.where(F.col("landed_at") >= cut), out)
    after = read_partitioned(spark, f"{out}/posts", INGESTED_POSTS_SCHEMA)
    n = after.count()
    J.ingest_increment(spark, lines.where(F.col("landed_at") >= cut), out)
    assert read_partitioned(spark, f"{out}/posts", INGESTED_POSTS_SCHEMA).count() == n > first
    full = J.ingest_posts(spark, small_dir, f"{scratch}/full")
    assert sorted(r.line_id for r in after.collect()) == sorted(r.line_id for r in full.collect())


def test_increments_leave_nothing_cached(spark, small_dir, scratch):
    lines = read_feed_lines(spark, small_dir)
    for _ in range(2):
        J.ingest_increment(spark, lines, f"{scratch}/inc")
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_single_hour_report_files_and_rows(spark, small_dir, scratch):
    from posttrends.plans.reports import single_hour_report

    rows = single_hour_report(spark, small_dir, 3, f"{scratch}/h").collect()
    want = R.top_hashtags_hourly(read_hashtags(spark, small_dir)).where("hour = 3").orderBy("rank").collect()
    assert [(r.rank, r.item, r.n) for r in sorted((r for r in rows if r.report == "top_hashtags_hourly"),
                                                  key=lambda r: r.rank)] == [(r.rank, r.hashtag, r.n) for r in want]
    back = read_report(spark, f"{scratch}/h/top_hashtags_hourly", "rank int, hashtag string, n long")
    assert [r.rank for r in back.collect()] == [r.rank for r in want] and len(back.inputFiles()) == 1
    with pytest.raises(FileExistsError):
        single_hour_report(spark, small_dir, 3, f"{scratch}/h")
