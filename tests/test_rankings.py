"""Tie breaks, whole-capture leaders and plan shape of the rankings."""

import contextlib
import io

from pyspark.sql import functions as F

from posttrends.operators import reports as R
from posttrends.schemas import HASHTAGS_SCHEMA


def test_ties_break_on_key(spark):
    rows = [(f"t{i:02d}", 0, 1) for i in range(17)]
    got = R.top_hashtags_hourly(spark.createDataFrame(rows, HASHTAGS_SCHEMA)).orderBy("rank").collect()
    assert [r.hashtag for r in got] == [f"t{i:02d}" for i in range(15)]
    assert [r.rank for r in got] == list(range(1, 16))


def test_sixteenth_everywhere_can_lead_total(spark):
    rows = []
    for h in range(24):
        for j in range(15):
            rows += [(f"h{h}_{j}", h, 0)] * 3
        rows += [("steady", h, 0)] * 2
    df = spark.createDataFrame(rows, HASHTAGS_SCHEMA)
    hourly = R.top_hashtags_hourly(df)
    assert hourly.where(F.col("hashtag") == "steady").count() == 0
    assert R.top_hashtags_total(df).where(F.col("rank") == 1).first().hashtag == "steady"


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_hourly_ranking_limits_before_shuffle(spark, small_dir):
    from posttrends.sources.tables import read_hashtags

    plan = _plan(R.top_hashtags_hourly(read_hashtags(spark, small_dir)))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_total_ranking_is_take_ordered(spark, small_dir):
    from posttrends.sources.tables import read_posts

    plan = _plan(R.top_users_total(read_posts(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from posttrends.sources.tables import read_posts

    df = R.top_users_hourly(read_posts(spark, small_dir))
    formatted = _plan(df, "formatted")
    read_schema = [line for line in formatted.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("text" not in line for line in read_schema)
    assert any("PushedFilters" in line and "hour" in line for line in formatted.splitlines())


def test_block_counts_exceed_disjoint_by_boundary_hours(spark, small_dir):
    from posttrends.operators.counts import user_counts
    from posttrends.sources.tables import read_posts

    posts = read_posts(spark, small_dir)
    inclusive = user_counts(R.with_block(posts), by="block").agg(F.sum("n")).first()[0]
    disjoint = user_counts(R.with_block(posts, inclusive_end=False), by="block").agg(F.sum("n")).first()[0]
    boundary = posts.where(F.col("hour").isin(12, 24)).count()
    assert inclusive - disjoint == boundary


def test_sql_over_registered_views(spark, small_dir):
    from posttrends.sources.tables import register_views

    register_views(spark, small_dir)
    got = spark.sql("SELECT hashtag, count(*) AS n FROM hashtags WHERE hour = :h GROUP BY hashtag "
                    "ORDER BY n DESC, hashtag LIMIT 15", args={"h": 3}).collect()
    want = R.top_hashtags_hourly(spark.table("hashtags")).where(F.col("hour") == 3).orderBy("rank").collect()
    assert [(r.hashtag, r.n) for r in got] == [(r.hashtag, r.n) for r in want]


def test_chart_keep_filter(spark):
    rows = [("あ", 0, 0)] * 5 + [("b", 0, 0)] * 3 + [("c", 0, 0)]
    df = spark.createDataFrame(rows, HASHTAGS_SCHEMA)
    got = R.chart_series_hashtags(df, keep=F.col("hashtag").rlike("^[a-z]+$")).orderBy("rank").collect()
    assert [(r.rank, r.label, r.value) for r in got] == [(1, "b", 3), (2, "c", 1)]
