"""Jobs on a few rows written by hand, with the rows they must return."""

import json

import pytest

from posttrends.functions.keywords import KeywordRule
from posttrends.operators import activity, ingest, keywords, trends
from posttrends.plans import ingest as ingest_jobs
from posttrends.plans import reports, suite
from posttrends.schemas import HASHTAGS_SCHEMA, POSTS_SCHEMA, STOP_WORDS_SCHEMA
from posttrends.session import CAPTURE_START_MS, HOUR_MS

MINUTE = 60_000


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def posts(spark, *found):
    """Rows of (user_id, username, text, hour, timestamp_ms)."""
    return spark.createDataFrame(list(found), POSTS_SCHEMA)


def test_sessions_end_after_more_than_half_an_hour(spark):
    times = {"a": [-5 * MINUTE, 0, 30 * MINUTE, 60 * MINUTE + 1, 60 * MINUTE + 1], "b": [7]}
    made = [(user, "name", None, 0, t) for user, found in times.items() for t in found]
    assert rows(activity.author_sessions(posts(spark, *made)), "user_id", "start_ms") == [
        ("a", -5 * MINUTE, 30 * MINUTE, 3), ("a", 60 * MINUTE + 1, 60 * MINUTE + 1, 2), ("b", 7, 7, 1)]


def test_half_of_a_tags_authors(spark):
    uses = [("x", "u3", 5), ("x", "u1", 5), ("x", "u1", 1_000_000), ("x", "u2", 70_000), ("x", "u4", 70_001),
            ("x", "u5", 900_000), ("X", "u9", 8), ("y", "u1", 3), ("y", "u2", 200_000)]
    tags = spark.createDataFrame(uses, "hashtag string, user_id string, timestamp_ms long")
    assert rows(trends.hashtag_adoption(tags), "hashtag") == [
        ("X", 8, "u9", 1, 8), ("x", 5, "u1", 5, 70_000), ("y", 3, "u1", 2, 3)]


def test_context_words_count_once_per_post(spark):
    rules = [KeywordRule(1, "flu", "flu", True, True)]
    made = posts(spark, ("1", "a", "flu shot shot the", 0, 0), ("1", "a", "big shot", 0, 0), ("1", "a", None, 0, 0),
                 ("1", "a", "flu", 0, 0))
    stop = spark.createDataFrame([("The", "en")], STOP_WORDS_SCHEMA)
    assert rows(keywords.keyword_context_words(made, rules, stop), "word") == [
        ("flu", "flu", 2, 2, pytest.approx(2.0)), ("flu", "shot", 1, 2, pytest.approx(1.0))]


def test_authors_are_merged_under_their_latest_name(spark):
    made = posts(spark, ("1", "old", "", 0, 10), ("1", "new", "", 2, 20), ("2", "b", "", 1, 5))
    assert rows(activity.top_authors_by_id(made), "rank") == [(1, "1", "new", 2), (2, "2", "b", 1)]
    assert rows(activity.author_activity_profile(made), "user_id") == [("1", 2, 2, 10, 20, 2), ("2", 1, 1, 5, 5, 1)]


def test_new_tags_appear_in_their_first_hour(spark):
    tags = spark.createDataFrame([("a", 0, 0), ("a", 1, 0), ("b", 1, 0), ("b", 1, 0)], HASHTAGS_SCHEMA)
    found = trends.new_hashtags_hourly(tags).select("hour", "hashtag")
    assert {tuple(r) for r in found.collect()} == {(0, "a"), (1, "b")}


def feed(spark, folder, *messages):
    """A tables folder with these made-up messages as feed lines."""
    lines = [(i, None, "file", json.dumps(m)) for i, m in enumerate(messages)]
    schema = "line_id long, landed_at timestamp, batch_file string, value string"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{folder}/feed_lines.parquet")
    return folder


def message(id_str, text, hour=0, tags=()):
    return {"id_str": id_str, "text": text, "timestamp_ms": str(CAPTURE_START_MS + hour * HOUR_MS),
            "user": {"id_str": "u", "screen_name": "n"}, "entities": {"hashtags": [{"text": t} for t in tags]}}


def test_withdrawn_messages_leave_both_tables(spark, scratch):
    notice = {"delete": {"status": {"id_str": "7", "user_id_str": "8"}}}
    tables = feed(spark, scratch, message("7", "early", tags=["gone"]), notice, notice, message("7", "late"),
                  message("8", "stays", tags=["kept"]), message(None, "no id"))
    left = ingest_jobs.purge_deleted_posts(spark, tables, f"{scratch}/out")
    assert rows(left.select("line_id", "id_str", "text"), "line_id") == [(4, "8", "stays"), (5, None, "no id")]
    assert [r.hashtag for r in spark.read.parquet(f"{scratch}/out/hashtags").collect()] == ["kept"]


def test_feed_to_reports_equals_reports_of_ingested_tables(spark, small_dir, scratch):
    lines = suite.feed_to_reports(spark, small_dir, f"{scratch}/run")
    assert lines.columns == ["report", "bucket", "rank", "item", "item2", "n"]
    tags = spark.read.parquet(f"{scratch}/run/tables/hashtags")
    expected = rows(reports.R.top_hashtags_hourly(tags), "hour", "rank")
    found = lines.where("report = 'top_hashtags_hourly'").select("bucket", "rank", "item", "n")
    assert rows(found, "bucket", "rank") == expected
    assert {r.report for r in lines.select("report").distinct().collect()} == set(suite.SUITE_REPORTS)
    with pytest.raises(FileExistsError):
        suite.feed_to_reports(spark, small_dir, f"{scratch}/run")


def test_tags_can_carry_author_and_message_id(spark, scratch):
    tables = feed(spark, scratch, message("7", "x", tags=["t"]))
    parsed = ingest.parse_feed(spark.read.parquet(f"{tables}/feed_lines.parquet"))
    assert rows(ingest.to_hashtags(parsed, extra=("user_id", "id_str")).select("user_id", "id_str"), "id_str") == [("u", "7")]
