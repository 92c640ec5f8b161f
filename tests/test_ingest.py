"""Admission, quarantine reasons, tags and CSV round trips on hand-made feed lines.

Every message below is made up for the test."""

import datetime as dt
import json

from posttrends.operators import ingest as I
from posttrends.schemas import FEED_LINE_SCHEMA, POSTS_SCHEMA
from posttrends.sources.csv import read_posts_csv, write_posts_csv

T0 = 1709542800000
LONG = "x" * 150


def msg(**kw):
    base = {"id_str": "1", "timestamp_ms": str(T0 + 5), "user": {"id_str": "7", "screen_name": "u7"},
            "text": "short text"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


LINES = [
    # (value, default posts, default tags, legacy posts, legacy tags, reason)
    (msg(extended_tweet={"full_text": LONG}, entities={"hashtags": []}), 1, 0, 1, 0, None),
    (msg(extended_tweet={"full_text": LONG}, entities={"hashtags": [{"text": "a"}, {"text": "a"}, {"text": "A"}]}),
     1, 3, 0, 3, None),
    (msg(), 1, 0, 0, 0, None),
    (msg(entities={"hashtags": [{"text": "t"}]}), 1, 1, 0, 0, None),
    (msg(extended_tweet={"full_text": ""}, entities={"hashtags": []}), 1, 0, 1, 0, None),
    (msg(extended_tweet={"full_text": LONG}), 1, 0, 0, 0, None),
    (msg(user=...), 0, 0, 0, 0, "no_author"),
    (msg(user={"id_str": "7", "screen_name": None}), 0, 0, 0, 0, "no_author"),
    (msg(timestamp_ms=...), 0, 0, 0, 0, "no_time"),
    (msg(timestamp_ms="n/a"), 0, 0, 0, 0, "bad_time"),
    (msg(text=None), 0, 0, 0, 0, "no_text"),
    ('{"id_str":"9","text":"cut', 0, 0, 0, 0, "broken_json"),
    ('{"delete":{"status":{"id_str":"3"}}}', 0, 0, 0, 0, "not_a_post"),
    ('{"limit":{"track":4}}', 0, 0, 0, 0, "not_a_post"),
    ('[1, 2]', 0, 0, 0, 0, "broken_json"),
    (msg() + " trailing", 0, 0, 0, 0, "broken_json"),
    (msg() + msg(), 0, 0, 0, 0, "broken_json"),
    (msg(text="braces }{ inside"), 1, 0, 0, 0, None),
    (msg() + "}", 0, 0, 0, 0, "broken_json"),
    (msg() + " x}", 0, 0, 0, 0, "broken_json"),
    (msg().replace('"', "'"), 0, 0, 0, 0, "broken_json"),
    (msg(timestamp_ms=f"{T0}\n"), 0, 0, 0, 0, "bad_time"),
    (msg(limit={"track": 1}), 1, 0, 0, 0, None),
    (msg(entities=[1, 2]), 1, 0, 0, 0, None),
    (msg(entities={"hashtags": "none"}), 1, 0, 0, 0, None),
    (msg(user="someone"), 0, 0, 0, 0, "no_author"),
    ('{"delete":null}', 0, 0, 0, 0, "not_a_post"),
    (json.dumps({"id_str": "2", "timestamp_ms": T0, "user": {"id_str": "8", "screen_name": "n"}, "text": "num"}),
     1, 0, 0, 0, None),
]


def lines_df(spark):
    landed = dt.datetime(2024, 3, 4, 9, 30, tzinfo=dt.timezone.utc)
    rows = [(i, landed, "f1", v) for i, (v, *_rest) in enumerate(LINES)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_admission_counts(spark):
    parsed = I.parse_feed(lines_df(spark))
    posts = {r.line_id for r in I.to_posts(parsed).collect()}
    tags = [r.line_id for r in I.to_hashtags(parsed).collect()]
    lposts = {r.line_id for r in I.to_posts(parsed, legacy=True).collect()}
    ltags = [r.line_id for r in I.to_hashtags(parsed, legacy=True).collect()]
    for i, (_, p, t, lp, lt, _) in enumerate(LINES):
        assert (i in posts) == bool(p), i
        assert tags.count(i) == t, i
        assert (i in lposts) == bool(lp), i
        assert ltags.count(i) == lt, i


def test_quarantine_reasons(spark):
    parsed = I.parse_feed(lines_df(spark))
    got = {r.line_id: r.reason for r in I.quarantine(parsed).collect()}
    want = {i: reason for i, (*_x, reason) in enumerate(LINES) if reason}
    assert got == want
    summary = {r.reason: r.lines for r in I.validation_summary(parsed).collect()}
    assert sum(summary.values()) == len(LINES)


def test_best_text_hour_and_positions(spark):
    parsed = I.parse_feed(lines_df(spark))
    posts = {r.line_id: r for r in I.to_posts(parsed).collect()}
    assert posts[0].text == LONG and posts[2].text == "short text" and posts[4].text == "short text"
    assert posts[0].hour == 0 and posts[0].timestamp_ms == T0 + 5
    tags = sorted((r.pos, r.hashtag) for r in I.to_hashtags(parsed).collect() if r.line_id == 1)
    assert tags == [(1, "a"), (2, "a"), (3, "A")]


def test_posts_csv_round_trip_keeps_spaces(spark, scratch):
    rows = [("1", "a", " flu ", 0, 1), ("2", "b", "x\ry", 1, 2), ("3", "c", None, 2, 3),
            ("4", "d", 'q"uo\\te\t', 3, 4), ("1", "a", " flu ", 0, 1)]
    df = spark.createDataFrame(rows, POSTS_SCHEMA)
    path = f"{scratch}/posts_csv"
    write_posts_csv(df, path)
    back = sorted(read_posts_csv(spark, path).collect(), key=lambda r: (r.user_id, r.hour))
    assert [tuple(r) for r in back] == sorted(
        [("1", "a", " flu ", 0, 1), ("1", "a", " flu ", 0, 1), ("2", "b", "x\ty", 1, 2), ("3", "c", None, 2, 3),
         ("4", "d", 'q"uo\\te\t', 3, 4)], key=lambda r: (r[0], r[3]))
    write_posts_csv(df, path)
    assert read_posts_csv(spark, path).count() == 2 * len(rows)


def test_reports_keep_texts_exactly(spark, scratch):
    from posttrends.sources.csv import read_report, write_report

    texts = [" flu ", "a\rb", "c\r\nd\n", 'say "x", \\ and \\"', "", None, "\t"]
    write_report(spark.createDataFrame([(t,) for t in texts], "text string"), f"{scratch}/texts")
    back = [r.text for r in read_report(spark, f"{scratch}/texts", "text string").collect()]
    assert sorted(back, key=str) == sorted(texts, key=str)


def test_report_sink_refuses_existing_folder(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from posttrends.sources.csv import write_report

    df = spark.createDataFrame([(0, "a", 1), (1, "b", 2)], "hour int, hashtag string, n long")
    write_report(df, f"{scratch}/r", by="hour")
    back = spark.read.schema("hashtag string, n long, hour int").csv(f"{scratch}/r")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1, 0), ("b", 2, 1)]
    with pytest.raises(AnalysisException):
        write_report(df, f"{scratch}/r", by="hour")
