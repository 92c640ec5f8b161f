"""Streaming jobs equal their batch counterparts, also across a restart.

The feed lines are made up for the test and landed as small files."""

import datetime as dt
import json

from pyspark.sql import functions as F

from posttrends.functions.keywords import DEFAULT_RULES
from posttrends.operators import ingest as I
from posttrends.schemas import FEED_LINE_SCHEMA, INGESTED_POSTS_SCHEMA
from posttrends.sources.landing import write_landing_file
from posttrends.sources.tables import read_partitioned
from posttrends.streaming import jobs as S

T0 = 1709542800000
START = dt.datetime(2024, 3, 4, 9, 0, tzinfo=dt.timezone.utc)


def make_lines():
    lines = []
    for i in range(60):
        hour = i % 5
        ts = T0 + hour * 3_600_000 + i * 1000
        tags = [{"text": f"t{i % 3}"}] + ([{"text": "T0"}] if i % 4 == 0 else [])
        text = ["got the flu today", "headache again", "nothing here", "Trump and measles"][i % 4]
        m = {"id_str": str(1000 + i), "timestamp_ms": str(ts),
             "user": {"id_str": str(i % 7), "screen_name": f"u{i % 7}"}, "text": text,
             "entities": {"hashtags": tags}}
        landed = START + dt.timedelta(minutes=10 * i)
        lines.append((i, landed, f"b{i // 10}", json.dumps(m)))
    # a redelivery of line 3 five minutes later, a late line, a broken line and a notice
    lines.append((60, START + dt.timedelta(minutes=35), "b3", lines[3][3]))
    late = {"id_str": "2000", "timestamp_ms": str(T0 + 3_600_000), "user": {"id_str": "9", "screen_name": "late"},
            "text": "late flu post", "entities": {"hashtags": [{"text": "late"}]}}
    lines.append((61, START + dt.timedelta(hours=9), "b5", json.dumps(late)))
    lines.append((62, START + dt.timedelta(hours=9, minutes=1), "b5", '{"id_str": "x", "text": '))
    lines.append((63, START + dt.timedelta(hours=9, minutes=2), "b5", '{"delete": {"status": {}}}'))
    return lines


def land(spark, landing, lines, batches):
    by_batch = {}
    for row in lines:
        by_batch.setdefault(row[2], []).append(row)
    for b in batches:
        write_landing_file(spark.createDataFrame(by_batch[b], FEED_LINE_SCHEMA), f"{landing}/{b}")


def batch_frames(spark, lines):
    parsed = I.parse_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA))
    return I.to_posts(parsed), I.to_hashtags(parsed)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingest_stream_equals_batch_across_restart(spark, scratch):
    lines = make_lines()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/ckpt"
    land(spark, landing, lines, ["b0", "b1", "b2"])
    S.wait_all(S.start_ingest(spark, landing, out, ckpt))
    first = rows(read_partitioned(spark, f"{out}/posts", INGESTED_POSTS_SCHEMA), ["line_id", "text", "hour"])
    land(spark, landing, lines, ["b3", "b4", "b5"])
    S.wait_all(S.start_ingest(spark, landing, out, ckpt))
    S.wait_all(S.start_ingest(spark, landing, out, ckpt))
    posts, tags = batch_frames(spark, lines)
    got = read_partitioned(spark, f"{out}/posts", INGESTED_POSTS_SCHEMA)
    assert rows(got, got.columns) == rows(posts, got.columns)
    assert set(first) <= set(rows(got, ["line_id", "text", "hour"]))
    got_tags = spark.read.parquet(f"{out}/hashtags")
    assert rows(got_tags, ["line_id", "pos", "hashtag", "hour"]) == rows(tags, ["line_id", "pos", "hashtag", "hour"])
    late = got.where(F.col("line_id") == 61).first()
    assert late.hour == 1


def test_live_counts_equal_batch(spark, scratch):
    lines = make_lines()
    landing = f"{scratch}/landing"
    for part in (["b0", "b1"], ["b2", "b3", "b4", "b5"]):
        land(spark, landing, lines, part)
        S.wait_all([S.start_live_counts(S.hashtag_counts_stream(spark, landing), f"{scratch}/tags", f"{scratch}/c1"),
                    S.start_live_counts(S.keyword_counts_stream(spark, landing, list(DEFAULT_RULES)),
                                        f"{scratch}/kw", f"{scratch}/c2")])
    posts, tags = batch_frames(spark, lines)
    want = rows(tags.groupBy("hour", "hashtag").count(), ["hour", "hashtag", "count"])
    assert rows(S.current_counts(spark, f"{scratch}/tags", ["hour", "hashtag"]), ["hour", "hashtag", "n"]) == want
    from posttrends.operators.counts import label_counts

    want_kw = rows(label_counts(posts, list(DEFAULT_RULES)), ["hour", "keyword", "n"])
    got_kw = rows(S.current_counts(spark, f"{scratch}/kw", ["hour", "keyword"]), ["hour", "keyword", "n"])
    assert [tuple(str(x) for x in r) for r in got_kw] == [tuple(str(x) for x in r) for r in want_kw]


def test_dedup_stream_drops_redelivery(spark, scratch):
    lines = make_lines()
    landing = f"{scratch}/landing"
    land(spark, landing, lines, ["b0", "b1", "b2", "b3", "b4", "b5"])
    S.wait_all([S.start_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")])
    # Lands after the rest, three hours behind: a new message, and a copy of one from the first run.
    new = json.dumps({"id_str": "3000", "timestamp_ms": str(T0), "user": {"id_str": "1", "screen_name": "x"}, "text": "t"})
    late = [(70, START + dt.timedelta(hours=6), "b9", new), (71, START + dt.timedelta(hours=6), "b9", lines[3][3])]
    land(spark, landing, late, ["b9"])
    S.wait_all([S.start_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")])
    got = {r.line_id for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert 70 in got and 71 not in got
    got.discard(70)
    posts, _ = batch_frames(spark, lines)
    assert got == {r.line_id for r in posts.collect()} - {60}



def test_snapshot_keeps_current_counts(spark, scratch):
    lines = make_lines()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/tags", f"{scratch}/ckpt"
    land(spark, landing, lines, ["b0", "b1", "b2"])
    S.wait_all([S.start_live_counts(S.hashtag_counts_stream(spark, landing), out, ckpt)])
    assert S.snapshot_counts(spark, out, ["hour", "hashtag"]) is not None
    land(spark, landing, lines, ["b3", "b4", "b5"])
    S.wait_all([S.start_live_counts(S.hashtag_counts_stream(spark, landing), out, ckpt)])
    _, tags = batch_frames(spark, lines)
    want = rows(tags.groupBy("hour", "hashtag").count(), ["hour", "hashtag", "count"])
    assert rows(S.current_counts(spark, out, ["hour", "hashtag"]), ["hour", "hashtag", "n"]) == want
    S.snapshot_counts(spark, out, ["hour", "hashtag"])
    assert rows(S.current_counts(spark, out, ["hour", "hashtag"]), ["hour", "hashtag", "n"]) == want
