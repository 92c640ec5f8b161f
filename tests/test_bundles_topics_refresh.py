"""Hashtag bundles, topics and refreshed reports; all messages and posts are made up."""

import collections
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from posttrends.operators import bundles
from posttrends.operators.ingest import parse_feed
from posttrends.plans.refresh import refresh, refresh_reports
from posttrends.plans.suite import feed_to_reports
from posttrends.schemas import FEED_LINE_SCHEMA
from posttrends.sources.tables import keyword_rules, read_feed_lines, stop_words


def plain_bundles(messages):
    """All intersections of two or more messages, with how many hold each."""
    closed = set(messages)
    while more := {a & b for a in closed for b in closed if len(a & b) >= 3} - closed:
        closed |= more
    held = {c: sum(c <= m for m in messages) for c in closed if len(c) >= 3}
    return {c: n for c, n in held.items() if n > 1}


def test_bundles_equal_all_intersections(spark):
    pick = random.Random(8)
    tags = [[f"t{min(pick.randrange(12), pick.randrange(12))}" for _ in range(pick.randrange(8))] for _ in range(60)]
    tags += [[f"long{i}" for i in range(25)]] * 2 + [["A", "a", "b"], None, [None, "a", "b", "A"]]
    lines = []
    for i, own in enumerate([*tags, tags[0]]):
        entities = {} if own is None else {"entities": {"hashtags": [{"text": t} for t in own]}}
        lines.append((i, None, "f", json.dumps({"id_str": str(i % len(tags)), "timestamp_ms": "1", "text": "x",
                                                "user": {"id_str": "1", "screen_name": "u"}, **entities})))
    messages = [frozenset(t for t in own or [] if t) for own in tags]
    want = plain_bundles(messages)
    got = bundles.hashtag_bundles(parse_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA))).collect()
    assert {frozenset(r.tags): r.messages for r in got} == want and len(got) == len(want) > 20
    for r in got:
        alone = 1.0
        for tag in r.tags:
            alone *= sum(tag in m for m in messages) / len(messages)
        assert r.tags == sorted(r.tags) and r.lift == pytest.approx(r.messages / len(messages) / alone)


def test_refreshed_reports_equal_reports_made_at_once(spark, small_dir, scratch):
    out = f"{scratch}/reports"
    got = {(r.report, r.bucket): r for r in refresh_reports(spark, small_dir, out).collect()}
    lines = collections.Counter((r.report, r.bucket) for r in feed_to_reports(spark, small_dir).select("report", "bucket").collect())
    assert {key: r.lines_after for key, r in got.items()} == lines
    assert {r.status for r in got.values()} == {"new", "changed", "same"}
    assert all((r.status == "new") == (r.lines_before == 0) for r in got.values())

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(f"{out}/reports") for f in names if f.startswith("part-")}

    before = files()
    written = {tuple(part.split("=")[1] for part in path.split("/")[-3:-1]) for path in before}
    assert written == {(report, "all" if bucket is None else str(bucket)) for report, bucket in lines}
    none = read_feed_lines(spark, small_dir).limit(0)
    again = refresh(spark, none, keyword_rules(spark, small_dir), stop_words(spark, small_dir), out, "third")
    assert again.where("status != 'same' or lines_before != lines_after").count() == 0 and files() == before
    assert again.where(F.col("bucket").isNull()).count() == 4
