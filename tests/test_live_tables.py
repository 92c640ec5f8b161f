"""Versioned tables, delete notices and rank changes over a stream of made-up feed lines."""

import collections
import datetime as dt
import json
import random

import pytest

from posttrends.operators import ingest as I
from posttrends.schemas import FEED_LINE_SCHEMA
from posttrends.sources.landing import write_landing_file
from posttrends.streaming import rankings, tables
from posttrends.streaming.jobs import wait_all

T0 = 1709542800000
START = dt.datetime(2024, 3, 4, 9, 0, tzinfo=dt.timezone.utc)


def made_up_lines():
    """Five hours of messages with tags, delete notices before and after their messages, and broken lines."""
    pick = random.Random(2)
    lines = []
    for i in range(300):
        landed = START + dt.timedelta(minutes=i if i < 120 else i + 70)
        if i % 11 == 0:
            value = json.dumps({"delete": {"status": {"id_str": str(pick.randrange(320))}}})
        elif i % 37 == 0:
            value = '{"cut'
        else:
            tags = [{"text": f"t{min(pick.randrange(30), pick.randrange(30))}"} for _ in range(i % 4)]
            value = json.dumps({"id_str": str(i - i % 2) if i % 13 else None, "text": "post", "entities": {"hashtags": tags},
                                "timestamp_ms": str(T0 + (i // 70) * 3_600_000), "user": {"id_str": "1", "screen_name": "u"}})
        lines.append((i, landed, "f", value))
    return lines


def land(spark, folder, lines, cuts):
    for start, end in zip(cuts, cuts[1:], strict=False):
        rows = spark.createDataFrame(lines[start:end], FEED_LINE_SCHEMA).coalesce(1)
        write_landing_file(rows, f"{folder}/{start:05d}")


def plain_tables(spark, lines):
    parsed = I.parse_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA))
    tags = I.to_hashtags(parsed, extra=("id_str",)).select("line_id", "pos", "id_str", "hashtag", "hour", "timestamp_ms")
    return {"posts": I.to_posts(parsed, with_id=True).collect(), "hashtags": tags.collect()}


def test_versions_hold_both_tables_in_step(spark, scratch, monkeypatch):
    lines = made_up_lines()
    land(spark, f"{scratch}/in", lines, [0, 50, 100, 170])

    def start(**options):
        return tables.start_versions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", **options)

    wait_all([start(max_files_per_trigger=1)])
    land(spark, f"{scratch}/in", lines, [170, 230, 300])
    # A stop between the two tables: posts are written, hashtags are not.
    whole = tables.to_hashtags

    def stop(*_, **__):
        raise RuntimeError("stopped")

    before = {r.landed_hour: tuple(r) for r in tables.version_sizes(spark, f"{scratch}/out").collect()}
    monkeypatch.setattr(tables, "to_hashtags", stop)
    with pytest.raises(Exception, match="stopped"):
        wait_all([start()])
    assert before == {r.landed_hour: tuple(r) for r in tables.version_sizes(spark, f"{scratch}/out").collect()}
    monkeypatch.setattr(tables, "to_hashtags", whole)
    wait_all([start()])

    plain = plain_tables(spark, lines)
    hour_of = {line[0]: int((line[1] - START).total_seconds() // 3600) for line in lines}
    want = {h: (h, *(sum(hour_of[r.line_id] <= h for r in plain[t]) for t in ("posts", "hashtags"))) for h in set(hour_of.values())}
    got = {r.landed_hour: tuple(r) for r in tables.version_sizes(spark, f"{scratch}/out", ended=True).collect()}
    assert got == want and before.items() <= want.items() and 2 not in got
    for h in want:
        posts = tables.read_version(spark, f"{scratch}/out", "posts", h).collect()
        assert {r.line_id for r in posts} == {r.line_id for r in plain["posts"] if hour_of[r.line_id] <= h}


def test_withdrawn_messages_leave_both_tables(spark, scratch):
    lines = made_up_lines()
    withdrawn = {json.loads(v)["delete"]["status"]["id_str"] for *_, v in lines if v.startswith('{"delete')}
    plain = plain_tables(spark, lines)
    assert any(r.id_str in withdrawn for r in plain["posts"]) and any(r.id_str is None for r in plain["posts"])
    for name, order in (("a", lines), ("b", lines[::-1])):
        land(spark, f"{scratch}/{name}/in", order, [0, 40, 110])
        for cuts in ([110, 200], [200, 300]):
            wait_all([tables.start_purged_ingest(spark, f"{scratch}/{name}/in", f"{scratch}/{name}/out", f"{scratch}/{name}/ckpt",
                                                 max_files_per_trigger=1)])
            land(spark, f"{scratch}/{name}/in", order, cuts)
        wait_all([tables.start_purged_ingest(spark, f"{scratch}/{name}/in", f"{scratch}/{name}/out", f"{scratch}/{name}/ckpt")])
        for table, rows in plain.items():
            got = tables.read_purged(spark, f"{scratch}/{name}/out", table).collect()
            assert sorted(map(tuple, got), key=str) == sorted((tuple(r) for r in rows if r.id_str not in withdrawn), key=str)


def test_rank_changes_equal_ranking_after_every_slot(spark, scratch):
    lines = made_up_lines()
    slot_of = {line[0]: int((line[1] - START).total_seconds() // 600) for line in lines}
    counts, ranks, want = collections.defaultdict(collections.Counter), {}, set()
    tags = plain_tables(spark, lines)["hashtags"]
    for slot in sorted(set(slot_of.values())):
        for tag in tags:
            if slot_of[tag.line_id] == slot:
                counts[tag.hour][tag.hashtag] += 1
        for hour, held in counts.items():
            top = sorted(held, key=lambda t, held=held: (-held[t], t))[:5]
            new, old = {t: i for i, t in enumerate(top, 1)}, ranks.get(hour, {})
            want |= {(slot, hour, t, old.get(t), new.get(t)) for t in {**old, **new} if old.get(t) != new.get(t)}
            ranks[hour] = new
    for name, cuts in (("a", [0, 33, 34, 150]), ("b", [0, 150])):
        for part in (cuts, [150, 155, 300]):
            land(spark, f"{scratch}/{name}/in", lines, part)
            wait_all([rankings.start_rank_changes(spark, f"{scratch}/{name}/in", f"{scratch}/{name}/out", f"{scratch}/{name}/ckpt",
                                                  k=5, max_files_per_trigger=1)])
        got = [tuple(r) for r in rankings.rank_changes(spark, f"{scratch}/{name}/out").collect()]
        assert len(got) == len(set(got)) and set(got) == want
