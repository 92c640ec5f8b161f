"""Graph jobs against brute-force versions on hand-made feeds (made up for the test)."""

import datetime as dt
import json

import numpy as np

from posttrends.operators import graph as G
from posttrends.operators.ingest import parse_feed
from posttrends.schemas import FEED_LINE_SCHEMA

T0 = 1709542800000


def feed(spark, messages):
    landed = dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(i, landed, "f", json.dumps(m)) for i, m in enumerate(messages)]
    return parse_feed(spark.createDataFrame(rows, FEED_LINE_SCHEMA))


def message(user, text, tags=()):
    return {"id_str": "1", "timestamp_ms": str(T0), "user": {"id_str": user, "screen_name": f"N{user}"},
            "text": text, "entities": {"hashtags": [{"text": t} for t in tags]}}


TAG_SETS = [("a", "b"), ("b", "c"), ("c", "a", "a"), ("d", "e"), ("f",), ("g", "h"), ("h", "i"), ("i", "j"),
            ("j", "k"), ("k", "l"), ("B",), ("x", None), ("a", "b")]


def test_cooccurrence_and_components_match_brute_force(spark):
    msgs = [dict(message("1", "t"), entities={"hashtags": [{"text": t} for t in s]}) for s in TAG_SETS]
    parsed = feed(spark, msgs)
    pairs = {(r.tag_a, r.tag_b): r.lines for r in G.hashtag_pairs(parsed).collect()}
    want = {}
    for s in TAG_SETS:
        tags = sorted({t for t in s if t is not None})
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                want[(tags[i], tags[j])] = want.get((tags[i], tags[j]), 0) + 1
    assert pairs == want

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s in TAG_SETS:
        tags = [t for t in s if t is not None]
        for t in tags:
            find(t)
        for t in tags[1:]:
            ra, rb = find(tags[0]), find(t)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    want_c = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got_c = {r.hashtag: (r.component, r.size) for r in G.hashtag_components(parsed).collect()}
    assert got_c == want_c


def test_mentions_and_pagerank_match_power_iteration(spark):
    texts = [("1", "hi @Bob and @carol, mail me@x.example"), ("2", "@alice @alice"), ("3", "RT @bob: x"),
             ("4", "nobody"), ("1", "@N1 self"), ("5", "@dave_9 @éve")]
    parsed = feed(spark, [message(u, t) for u, t in texts])
    edges = {(r.user_id, r.handle): r.n for r in G.mention_edges(parsed).collect()}
    assert edges == {("1", "bob"): 1, ("1", "carol"): 1, ("2", "alice"): 2, ("3", "bob"): 1,
                     ("1", "n1"): 1, ("5", "dave_9"): 1}
    graph = [(r.src, r.dst, r.w) for r in G.mention_graph(parsed).collect()]
    ranks = {r.account: r.rank for r in G.pagerank(G.mention_graph(parsed)).collect()}
    nodes = sorted({a for a, _, _ in graph} | {b for _, b, _ in graph})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in graph:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        r = 0.15 / n + 0.85 * (p @ r + dangling / n)
    assert set(ranks) == set(nodes)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(ranks[v] - r[idx[v]]) < 1e-9
