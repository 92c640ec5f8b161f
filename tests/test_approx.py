"""Sketch-based reports stay within their stated error bounds against exact counts."""

from pyspark.sql import functions as F

from posttrends.operators import approx as X
from posttrends.operators.counts import word_rows
from posttrends.plans import approx as plans
from posttrends.sources.tables import keyword_rules, read_hashtags, read_posts, stop_words


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    exact = {r.hour: r.c for r in posts.where(F.col("hour").between(0, 23)).groupBy("hour")
             .agg(F.count_distinct("user_id").alias("c")).collect()}
    est = {r.hour: r.authors_est for r in X.approx_active_authors_hourly(posts).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    stop = stop_words(spark, odd_dir)
    wexact = {r.hour: r.c for r in word_rows(posts.where(F.col("hour").between(0, 23)), stop)
              .groupBy("hour").agg(F.count_distinct("word").alias("c")).collect()}
    west = {r.hour: r.words_est for r in X.approx_distinct_words_hourly(posts, stop).collect()}
    assert set(west) == set(wexact)
    assert all(abs(west[h] - wexact[h]) <= 0.05 * wexact[h] for h in wexact)


def test_heavy_hitters_bounds(spark, odd_dir):
    tags = read_hashtags(spark, odd_dir)
    n = tags.count()
    exact = {r.hashtag: r.n for r in tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.hashtag: r.n_est for r in X.approx_top_hashtags(tags).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * n:
            assert tag in got
        if c < 0.009 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n


def test_quantile_positions(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    counts = sorted(r.c for r in posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect())
    a = len(counts)
    for r in X.approx_author_post_quantiles(posts).collect():
        positions = [i for i, c in enumerate(counts) if c == r.posts_est]
        assert positions
        assert min(abs(p - r.q * a) for p in positions + [positions[-1] + 1]) <= 0.01 * a + 1


def test_sampled_shares_within_bound(spark, odd_dir):
    posts = read_posts(spark, odd_dir)
    rules = keyword_rules(spark, odd_dir)
    from posttrends.operators.counts import label_counts

    n = posts.count()
    exact = {r.keyword: r.n / n for r in label_counts(posts, rules, by=None).collect()}
    for r in X.sampled_keyword_shares(posts, rules).collect():
        p = exact.get(r.keyword, 0.0)
        bound = 4 * (p * (1 - p) / (0.1 * n)) ** 0.5 + 1 / (0.1 * n)
        assert abs(r.share_est - p) <= bound


def test_authors_of_any_span(spark, small_dir):
    rows = read_posts(spark, small_dir).select("hour", "user_id").distinct().collect()
    by_hour = {h: {r.user_id for r in rows if r.hour == h} for h in range(24)}
    got = {(r.from_hour, r.to_hour): r.authors_est for r in plans.approx_authors_any_span(spark, small_dir).collect()}
    assert len(got) == 300
    for (lo, hi), estimate in got.items():
        exact = len(set().union(*(by_hour[h] for h in range(lo, hi + 1))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_author_sketches_of_empty_hours_and_intersections(spark):
    posts = spark.createDataFrame([(3, f"u{i % 900}") for i in range(1800)] + [(5, f"u{i}") for i in range(600, 1600)],
                                  "hour int, user_id string")
    sketches = X.author_sketches(posts)
    got = {(r.from_hour, r.to_hour): r.authors_est for r in X.authors_any_span(sketches).collect()}
    assert got[0, 2] == 0 and got[3, 3] == 900 and got[4, 23] == 1000 and got[0, 23] == 1600
    assert X.shared_authors(sketches, "hour", 3, 5) == 300 and X.shared_authors(sketches, "hour", 3, 9) == 0
