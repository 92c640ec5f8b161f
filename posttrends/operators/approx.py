"""Approximate reports for very large captures: bounded memory, one pass.

* distinct counts use HyperLogLog++ (``approx_count_distinct``),
* distinct authors over any span of hours come from one stored theta sketch
  per hour; sketches can be merged and intersected later,
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
* heavy-hitter hashtags use Spark's frequent-items sketch (``approx_top_k``),
* keyword shares come from a Bernoulli sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule, keyword_label
from posttrends.functions.text import char_length
from posttrends.operators.counts import word_rows
from posttrends.operators.reports import REPORT_HOURS, in_report_period

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Theta sketches keep up to 2^14 hashes (128 KB), for a relative standard deviation below 0.8%.
THETA_LG_ENTRIES = 14
# Rank accuracy of the quantile sketches: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_active_authors_hourly(posts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    return (in_report_period(posts, hours).groupBy("hour")
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("authors_est")))


def author_sketches(posts: DataFrame, by: str = "hour") -> DataFrame:
    """One theta sketch of the authors per value of ``by``: a small table that answers later questions."""
    return posts.groupBy(by).agg(F.theta_sketch_agg("user_id", THETA_LG_ENTRIES).alias("authors"))


def authors_any_span(sketches: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """(from_hour, to_hour, authors_est) for every span of hours 0..hours-1, from stored hourly sketches.

    Spans that start at the same hour are running unions, so each sketch is
    merged once per start.
    """
    spark = sketches.sparkSession
    grid = spark.range(hours).select(F.col("id").cast("int").alias("to_hour")).join(
        sketches.select(F.col("hour").alias("to_hour"), "authors"), "to_hour", "left")
    starts = grid.select(F.explode(F.sequence(F.lit(0), "to_hour")).alias("from_hour"), "to_hour", "authors")
    running = Window.partitionBy("from_hour").orderBy("to_hour").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.theta_union_agg("authors", THETA_LG_ENTRIES).over(running)
    return starts.select("from_hour", "to_hour", F.coalesce(F.theta_sketch_estimate(merged), F.lit(0)).cast("double")
                         .alias("authors_est"))


def shared_authors(sketches: DataFrame, by: str, one: str, other: str) -> float:
    """Estimated authors that two rows of a sketch table have in common, such as two hashtags."""
    rows = sketches.where(F.col(by).isin(one, other) if one != other else F.col(by) == one)
    both = rows.agg(F.count(F.lit(1)).alias("n"), F.theta_sketch_estimate(F.theta_intersection_agg("authors")).alias("est")).first()
    return float(both["est"] or 0) if both["n"] == len({one, other}) else 0.0


def approx_distinct_words_hourly(posts: DataFrame, stop: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    rows = word_rows(in_report_period(posts.select("hour", "text"), hours), stop, keep=("hour",))
    return rows.groupBy("hour").agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("words_est"))


def approx_author_post_quantiles(posts: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    est = per_user.agg(F.percentile_approx("c", list(qs), QUANTILE_ACCURACY).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("posts_est"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.posts_est").cast("bigint").alias("posts_est"))


def approx_text_length_quantiles(posts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    length = char_length(F.col("text"))
    est = (in_report_period(posts, hours).where(F.col("text").isNotNull())
           .groupBy("hour").agg(F.percentile_approx(length, [0.5, 0.95], QUANTILE_ACCURACY).alias("p")))
    return est.select("hour", F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p95"))


def sampled_keyword_shares(posts: DataFrame, rules: list[KeywordRule], fraction: float = 0.1,
                           seed: int | None = 7) -> DataFrame:
    """Share of posts per counted label, estimated from a Bernoulli sample.

    The sample size and the label counts come from one aggregation; labels
    absent from the sample get a share of 0.
    """
    sample = posts.select("text").sample(withReplacement=False, fraction=fraction, seed=seed)
    labels = sorted({r.label for r in rules if r.counted})
    label = keyword_label(F.col("text"), rules)
    aggs = [F.count(F.lit(1)).alias("_m")] + [F.count_if(label == F.lit(lab)).alias(f"_c{i}")
                                                for i, lab in enumerate(labels)]
    counts = sample.agg(*aggs)
    per_label = F.explode(F.array(*[F.struct(F.lit(lab).alias("keyword"), F.col(f"_c{i}").alias("c"))
                                    for i, lab in enumerate(labels)])).alias("e")
    return counts.select("_m", per_label).select(
        F.col("e.keyword").alias("keyword"),
        F.when(F.col("_m") > 0, F.col("e.c") / F.col("_m")).otherwise(F.lit(0.0)).alias("share_est"))


def approx_top_hashtags(hashtags: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Tags holding at least ``support`` of all rows, with counts within ``error`` of all rows.

    Every tag at or above ``support`` is reported, none below ``support - error``.
    """
    # The sketch's error is at most 3.5 rows in as many as it tracks; half of
    # the allowed error is left for choosing the tags.
    tracked, most = math.ceil(8.0 / error), math.ceil(1.0 / (support - error))
    sketch = hashtags.agg(F.count(F.lit(1)).alias("rows"),
                          F.expr(f"approx_top_k(hashtag, {most}, {tracked})").alias("top"))
    return (sketch.select("rows", F.explode("top").alias("t")).where(F.col("t.item").isNotNull())
            .where(F.col("t.count") >= (support - error / 2) * F.col("rows"))
            .select(F.col("t.item").alias("hashtag"), F.col("t.count").cast("bigint").alias("n_est")))
