"""Hourly trend views built on the untruncated counts: shares, zero-filled
series, hour matrices, rising and new tags, word bursts.

Zero-filling expands a bounded key set (counted labels, the ten leading
tags) by the report hours with ``explode(sequence(...))`` and left-joins
the counts; no cross join of data-sized inputs is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule
from posttrends.operators.counts import hashtag_counts, label_counts, word_counts
from posttrends.operators.ranking import by_count, top_k, top_k_per
from posttrends.operators.reports import REPORT_HOURS, in_report_period
from posttrends.sources.stored import stored


def _hours(hours: int) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour")


def keyword_share_hourly(posts: DataFrame, rules: list[KeywordRule], hours: int = REPORT_HOURS) -> DataFrame:
    """Share of each hour's posts per non-null keyword label."""
    counts = label_counts(in_report_period(posts.select("hour", "text"), hours), rules, by="hour")
    # The per-hour window runs over the counts: a handful of rows per hour.
    total = F.sum("n").over(Window.partitionBy("hour"))
    return (counts.withColumn("posts", total)
            .where(F.col("keyword").isNotNull())
            .select("hour", "keyword", "n", "posts", (F.col("n") / F.col("posts")).alias("share")))


def keyword_series_filled(posts: DataFrame, rules: list[KeywordRule], hours: int = REPORT_HOURS) -> DataFrame:
    """Posts per hour for every counted label, with explicit zero hours."""
    counts = label_counts(in_report_period(posts.select("hour", "text"), hours), rules, by="hour")
    labels = sorted({r.label for r in rules if r.counted})
    spark = posts.sparkSession
    grid = (spark.createDataFrame([(lab,) for lab in labels], "keyword string")
            .select("keyword", _hours(hours)))
    return (grid.join(counts.where(F.col("keyword").isNotNull()), ["hour", "keyword"], "left")
            .select("hour", "keyword", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def top_hashtags_hour_matrix(hashtags: DataFrame, k: int = 10, hours: int = REPORT_HOURS) -> DataFrame:
    """Hourly counts of the k leading tags of the whole capture, zero-filled."""
    hourly = hashtag_counts(hashtags, by="hour")
    leaders = (top_k(hourly.groupBy("hashtag").agg(F.sum("n").alias("n")), by_count("hashtag"), k)
               .select("hashtag", F.col("rank").alias("overall_rank")))
    grid = leaders.select("hashtag", "overall_rank", _hours(hours))
    return (grid.join(in_report_period(hourly, hours), ["hour", "hashtag"], "left")
            .select("hour", "hashtag", "overall_rank", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def rising_hashtags(hashtags: DataFrame, k: int = 10, min_rows: int = 5, hours: int = REPORT_HOURS) -> DataFrame:
    """Per hour 1..hours-1, tags with at least ``min_rows`` rows ranked by growth over the previous hour."""
    hourly = hashtag_counts(hashtags.where(F.col("hour").between(0, hours - 1)), by="hour")
    cur = hourly.where((F.col("hour") >= 1) & (F.col("n") >= min_rows))
    prev = hourly.select((F.col("hour") + 1).alias("hour"), "hashtag", F.col("n").alias("prev"))
    grown = (cur.join(prev, ["hour", "hashtag"], "left")
             .withColumn("prev", F.coalesce(F.col("prev"), F.lit(0)).cast("bigint"))
             .withColumn("growth", F.col("n") - F.col("prev"))
             .where(F.col("growth") > 0))
    order = [F.col("growth").desc(), F.col("n").desc(), F.col("hashtag").asc()]
    return top_k_per(grown, "hour", order, k).select("hour", "rank", "hashtag", "n", "prev", "growth")


def new_hashtags_hourly(hashtags: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Tags whose first stored hour (over all rows) is h, for h in 0..hours-1, with their rows in h."""
    hourly = hashtag_counts(hashtags, by="hour")
    first = (hourly.groupBy("hashtag").agg(F.min(F.struct("hour", "n")).alias("f"))
             .select(F.col("f.hour").alias("hour"), "hashtag", F.col("f.n").alias("n")))
    return in_report_period(first, hours).select("hour", "hashtag", "n")


def trending_words_burst(posts: DataFrame, stop: DataFrame, k: int = 15, min_n: int = 10,
                         lookback: int = 3, hours: int = REPORT_HOURS) -> DataFrame:
    """Words whose count in hour h jumps against their mean over the previous
    ``lookback`` hours: score = (n + 1) / (base + 1).

    Each hourly count is sent forward to the hours that look back at it and
    summed there, so the baseline costs one aggregation and no self-join per
    offset.
    """
    hourly = word_counts(posts.where(F.col("hour").between(0, hours - 1)).select("hour", "text"), stop, by="hour")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("ahead")
    sent = (hourly.select("word", "n", "hour", ahead)
            .select((F.col("hour") + F.col("ahead")).alias("hour"), "word", "n")
            .where(F.col("hour") <= hours - 1)
            .groupBy("hour", "word").agg(F.sum("n").alias("past")))
    cand = hourly.where((F.col("hour") >= 1) & (F.col("n") >= min_n))
    span = F.least(F.col("hour"), F.lit(lookback))
    scored = (cand.join(sent, ["hour", "word"], "left")
              .withColumn("base", F.coalesce(F.col("past"), F.lit(0)) / span)
              .withColumn("score", (F.col("n") + 1) / (F.col("base") + 1)))
    order = [F.col("score").desc(), F.col("n").desc(), F.col("word").asc()]
    return top_k_per(scored, "hour", order, k).select("hour", "rank", "word", "n", "base", "score")


def hashtag_hour_correlation(hashtags: DataFrame, k: int = 20, hours: int = REPORT_HOURS) -> DataFrame:
    """Pearson correlation of the hourly series of every pair of the k leading tags.

    The pairs are formed per hour by an equi-join on ``hour`` of the k
    series (k rows per hour), so the join output is bounded by k*k*hours.
    """
    hourly = hashtag_counts(hashtags, by="hour")
    leaders = top_k(hourly.groupBy("hashtag").agg(F.sum("n").alias("n")), by_count("hashtag"), k).select("hashtag")
    series = (leaders.select("hashtag", _hours(hours))
              .join(in_report_period(hourly, hours), ["hour", "hashtag"], "left")
              .select("hour", "hashtag", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("x")))
    varying = (series.groupBy("hashtag").agg(F.stddev_pop("x").alias("sd"))
               .where(F.col("sd") > 0).select("hashtag"))
    series = series.join(varying, "hashtag", "left_semi")
    a = series.select("hour", F.col("hashtag").alias("tag_a"), F.col("x").alias("xa"))
    b = series.select("hour", F.col("hashtag").alias("tag_b"), F.col("x").alias("xb"))
    pairs = a.join(b, "hour").where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.corr("xa", "xb").alias("r"))


def hashtag_adoption(tags: DataFrame, slot_ms: int = 60_000) -> DataFrame:
    """First use of each hashtag, its authors, and when half of them had used it.

    ``tags`` has columns hashtag, user_id and timestamp_ms. Authors are counted
    per time slot first; only the slot in which half is reached is then looked
    at by the millisecond, so no task orders all authors of a popular tag.
    """
    slot = F.col("first_ms") - F.pmod("first_ms", F.lit(slot_ms))
    uses = tags.groupBy("hashtag", "user_id").agg(F.min("timestamp_ms").alias("first_ms")).withColumn("slot", slot)
    uses = stored(uses, "first-uses")
    slots = uses.groupBy("hashtag", "slot").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("first_ms", "user_id")).alias("first"))
    whole = Window.partitionBy("hashtag")
    until = F.sum("n").over(whole.orderBy("slot"))
    slots = slots.select("hashtag", "slot", "n", until.alias("until"), F.sum("n").over(whole).alias("authors"),
                         F.min("first").over(whole).alias("first"))
    # The author whose first use makes half, counted from the start of the slot.
    place = F.ceil(F.col("authors") / 2) - (F.col("until") - F.col("n"))
    half = slots.withColumn("place", place).where((F.col("place") >= 1) & (F.col("place") <= F.col("n")))
    moments = (uses.join(half.select("hashtag", "slot", "place"), ["hashtag", "slot"])
               .groupBy("hashtag", "place", "first_ms").agg(F.count(F.lit(1)).alias("n")))
    reached = moments.withColumn("until", F.sum("n").over(whole.orderBy("first_ms"))).where(F.col("until") >= F.col("place"))
    half_ms = reached.groupBy("hashtag").agg(F.min("first_ms").alias("half_ms"))
    return half.join(half_ms, "hashtag").select(
        "hashtag", F.col("first.first_ms").alias("first_ms"), F.col("first.user_id").alias("first_user_id"),
        "authors", "half_ms")
