"""Author activity and data-quality views over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends.functions.buckets import event_hour
from posttrends.functions.keywords import LOWER_TEXT, KeywordRule, keyword_label, matches_extract, with_lower_text
from posttrends.functions.text import char_length
from posttrends.operators.ranking import by_count, top_k
from posttrends.operators.reports import REPORT_HOURS, in_report_period
from posttrends.session import CAPTURE_START_MS

SESSION_GAP_MS = 30 * 60 * 1000


def author_renames(posts: DataFrame) -> DataFrame:
    """Authors seen under two or more exact usernames.

    Names are deduplicated per (author, name) first, so the per-author set
    holds only distinct names even for an author with millions of posts.
    """
    pairs = posts.groupBy("user_id", "username").agg(F.count(F.lit(1)).alias("n"))
    per_user = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("names"),
        F.sum("n").alias("posts"),
        F.sort_array(F.collect_list("username")).alias("usernames"))
    return per_user.where(F.col("names") >= 2)


def top_authors_by_id(posts: DataFrame, k: int = 15) -> DataFrame:
    """Top k authors by id (renames merged), shown under their latest name."""
    latest = F.max(F.struct("timestamp_ms", "username"))
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), latest.alias("last"))
    ranked = top_k(per_user, by_count("user_id"), k)
    return ranked.select("rank", "user_id", F.col("last.username").alias("username"), "n")


def author_activity_profile(posts: DataFrame) -> DataFrame:
    """Per author: posts, distinct hours, first and last post time, distinct names.

    Distinct counts are taken as counts of pre-grouped rows, which combine
    map-side for a prolific author instead of building one large set.
    """
    by_hour_name = posts.groupBy("user_id", "hour", "username").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"))
    hours = by_hour_name.groupBy("user_id").agg(F.count_distinct("hour").cast("int").alias("hours_active"),
                                                 F.count_distinct("username").cast("int").alias("names"),
                                                 F.sum("n").alias("posts"),
                                                 F.min("first_ms").alias("first_ms"),
                                                 F.max("last_ms").alias("last_ms"))
    return hours.select("user_id", "posts", "hours_active", "first_ms", "last_ms", "names")


def posts_per_author_histogram(posts: DataFrame) -> DataFrame:
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    return per_user.groupBy("posts").agg(F.count(F.lit(1)).alias("authors"))


def active_authors_hourly(posts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Posts, exact distinct authors and posts per author per hour (two-level aggregation)."""
    per = in_report_period(posts, hours).groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("hour").agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"))
    return agg.select("hour", "posts", "authors", (F.col("posts") / F.col("authors")).alias("per_author"))


def text_length_stats_hourly(posts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Per hour: rows, null and empty texts, min/max/avg length in code points."""
    length = char_length(F.col("text"))
    agg = in_report_period(posts, hours).groupBy("hour").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("text").isNull()).alias("null_texts"),
        F.count_if(F.col("text") == "").alias("empty_texts"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        F.avg(length).alias("avg_len"))
    return agg


def stored_hour_drift(posts: DataFrame, origin_ms: int = CAPTURE_START_MS) -> DataFrame:
    """Rows per (stored hour, stored hour - event hour of the timestamp)."""
    offset = (F.col("hour") - event_hour(F.col("timestamp_ms"), origin_ms)).cast("int")
    return posts.groupBy("hour", offset.alias("offset")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Groups of identical rows (null texts equal) with two or more members."""
    cols = ["user_id", "username", "text", "hour", "timestamp_ms"]
    return (posts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def hashtag_case_variants(hashtags: DataFrame) -> DataFrame:
    """Lower-case folds with two or more exact spellings, with the most used spelling."""
    per = hashtags.groupBy(F.lower("hashtag").alias("folded"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    # Most rows first, then the smallest spelling: the minimum of (-n, spelling).
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("hashtag").alias("s")))
    out = per.groupBy("folded").agg(F.count(F.lit(1)).cast("int").alias("spellings"),
                                    F.sum("n").alias("n"), best.alias("best"))
    return out.where(F.col("spellings") >= 2).select("folded", "spellings", "n", F.col("best.s").alias("top_spelling"))


def hourly_activity_summary(posts: DataFrame, hashtags: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    """One row per stored hour present in posts or hashtags."""
    p = (posts.groupBy("hour", "user_id")
         .agg(F.count(F.lit(1)).alias("n"),
              F.count_if(keyword_label(F.col("text"), rules).isNotNull()).alias("kw"),
              F.count_if(F.col("text").isNull()).alias("nulls"))
         .groupBy("hour")
         .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"),
              F.sum("kw").alias("keyword_posts"), F.sum("nulls").alias("null_texts")))
    t = hashtags.groupBy("hour").agg(F.count(F.lit(1)).alias("tag_rows"))
    zero = F.lit(0).cast("bigint")
    return (p.join(t, "hour", "full")
            .select("hour",
                    F.coalesce("posts", zero).alias("posts"),
                    F.coalesce("authors", zero).alias("authors"),
                    F.coalesce("tag_rows", zero).alias("tag_rows"),
                    F.coalesce("keyword_posts", zero).alias("keyword_posts"),
                    F.coalesce("null_texts", zero).alias("null_texts")))


def keyword_texts_distinct(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    """Distinct health-related texts: copies, distinct authors, first hour.

    Aggregating per (text, author) first keeps the author count exact
    without collecting author sets for texts posted by many accounts.
    """
    lowered = with_lower_text(posts.select("text", "user_id", "hour"))
    hits = lowered.where(matches_extract(F.col(LOWER_TEXT), rules, lowered=True))
    per = hits.groupBy("text", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min("hour").alias("h"))
    return per.groupBy("text").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("authors"),
                                   F.min("h").alias("first_hour"))


def post_keyword_labels(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    return posts.select("user_id", "username", "text", "hour", "timestamp_ms",
                        keyword_label(F.col("text"), rules).alias("keyword"))


def posts_in_hours(posts: DataFrame, lo: int, hi: int) -> DataFrame:
    """Posts of stored hours lo..hi, both ends included."""
    return posts.where(F.col("hour").between(lo, hi))


def posts_within_horizon(posts: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    return in_report_period(posts, hours)


def author_sessions(posts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each author: a new one starts after a pause of more than ``gap_ms``.

    Posts within one time slot as long as the gap always share a session, so
    each author's slots are aggregated first and only those are put in order.
    """
    slot = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(gap_ms))
    slots = posts.groupBy("user_id", slot.alias("slot")).agg(
        F.min("timestamp_ms").alias("first"), F.max("timestamp_ms").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum(F.col("starts").cast("long")).over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("start_ms"), F.max("last").alias("end_ms"), F.sum("n").alias("posts")).drop("session")
