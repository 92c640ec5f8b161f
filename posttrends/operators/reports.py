"""The trend reports: top hashtags, authors and words, keyword counts and
texts, per hour, per 12-hour block and over the whole capture.

Hourly reports cover hours ``0 .. hours-1`` (24 by default) and return all
hours in one DataFrame with an ``hour`` column; block reports return a
``block`` column; whole-capture reports ignore the hour. Rankings break
ties on the key columns in ascending code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttrends.functions.buckets import blocks_of, within_horizon
from posttrends.functions.keywords import LOWER_TEXT, KeywordRule, matches_extract, with_lower_text
from posttrends.operators.counts import (
    hashtag_counts,
    label_counts,
    legacy_word_counts,
    user_counts,
    word_counts,
)
from posttrends.operators.ranking import by_count, top_k, top_k_per

TOP_K = 15
REPORT_HOURS = 24
BLOCK_SIZE = 12
BLOCKS = 2
USER_KEY = ("user_id", "username")


def in_report_period(df: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    return df.where(within_horizon("hour", hours))


def with_block(df: DataFrame, size: int = BLOCK_SIZE, blocks: int = BLOCKS, inclusive_end: bool = True) -> DataFrame:
    """Replace ``hour`` by ``block``; a boundary hour yields a row for each block it is in.

    The hour range filter comes first so it reaches the scan.
    """
    last = size * blocks if inclusive_end else size * blocks - 1
    return (df.where(F.col("hour").between(0, last))
            .withColumn("block", F.explode(blocks_of("hour", size, blocks, inclusive_end)))
            .drop("hour"))


# Hashtags -----------------------------------------------------------------

def top_hashtags_hourly(hashtags: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS) -> DataFrame:
    counts = hashtag_counts(in_report_period(hashtags, hours), by="hour")
    return top_k_per(counts, "hour", by_count("hashtag"), k).select("hour", "rank", "hashtag", "n")


def top_hashtags_block(hashtags: DataFrame, k: int = TOP_K, size: int = BLOCK_SIZE, blocks: int = BLOCKS,
                       inclusive_end: bool = True) -> DataFrame:
    counts = hashtag_counts(with_block(hashtags.select("hashtag", "hour"), size, blocks, inclusive_end), by="block")
    return top_k_per(counts, "block", by_count("hashtag"), k).select("block", "rank", "hashtag", "n")


def top_hashtags_total(hashtags: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(hashtag_counts(hashtags, by=None), by_count("hashtag"), k).select("rank", "hashtag", "n")


# Authors ------------------------------------------------------------------

def top_users_hourly(posts: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS) -> DataFrame:
    counts = user_counts(in_report_period(posts, hours), by="hour")
    return top_k_per(counts, "hour", by_count(USER_KEY), k).select("hour", "rank", *USER_KEY, "n")


def top_users_block(posts: DataFrame, k: int = TOP_K, size: int = BLOCK_SIZE, blocks: int = BLOCKS,
                    inclusive_end: bool = True) -> DataFrame:
    rows = with_block(posts.select(*USER_KEY, "hour"), size, blocks, inclusive_end)
    counts = user_counts(rows, by="block")
    return top_k_per(counts, "block", by_count(USER_KEY), k).select("block", "rank", *USER_KEY, "n")


def top_users_total(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(user_counts(posts, by=None), by_count(USER_KEY), k).select("rank", *USER_KEY, "n")


# Keywords -----------------------------------------------------------------

def keyword_counts_hourly(posts: DataFrame, rules: list[KeywordRule], hours: int = REPORT_HOURS) -> DataFrame:
    """Posts per label per hour, null label included; no zero rows."""
    return label_counts(in_report_period(posts, hours), rules, by="hour").select("hour", "keyword", "n")


def keyword_counts_total(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    return label_counts(posts, rules, by=None).select("keyword", "n")


def keyword_texts(posts: DataFrame, rules: list[KeywordRule], by: str | None = "hour",
                  hours: int = REPORT_HOURS) -> DataFrame:
    """Texts of posts matching any extracted rule, exactly as stored, repeats kept.

    The filter is on the extracted rules, not on the counted label: a post
    labelled by a non-extracted rule is still kept when an extracted one
    also matches.
    """
    rows = posts if by is None else in_report_period(posts, hours)
    rows = with_lower_text(rows.select("text") if by is None else rows.select(by, "text"))
    rows = rows.where(matches_extract(F.col(LOWER_TEXT), rules, lowered=True))
    return rows.select("text") if by is None else rows.select(by, "text")


# Words --------------------------------------------------------------------

def top_words_hourly(posts: DataFrame, stop: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS) -> DataFrame:
    counts = word_counts(in_report_period(posts.select("hour", "text"), hours), stop, by="hour")
    return top_k_per(counts, "hour", by_count("word"), k).select("hour", "rank", "word", "n")


def top_words_legacy(posts: DataFrame, stop: DataFrame, k: int = TOP_K, hours: int = REPORT_HOURS) -> DataFrame:
    counts = legacy_word_counts(in_report_period(posts.select("hour", "text"), hours), stop, by="hour")
    return top_k_per(counts, "hour", by_count("word"), k).select("hour", "rank", "word", "n")


def top_words_block(posts: DataFrame, stop: DataFrame, k: int = TOP_K, size: int = BLOCK_SIZE,
                    blocks: int = BLOCKS, inclusive_end: bool = True) -> DataFrame:
    rows = with_block(posts.select("hour", "text"), size, blocks, inclusive_end)
    counts = word_counts(rows, stop, by="block")
    return top_k_per(counts, "block", by_count("word"), k).select("block", "rank", "word", "n")


def top_words_total(posts: DataFrame, stop: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = word_counts(posts.select("text"), stop, by=None)
    return top_k(counts, by_count("word"), k).select("rank", "word", "n")


# Chart series -------------------------------------------------------------

def chart_series_users(posts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(user_counts(posts, by=None), by_count(USER_KEY), k)
    return ranked.select("rank", F.col("username").alias("label"), F.col("n").alias("value"))


def chart_series_hashtags(hashtags: DataFrame, k: int = 10, keep: Column | None = None) -> DataFrame:
    """The k most used tags as chart rows; ``keep`` optionally filters tags
    (on column ``hashtag``) before ranking, e.g. to leave out a script."""
    counts = hashtag_counts(hashtags, by=None)
    if keep is not None:
        counts = counts.where(keep)
    ranked = top_k(counts, by_count("hashtag"), k)
    return ranked.select("rank", F.col("hashtag").alias("label"), F.col("n").alias("value"))


def chart_series_keywords(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    counts = keyword_counts_total(posts, rules).where(F.col("keyword").isNotNull())
    return counts.select(F.col("keyword").alias("label"), F.col("n").alias("value"))
