"""Analysis jobs: untruncated counts, trend views, author activity,
data-quality checks and keyword-rule diagnostics over the stored tables,
plus graph views over the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from posttrends.operators import activity as A
from posttrends.operators import bundles
from posttrends.operators import digest as D
from posttrends.operators import graph as G
from posttrends.operators import keywords as K
from posttrends.operators import trends as TR
from posttrends.operators.counts import hashtag_counts, user_counts, word_counts
from posttrends.operators.ingest import language_shares, parse_feed, to_hashtags
from posttrends.operators.keyword_index import hashtags_as_keywords as count_mentioning_posts
from posttrends.operators.store import hourly_counts
from posttrends.session import work_dir
from posttrends.sources.tables import keyword_rules, read_feed_lines, read_hashtags, read_posts, stop_words

STORE_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("item2", T.StringType()),
    T.StructField("n", T.LongType()),
])


# Untruncated counts ---------------------------------------------------------

def hashtag_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (hour, hashtag) over all stored hours, no cut."""
    return hashtag_counts(read_hashtags(spark, tables_dir), by="hour").select("hour", "hashtag", "n")


def user_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (hour, user_id, username) over all stored hours, no cut."""
    return user_counts(read_posts(spark, tables_dir), by="hour").select("hour", "user_id", "username", "n")


def word_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop word occurrences per (hour, word) over all stored hours, no cut."""
    posts = read_posts(spark, tables_dir).select("hour", "text")
    return word_counts(posts, stop_words(spark, tables_dir), by="hour").select("hour", "word", "n")


def hourly_counts_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every untruncated hourly count (hashtag, user, keyword, word) as
    one table partitioned by dimension, and return it."""
    counts = hourly_counts(read_posts(spark, tables_dir), read_hashtags(spark, tables_dir),
                           keyword_rules(spark, tables_dir), stop_words(spark, tables_dir))
    path = out_dir or work_dir(spark, "hourly_counts")
    counts.write.mode("errorifexists").partitionBy("dimension").parquet(path)
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_SCHEMA.fieldNames())


# Selections -----------------------------------------------------------------

def posts_in_hour_range(spark: SparkSession, tables_dir: str, lo: int = 12, hi: int = 24) -> DataFrame:
    """Posts of stored hours lo..hi, both ends included."""
    return A.posts_in_hours(read_posts(spark, tables_dir), lo, hi)


def posts_within_horizon(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Posts of the first ``hours`` buckets (0..hours-1)."""
    return A.posts_within_horizon(read_posts(spark, tables_dir), hours)


def post_keyword_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its tracked keyword label (null when none matches)."""
    return A.post_keyword_labels(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))


# Keyword views ----------------------------------------------------------------

def keyword_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: posts matched by its needle and posts it labels."""
    return K.keyword_rule_hits(read_posts(spark, tables_dir).select("text"), keyword_rules(spark, tables_dir))


def keyword_rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of rules whose needles match the same posts."""
    return K.keyword_rule_overlap(read_posts(spark, tables_dir).select("text"), keyword_rules(spark, tables_dir))


def keyword_texts_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct health-related texts with copies, authors and first hour."""
    return A.keyword_texts_distinct(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))


def keyword_share_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each hour's posts per keyword label."""
    return TR.keyword_share_hourly(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))


def keyword_series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per hour for every counted label, zero hours included."""
    return TR.keyword_series_filled(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir))


# Hashtag views ----------------------------------------------------------------

def top_hashtags_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of the ten leading tags, zero-filled, for a heat map."""
    return TR.top_hashtags_hour_matrix(read_hashtags(spark, tables_dir))


def rising_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the tags that grew most over the previous hour."""
    return TR.rising_hashtags(read_hashtags(spark, tables_dir))


def new_hashtags_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags first seen in each hour of the report period."""
    return TR.new_hashtags_hourly(read_hashtags(spark, tables_dir))


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags spelled several ways that differ only by case."""
    return A.hashtag_case_variants(read_hashtags(spark, tables_dir))


def hashtag_hour_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly series between the 20 leading tags."""
    return TR.hashtag_hour_correlation(read_hashtags(spark, tables_dir))


def trending_words_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose hourly use jumps against their recent mean."""
    return TR.trending_words_burst(read_posts(spark, tables_dir), stop_words(spark, tables_dir))


# Authors and data quality -------------------------------------------------------

def author_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors who posted under more than one username."""
    return A.author_renames(read_posts(spark, tables_dir))


def top_authors_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 authors by id, renames merged, under their latest name."""
    return A.top_authors_by_id(read_posts(spark, tables_dir))


def author_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author volume, hours active, first and last post, names used."""
    return A.author_activity_profile(read_posts(spark, tables_dir))


def posts_per_author_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors per post count."""
    return A.posts_per_author_histogram(read_posts(spark, tables_dir))


def active_authors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, distinct authors and posts per author in each hour 0-23."""
    return A.active_authors_hourly(read_posts(spark, tables_dir))


def text_length_stats_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text length statistics and null/empty counts per hour 0-23."""
    return A.text_length_stats_hourly(read_posts(spark, tables_dir))


def stored_hour_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (stored hour, offset from the timestamp's own hour)."""
    return A.stored_hour_drift(read_posts(spark, tables_dir))


def duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows stored more than once, with their copy count."""
    return A.duplicate_posts(read_posts(spark, tables_dir))


def hourly_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per stored hour."""
    return A.hourly_activity_summary(read_posts(spark, tables_dir), read_hashtags(spark, tables_dir),
                                     keyword_rules(spark, tables_dir))


# Graphs over the raw feed --------------------------------------------------------

def hashtag_cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tags used together, with the number of lines carrying both."""
    return G.hashtag_pairs(parse_feed(read_feed_lines(spark, tables_dir)))


def hashtag_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of the tag co-occurrence graph."""
    return G.hashtag_components(parse_feed(read_feed_lines(spark, tables_dir)))


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author -> handle mention counts from the raw texts."""
    return G.mention_edges(parse_feed(read_feed_lines(spark, tables_dir)))


def mention_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of accounts in the mention graph."""
    return G.pagerank(G.mention_graph(parse_feed(read_feed_lines(spark, tables_dir))))


def author_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's three most used tags from the raw feed."""
    return G.author_top_hashtags(parse_feed(read_feed_lines(spark, tables_dir)))


def top_mentions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 mentioned handles in each event hour 0-23 of the raw feed."""
    return G.top_mentions_hourly(parse_feed(read_feed_lines(spark, tables_dir)))


def top_mentions_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 mentioned handles in each 12-hour block of the raw feed."""
    return G.top_mentions_block(parse_feed(read_feed_lines(spark, tables_dir)))


def language_share_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per message language in each event hour 0-23, with their share of the hour."""
    return language_shares(parse_feed(read_feed_lines(spark, tables_dir)))


def hashtag_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who used each hashtag first, and when half of its authors had taken it up."""
    return TR.hashtag_adoption(to_hashtags(parse_feed(read_feed_lines(spark, tables_dir)), extra=("user_id",)))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's posting cut into sessions at pauses of more than 30 minutes."""
    return A.author_sessions(read_posts(spark, tables_dir))


def keyword_context_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each word goes with each tracked keyword."""
    return K.keyword_context_words(read_posts(spark, tables_dir), keyword_rules(spark, tables_dir),
                                   stop_words(spark, tables_dir))


def hashtags_as_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts write about each hashtag, tagged or not."""
    return count_mentioning_posts(read_posts(spark, tables_dir), read_hashtags(spark, tables_dir))


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags whose authors overlap most with those of each hashtag."""
    return D.related_hashtags(to_hashtags(parse_feed(read_feed_lines(spark, tables_dir)), extra=("user_id",)))


def activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and authors by hour, language and keyword, with every subtotal."""
    return D.activity_cube(parse_feed(read_feed_lines(spark, tables_dir)), keyword_rules(spark, tables_dir))


def hourly_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the posts of ten authors that best match its top words."""
    return D.hourly_digest(read_posts(spark, tables_dir), stop_words(spark, tables_dir))


def hashtag_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more hashtags that several messages use together."""
    return bundles.hashtag_bundles(parse_feed(read_feed_lines(spark, tables_dir)))
