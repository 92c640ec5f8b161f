"""The hourly counts store: every untruncated per-hour count in one table.

Rows are (dimension, hour, item, item2, n) for dimensions 'hashtag',
'user', 'keyword' and 'word'. Block and whole-capture rankings are sums of
these rows, so the raw tables are scanned once per report run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule
from posttrends.functions.keywords import keyword_label
from posttrends.functions.text import words
from posttrends.operators.counts import without_stop_words

STORE_COLUMNS = ["dimension", "hour", "item", "item2", "n"]


def hourly_counts(posts: DataFrame, hashtags: DataFrame, rules: list[KeywordRule], stop: DataFrame) -> DataFrame:
    """All dimensions in one aggregation: each post emits its author row, its
    keyword row and one row per word, each tag row emits itself;
    a single ``groupBy`` counts them (partial aggregation first), so posts
    are scanned once and shuffled once."""
    item = "struct<dimension:string,item:string,item2:string>"
    none = F.lit(None).cast("string")
    per_post = F.concat(
        F.array(F.struct(F.lit("user").alias("dimension"), F.col("user_id").alias("item"),
                         F.col("username").alias("item2")),
                F.struct(F.lit("keyword").alias("dimension"), keyword_label(F.col("text"), rules).alias("item"),
                         none.alias("item2"))),
        F.coalesce(F.transform(words(F.col("text")), lambda w: F.struct(F.lit("word").alias("dimension"), w.alias("item"),
                                                        none.alias("item2"))),
                   F.array().cast(f"array<{item}>")))
    post_rows = posts.select("hour", F.explode(per_post).alias("e")).select("hour", "e.*")
    tag_rows = hashtags.select("hour", F.lit("hashtag").alias("dimension"), F.col("hashtag").alias("item"),
                               none.alias("item2"))
    rows = post_rows.unionByName(tag_rows)
    counts = rows.groupBy("dimension", "hour", "item", "item2").agg(F.count(F.lit(1)).alias("n"))
    # Only word rows have a word to compare; the others join on null and stay.
    counts = counts.withColumn("word", F.when(F.col("dimension") == "word", F.col("item")))
    return without_stop_words(counts, stop).select(*STORE_COLUMNS)


def dimension(store: DataFrame, name: str) -> DataFrame:
    """The rows of one dimension (a partition filter on a stored table)."""
    return store.where(F.col("dimension") == name)
