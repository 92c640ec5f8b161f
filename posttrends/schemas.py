"""Declared schemas of the feed, the stored tables."""

from pyspark.sql import types as T

# A landed feed line: one raw JSON message plus where and when it landed.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("timestamp_ms", T.LongType()),
])

HASHTAGS_SCHEMA = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("timestamp_ms", T.LongType()),
])

KEYWORD_RULES_SCHEMA = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("needle", T.StringType()),
    T.StructField("counted", T.BooleanType()),
    T.StructField("extracted", T.BooleanType()),
])

STOP_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lang", T.StringType()),
])

# Tables written by the ingest jobs: the stored columns plus the source line.
INGESTED_POSTS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())] + list(POSTS_SCHEMA.fields)
)
INGESTED_HASHTAGS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("timestamp_ms", T.LongType()),
])
DEDUP_POSTS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("id_str", T.StringType())] + list(POSTS_SCHEMA.fields)
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])
# The same tables when loaded from raw files, whose lines have no number.
FILE_POSTS_SCHEMA = T.StructType([T.StructField("batch_file", T.StringType())] + list(POSTS_SCHEMA.fields))
FILE_HASHTAGS_SCHEMA = T.StructType(
    [T.StructField("batch_file", T.StringType())] + list(INGESTED_HASHTAGS_SCHEMA.fields[1:])
)
