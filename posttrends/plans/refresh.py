"""Reports that are brought up to date as further messages land.

Every batch of lines leaves its own hourly counts and extracted texts, so a
refresh parses only the new lines and adds up small tables. Report folders are
rewritten only where their lines differ from those written before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule, matches_extract
from posttrends.operators.ingest import parse_feed, to_hashtags, to_posts
from posttrends.operators.store import hourly_counts
from posttrends.plans.analysis import STORE_SCHEMA
from posttrends.plans.suite import report_lines, suite_reports
from posttrends.schemas import POSTS_SCHEMA
from posttrends.session import work_dir
from posttrends.sources.csv import replace_reports
from posttrends.sources.stored import stored
from posttrends.sources.tables import keyword_rules, read_feed_lines, stop_words

# Landing time up to which the first run takes lines: 2024-03-04 21:00:00 UTC.
FIRST_RUN_ENDS = dt.datetime(2024, 3, 4, 21, 0, 0, tzinfo=dt.timezone.utc)
_STATE = "report string, bucket int, lines long, digest decimal(38,0), run int"


def _add_batch(lines: DataFrame, rules: list[KeywordRule], stop: DataFrame, out: str, batch: str) -> None:
    """Store what a batch of lines adds to the reports; a batch of the same name is replaced."""
    parsed = parse_feed(lines)
    posts = to_posts(parsed)
    hourly_counts(posts, to_hashtags(parsed), rules, stop).write.mode("overwrite").parquet(f"{out}/counts/batch={batch}")
    texts = posts.select(*POSTS_SCHEMA.fieldNames()).where(matches_extract("text", rules))
    texts.write.mode("overwrite").parquet(f"{out}/texts/batch={batch}")


def _last_state(spark: SparkSession, out: str) -> tuple[int, DataFrame]:
    """The number of the last finished run, -1 if there is none, and its report digests."""
    try:
        states = spark.read.schema(_STATE).parquet(f"{out}/state")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, spark.createDataFrame([], _STATE)
    run = states.agg(F.max("run")).first()[0]
    return (-1 if run is None else run), states.where(F.col("run") == F.lit(run))


def refresh(spark: SparkSession, lines: DataFrame, rules: list[KeywordRule], stop: DataFrame, out: str, batch: str) -> DataFrame:
    """Take in one batch of lines and update the CSV reports under ``out``.

    Returns (report, bucket, lines_before, lines_after, status) for every
    report that has lines; status is new, changed or same. Running a batch
    again changes nothing. A run that stops half-way is made good by the next,
    as the digests are written last.
    """
    _add_batch(lines, rules, stop, out, batch)
    keys = [c for c in STORE_SCHEMA.fieldNames() if c != "n"]
    store = spark.read.schema(STORE_SCHEMA).parquet(f"{out}/counts").groupBy(*keys).agg(F.sum("n").alias("n"))
    texts = spark.read.schema(POSTS_SCHEMA).parquet(f"{out}/texts")
    rows = stored(report_lines(suite_reports(texts, stored(store, "refresh-counts"), rules)), "refresh-lines")

    line = F.xxhash64("rank", F.col("item").isNull(), "item", "item2", "n").cast("decimal(38,0)")
    now = stored(rows.groupBy("report", "bucket").agg(F.count(F.lit(1)).alias("lines"), F.sum(line).alias("digest")), "refresh-state")
    run, before = _last_state(spark, out)
    old = before.select(F.col("report").alias("r"), F.col("bucket").alias("b"), F.col("lines").alias("lines_before"),
                        F.col("digest").alias("d"))
    same: Column = (F.col("lines") == F.col("lines_before")) & (F.col("digest") == F.col("d"))
    status = F.when(F.col("lines_before").isNull(), "new").when(same, "same").otherwise("changed")
    result = stored(now.join(old, (F.col("report") == F.col("r")) & F.col("bucket").eqNullSafe(F.col("b")), "left").select(
        "report", "bucket", F.coalesce("lines_before", F.lit(0)).alias("lines_before"), F.col("lines").alias("lines_after"),
        status.alias("status")), "refresh-result")
    stale = result.where("status != 'same'").select(F.col("report").alias("r"), F.col("bucket").alias("b"))
    changed = rows.join(stale, (F.col("report") == F.col("r")) & F.col("bucket").eqNullSafe(F.col("b")), "left_semi")
    folder = F.coalesce(F.col("bucket").cast("string"), F.lit("all"))
    replace_reports(changed.withColumn("bucket", folder), f"{out}/reports", ["report", "bucket"])
    now.write.mode("overwrite").parquet(f"{out}/state/run={run + 1}")
    return result


def refresh_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    first_ends: dt.datetime = FIRST_RUN_ENDS) -> DataFrame:
    """Make the reports from the lines landed before ``first_ends``, then bring them up to date with the rest."""
    out = (out_dir or work_dir(spark, "refresh_reports")).rstrip("/")
    lines, rules, stop = read_feed_lines(spark, tables_dir), keyword_rules(spark, tables_dir), stop_words(spark, tables_dir)
    early = F.col("landed_at") < F.lit(first_ends)
    refresh(spark, lines.where(early), rules, stop, out, "first")
    return refresh(spark, lines.where(~early), rules, stop, out, "second")
