"""The whole batch report set in one run.

The raw tables are scanned once to build the hourly counts store, which is
written to the run folder; every ranking and count report is then derived
from that small table (hourly ranks from its rows, block and whole-capture
ranks from sums of untruncated hourly counts). One more scan filters the
posts for the two text exports. Each report is written as headerless CSV, one folder
per report and bucket; the run fails before writing anything if a target
folder already exists.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.functions.buckets import blocks_of, within_horizon
from posttrends.functions.keywords import KeywordRule, matches_extract
from posttrends.operators import reports as R
from posttrends.operators.ranking import by_count, top_k, top_k_per
from posttrends.operators.store import dimension, hourly_counts
from posttrends.plans.analysis import STORE_SCHEMA
from posttrends.plans.ingest import ingest_hashtags, ingest_posts
from posttrends.plans.publish import exists
from posttrends.schemas import POSTS_SCHEMA
from posttrends.session import work_dir
from posttrends.sources.csv import write_report
from posttrends.sources.stored import stored
from posttrends.sources.tables import keyword_rules, read_hashtags, read_posts, stop_words

PARALLEL_WRITES = 4

SUITE_REPORTS = (
    "top_hashtags_hourly", "top_users_hourly", "keyword_counts_hourly", "keyword_texts_hourly",
    "top_words_hourly", "top_users_block", "keyword_texts_total", "keyword_counts_total",
    "top_users_total", "top_hashtags_total",
)


def _hourly(store: DataFrame, dim: str, hours: int) -> DataFrame:
    return dimension(store, dim).where(within_horizon("hour", hours))


def suite_reports(posts: DataFrame, store: DataFrame, rules, k: int = R.TOP_K,
                  hours: int = R.REPORT_HOURS) -> dict[str, tuple[DataFrame, str | None]]:
    """Report name -> (DataFrame, bucket column or None), from the counts store;
    ``posts`` only has to hold those that a rule extracts."""
    tags = _hourly(store, "hashtag", hours).select("hour", F.col("item").alias("hashtag"), "n")
    users = _hourly(store, "user", hours).select("hour", F.col("item").alias("user_id"),
                                                 F.col("item2").alias("username"), "n")
    words = _hourly(store, "word", hours).select("hour", F.col("item").alias("word"), "n")
    kw = _hourly(store, "keyword", hours).select("hour", F.col("item").alias("keyword"), "n")

    all_users = dimension(store, "user").select("hour", F.col("item").alias("user_id"),
                                                F.col("item2").alias("username"), "n")
    block_users = (all_users.where(F.col("hour").between(0, R.BLOCK_SIZE * R.BLOCKS))
                   .select(F.explode(blocks_of("hour")).alias("block"), "user_id", "username", "n")
                   .groupBy("block", "user_id", "username").agg(F.sum("n").alias("n")))
    total_users = all_users.groupBy("user_id", "username").agg(F.sum("n").alias("n"))
    total_tags = (dimension(store, "hashtag").groupBy(F.col("item").alias("hashtag"))
                  .agg(F.sum("n").alias("n")))
    total_kw = (dimension(store, "keyword").groupBy(F.col("item").alias("keyword"))
                .agg(F.sum("n").alias("n")))
    return {
        "top_hashtags_hourly": (top_k_per(tags, "hour", by_count("hashtag"), k)
                                .select("hour", "rank", "hashtag", "n"), "hour"),
        "top_users_hourly": (top_k_per(users, "hour", by_count(R.USER_KEY), k)
                             .select("hour", "rank", *R.USER_KEY, "n"), "hour"),
        "keyword_counts_hourly": (kw, "hour"),
        "keyword_texts_hourly": (R.keyword_texts(posts, rules, by="hour", hours=hours), "hour"),
        "top_words_hourly": (top_k_per(words, "hour", by_count("word"), k)
                             .select("hour", "rank", "word", "n"), "hour"),
        "top_users_block": (top_k_per(block_users, "block", by_count(R.USER_KEY), k)
                            .select("block", "rank", *R.USER_KEY, "n"), "block"),
        "keyword_texts_total": (R.keyword_texts(posts, rules, by=None), None),
        "keyword_counts_total": (total_kw, None),
        "top_users_total": (top_k(total_users, by_count(R.USER_KEY), k).select("rank", *R.USER_KEY, "n"), None),
        "top_hashtags_total": (top_k(total_tags, by_count("hashtag"), k).select("rank", "hashtag", "n"), None),
    }


def _fail_if_taken(spark: SparkSession, out: str) -> None:
    taken = [path for path in (f"{out}/{name}" for name in SUITE_REPORTS) if exists(spark, path)]
    if taken:
        raise FileExistsError(f"report folders already exist: {taken}")


def write_reports(posts: DataFrame, hashtags: DataFrame, rules: list[KeywordRule], stop: DataFrame,
                  out: str) -> dict[str, tuple[DataFrame, str | None]]:
    """Write all ten reports under ``out``; returns each one's rows and bucket column."""
    spark = posts.sparkSession
    store_path = f"{out}/_hourly_counts"
    hourly_counts(posts, hashtags, rules, stop) \
        .write.mode("errorifexists").partitionBy("dimension").parquet(store_path)
    store = spark.read.schema(STORE_SCHEMA).parquet(store_path)

    # Posts that a rule extracts are few; both text exports are made from them.
    texts = posts.select(*POSTS_SCHEMA.fieldNames()).where(matches_extract(F.col("text"), rules))
    texts.write.mode("errorifexists").parquet(f"{out}/_texts")
    texts = spark.read.schema(POSTS_SCHEMA).parquet(f"{out}/_texts")
    reports = suite_reports(texts, store, rules)

    def publish(name: str) -> tuple[DataFrame, str | None]:
        report, by = reports[name]
        rows = stored(report, f"suite-{name}")
        write_report(rows, f"{out}/{name}", by)
        return rows, by

    # The reports are independent jobs; submitting them from a few threads
    # lets the scheduler overlap their small stages.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return dict(zip(reports, pool.map(publish, reports), strict=True))


def report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all ten reports under ``out_dir`` and return one row per report
    and bucket: (report, bucket, rows, total_n)."""
    out = (out_dir or work_dir(spark, "report_suite")).rstrip("/")
    _fail_if_taken(spark, out)
    built = write_reports(read_posts(spark, tables_dir), read_hashtags(spark, tables_dir),
                          keyword_rules(spark, tables_dir), stop_words(spark, tables_dir), out)

    summaries = []
    for name, (df, by) in built.items():
        bucket = F.col(by).cast("int") if by else F.lit(None).cast("int")
        total = F.sum("n").cast("bigint") if "n" in df.columns else F.lit(None).cast("bigint")
        summaries.append(df.groupBy(bucket.alias("bucket"))
                         .agg(F.count(F.lit(1)).alias("rows"), total.alias("total_n"))
                         .select(F.lit(name).alias("report"), "bucket", "rows", "total_n"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def report_lines(reports: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """All lines of named reports, each given with its bucket column, as (report, bucket, rank, item, item2, n)."""
    def lines(name: str, rows: DataFrame, by: str | None) -> DataFrame:
        item = next(c for c in ("hashtag", "user_id", "word", "keyword", "text") if c in rows.columns)
        columns = {"bucket": (by, "int"), "rank": ("rank", "int"), "item": (item, "string"),
                   "item2": ("username", "string"), "n": ("n", "bigint")}
        return rows.select(F.lit(name).alias("report"), *[
            (F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(new)
            for new, (column, kind) in columns.items()])

    return reduce(DataFrame.unionByName, [lines(name, rows, by) for name, (rows, by) in reports.items()])


def feed_to_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw feed lines to stored posts and hashtags, and from these all ten reports.

    The tables and the reports' CSV folders are written under ``out_dir``;
    nothing is written if a report folder is there already. Returns every
    report line as (report, bucket, rank, item, item2, n).
    """
    out = (out_dir or work_dir(spark, "feed_to_reports")).rstrip("/")
    _fail_if_taken(spark, out)
    posts = ingest_posts(spark, tables_dir, f"{out}/tables/posts")
    hashtags = ingest_hashtags(spark, tables_dir, f"{out}/tables/hashtags")
    built = write_reports(posts, hashtags, keyword_rules(spark, tables_dir), stop_words(spark, tables_dir), out)

    return report_lines(built)
