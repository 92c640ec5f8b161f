"""Ranked posts and tables behind dashboards: hourly digests and the activity cube."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule, keyword_label
from posttrends.functions.text import clean_text, words
from posttrends.operators.counts import stop_set
from posttrends.operators.ingest import admitted, message_time, raw_best_text
from posttrends.operators.ranking import top_k_per
from posttrends.operators.reports import REPORT_HOURS, in_report_period, top_words_hourly
from posttrends.sources.stored import stored

# BM25: how fast repeated words stop to matter, and how much long texts are held back.
K1, B = 1.2, 0.75


def hourly_digest(posts: DataFrame, stop: DataFrame, k: int = 10, hours: int = REPORT_HOURS) -> DataFrame:
    """(hour, rank, user_id, text, score): per hour, the posts of ``k`` authors that best match its top words.

    Posts are scored by BM25 among the hour's distinct posts; of each author
    only the best post counts. Every text is split into words once, and only
    the counts of the hour's top words are kept with it.
    """
    top = top_words_hourly(posts, stop, hours=hours).groupBy("hour").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("q"))
    top = stored(top.select("hour", F.col("q.word").alias("query")), "digest-queries")
    docs = in_report_period(posts, hours).where(F.col("text").isNotNull()).select("hour", "user_id", "text").distinct()
    listed = stop_set(stop)
    own = F.filter(words("text"), lambda w: ~F.lower(w).isin(listed)) if listed else words("text")
    docs = docs.join(top, "hour", "left").select("hour", "user_id", "text", F.explode(F.array(own)).alias("words"), "query")
    tf = F.transform("query", lambda q: F.size(F.filter("words", lambda w: w == q)))
    docs = stored(docs.select("hour", "user_id", "text", F.size("words").alias("len"), tf.alias("tf")), "digest-posts")
    # One row per hour: document frequencies in the order of the query's words.
    size = docs.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("mean"))
    df = docs.select("hour", F.posexplode("tf").alias("place", "tf")).groupBy("hour", "place").agg(F.count_if(F.col("tf") > 0).alias("df"))
    df = df.groupBy("hour").agg(F.sort_array(F.collect_list(F.struct("place", "df")))["df"].alias("df"))
    length = K1 * (1 - B + B * F.col("len") / F.col("mean"))
    parts = F.zip_with("tf", "df", lambda tf, df: F.log(1 + (F.col("n") - df + 0.5) / (df + 0.5)) * (K1 + 1) * tf / (tf + length))
    hits = docs.where(F.exists("tf", lambda t: t > 0)).join(size, "hour").join(df, "hour")
    scored = hits.select("hour", "user_id", "text", F.round(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), 6).alias("score"))
    best = top_k_per(scored, ["hour", "user_id"], [F.col("score").desc(), F.col("text").asc()], 1).drop("rank")
    order = [F.col("score").desc(), F.col("text").asc(), F.col("user_id").asc()]
    return top_k_per(best, "hour", order, k).select("hour", "rank", "user_id", "text", "score")


def activity_cube(parsed: DataFrame, rules: list[KeywordRule], hours: int = REPORT_HOURS) -> DataFrame:
    """Posts and distinct authors by event hour, language and keyword, in all eight groupings.

    ``by_hour``, ``by_language`` and ``by_keyword`` tell what a row is split
    by. Rows are first counted per author, so the eight groupings are made
    from these counts and not from all posts.
    """
    rows = message_time(admitted(parsed)).where(F.col("hour").between(0, hours - 1))
    keyword = keyword_label(clean_text(raw_best_text()), rules)
    split = ["hour", "language", "keyword"]
    counts = rows.select("hour", F.col("msg.lang").alias("language"), keyword.alias("keyword"),
                         F.col("msg.user.id_str").alias("user_id")).groupBy(*split, "user_id").agg(F.count(F.lit(1)).alias("n"))
    groupings = F.array(*[F.struct(*[part for name, by in zip(split, chosen, strict=True) for part in
                                     (F.lit(by).alias(f"by_{name}"), (F.col(name) if by else F.lit(None)).cast(
                                         "int" if name == "hour" else "string").alias(name))])
                          for chosen in product((True, False), repeat=len(split))])
    keys = [f"by_{name}" for name in split] + split
    per_author = counts.select(F.explode(groupings).alias("g"), "user_id", "n").select("g.*", "user_id", "n")
    per_author = per_author.groupBy(*keys, "user_id").agg(F.sum("n").alias("n"))
    return per_author.groupBy(*keys).agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"))


def related_hashtags(tags: DataFrame, k: int = 10) -> DataFrame:
    """(hashtag, rank, related, shared, similarity): the hashtags whose authors overlap most with each one's.

    ``tags`` has columns hashtag and user_id. Hashtags with exactly the same
    authors are compared once: one very active author may use any number of
    tags that nobody else does, and these form a single class.
    """
    audience = tags.select("hashtag", "user_id").distinct()
    same = [F.count(F.lit(1)).alias("authors"), F.sum(F.xxhash64("user_id").cast("decimal(38,0)")).alias("s"),
            F.bit_xor(F.xxhash64("user_id", F.lit(1))).alias("x")]
    # Every tag with its class, named by the class's first tag.
    classes = stored(audience.groupBy("hashtag").agg(*same).withColumn(
        "class", F.min("hashtag").over(Window.partitionBy("authors", "s", "x"))).select("hashtag", "class", "authors"), "tag-classes")
    heads = classes.where(F.col("hashtag") == F.col("class")).select("class", "authors")
    members = stored(audience.join(heads, audience.hashtag == heads["class"]).select("class", "authors", "user_id"), "tag-audiences")
    other = members.select(F.col("class").alias("other"), F.col("authors").alias("others"), "user_id")
    shared = (members.join(other, "user_id").where(F.col("class") != F.col("other"))
              .groupBy("class", "authors", "other", "others").agg(F.count(F.lit(1)).alias("shared")))
    shared = shared.select("class", "other", "shared", (F.col("shared") / (F.col("authors") + F.col("others") - F.col("shared")))
                           .alias("similarity"))
    own = heads.select("class", F.col("class").alias("other"), F.col("authors").alias("shared"), F.lit(1.0).alias("similarity"))
    closest = [F.col("similarity").desc(), F.col("shared").desc()]
    # One more than k, as a tag is not related to itself. A class offers its first tags only.
    near = top_k_per(shared.union(own), "class", [*closest, F.col("other").asc()], k + 1).drop("rank")
    offered = top_k_per(classes.select(F.col("class").alias("other"), F.col("hashtag").alias("related")), "other", ["related"], k + 1)
    found = top_k_per(near.join(offered.drop("rank"), "other"), "class", [*closest, F.col("related").asc()], k + 1).drop("rank")
    pairs = classes.select("hashtag", "class").join(found, "class").where(F.col("hashtag") != F.col("related"))
    return top_k_per(pairs, "hashtag", [*closest, F.col("related").asc()], k).select(
        "hashtag", "rank", "related", "shared", "similarity")
