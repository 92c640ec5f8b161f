"""Hashtag co-occurrence and mention graphs from the raw feed.

Pairs are formed inside one message only (its distinct tags, a few at
most), then counted across messages; no pairs are built across a group of
messages. Connected components and PageRank iterate with DataFrame joins
and aggregations, checkpointing every few rounds to the session's shared
checkpoint folder so the plan does not grow and a lost executor only
recomputes the last few rounds.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttrends.operators.components import connected_components
from posttrends.operators.ingest import admitted, message_time, raw_best_text, to_hashtags
from posttrends.operators.ranking import by_count, top_k_per
from posttrends.operators.reports import with_block
from posttrends.session import CAPTURE_START_MS, ensure_checkpoint_dir
from posttrends.sources.stored import stored

# A mention: '@' not preceded by an ASCII word character, then a run of them.
MENTION_HANDLE = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"

CHECKPOINT_EVERY = 4


def message_tag_sets(parsed: DataFrame) -> DataFrame:
    """Per admitted line: the sorted distinct non-null tag texts."""
    tags = F.col("msg.entities.hashtags.text")
    distinct = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull())))
    return admitted(parsed).select("line_id", distinct.alias("tags"))


def _pairs(arr: Column) -> Column:
    """All (a, b) with a before b in a sorted array, as an array of structs."""
    n = F.size(arr)
    return F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.element_at(arr, i + 1).alias("tag_a"),
                                                 F.element_at(arr, j + 1).alias("tag_b")))))


def hashtag_pairs(parsed: DataFrame) -> DataFrame:
    """(tag_a, tag_b, lines): admitted lines carrying both tags, tag_a < tag_b."""
    sets = message_tag_sets(parsed).where(F.size("tags") >= 2)
    pairs = sets.select(F.explode(_pairs(F.col("tags"))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("lines"))


def _cut(df: DataFrame, step: int) -> DataFrame:
    """Checkpoint every few rounds (cuts the lineage); persist in between."""
    if step % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def hashtag_components(parsed: DataFrame) -> DataFrame:
    """(hashtag, component, size): component = smallest tag of its co-occurrence cluster.

    Linking the first tag of a message to each other one connects the same
    tags as all its pairs do.
    """
    sets = stored(message_tag_sets(parsed), "tag-sets")
    nodes = sets.select(F.explode("tags").alias("hashtag")).distinct()
    edges = sets.where(F.size("tags") >= 2).select(F.col("tags")[0].alias("a"), F.explode("tags").alias("b"))
    labels = nodes.join(connected_components(edges), F.col("hashtag") == F.col("v"), "left")
    labels = stored(labels.select("hashtag", F.coalesce("c", "hashtag").alias("component")), "tag-labels")
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "tag-sizes")
    return labels.join(sizes, "component").select("hashtag", "component", "size")


def mention_edges(parsed: DataFrame) -> DataFrame:
    """(user_id, handle, n): mentions in the raw best text, handle lower-cased."""
    rows = admitted(parsed).select(F.col("msg.user.id_str").alias("user_id"),
                                   F.regexp_extract_all(raw_best_text(), F.lit(MENTION_HANDLE), 1).alias("hs"))
    return (rows.select("user_id", F.explode("hs").alias("h"))
            .groupBy("user_id", F.lower("h").alias("handle")).agg(F.count(F.lit(1)).alias("n")))


def top_mentions_hourly(parsed: DataFrame, k: int = 15, hours: int = 24,
                        origin_ms: int = CAPTURE_START_MS) -> DataFrame:
    """The k most mentioned handles (lower-cased) in each event hour 0..hours-1.

    Mentions are taken from the raw best text, which cleaning strips of
    them, so this is the only hourly view of who is being talked about.
    """
    rows = message_time(admitted(parsed), origin_ms).where(F.col("hour").between(0, hours - 1))
    handles = rows.select("hour", F.explode(F.regexp_extract_all(raw_best_text(), F.lit(MENTION_HANDLE), 1)).alias("h"))
    counts = handles.groupBy("hour", F.lower("h").alias("handle")).agg(F.count(F.lit(1)).alias("n"))
    return top_k_per(counts, "hour", [F.col("n").desc(), F.col("handle").asc()], k).select("hour", "rank", "handle", "n")


def top_mentions_block(parsed: DataFrame, k: int = 15, origin_ms: int = CAPTURE_START_MS) -> DataFrame:
    """The k most mentioned handles (lower-cased) in each 12-hour block; a boundary hour counts in both."""
    rows = with_block(message_time(admitted(parsed), origin_ms))
    handles = rows.select("block", F.explode(F.regexp_extract_all(raw_best_text(), F.lit(MENTION_HANDLE), 1)).alias("h"))
    counts = handles.groupBy("block", F.lower("h").alias("handle")).agg(F.count(F.lit(1)).alias("n"))
    return top_k_per(counts, "block", by_count("handle"), k).select("block", "rank", "handle", "n")


def mention_graph(parsed: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): lower-cased author name -> handle."""
    rows = admitted(parsed).select(F.lower(F.col("msg.user.screen_name")).alias("src"),
                                   F.regexp_extract_all(raw_best_text(), F.lit(MENTION_HANDLE), 1).alias("hs"))
    return (rows.select("src", F.explode("hs").alias("h"))
            .groupBy("src", F.lower("h").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, w).

    Rank mass of nodes without out-edges is spread evenly over all nodes.
    Iterates until the total absolute change is below ``tol``; each round
    shrinks it by at least the damping factor, so rounds grow with the
    logarithm of ``tol`` (about 170 for the default, 85 for 1e-6). The node
    count and the dangling mass are scalars computed per round; everything
    else stays distributed.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
            .checkpoint(eager=True))
    nodes = (edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
             .join(out_w.select(F.col("src").alias("v"), F.lit(True).alias("has_out")), "v", "left")
             .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"))
             .checkpoint(eager=True))
    n = nodes.count()
    ranks = nodes.select("v", "has_out", F.lit(1.0 / n).alias("r")).checkpoint(eager=True)
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("r")).first()[0] or 0.0
    held = None
    for step in itertools.count(1):
        contrib = (norm.join(ranks.select(F.col("v").alias("src"), "r"), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("r") * F.col("p")).alias("in_r")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib, "v", "left")
               .select("v", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("in_r", F.lit(0.0))).alias("r"),
                       F.col("r").alias("old")))
        new = _cut(new, step)
        stats = new.agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("r")).otherwise(0.0)).alias("dangling")).first()
        if held is not None:
            held.unpersist()
        held = new
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    result = stored(ranks.select(F.col("v").alias("account"), F.col("r").alias("rank")), "ranks")
    held.unpersist()
    return result


def author_top_hashtags(parsed: DataFrame, k: int = 3) -> DataFrame:
    """Each author's k most used tags (tag rows as in the hashtags ingest)."""
    tags = to_hashtags(parsed, extra=("user_id",))
    counts = tags.groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("hashtag").asc()]
    return top_k_per(counts, "user_id", order, k).select("user_id", "rank", "hashtag", "n")
