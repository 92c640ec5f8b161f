"""Sets of three or more hashtags that messages use together.

Only closed sets are found: those to which no tag can be added without losing
a message. They say the same as all their parts, of which a long list of tags
has millions. The search starts from triples. A set is closed by adding the
tags that all its messages have, and closed sets are extended by one more tag
until none is new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttrends.operators.ingest import admitted, redelivered_lines
from posttrends.sources.stored import stored


def _triples(tags: Column) -> Column:
    """All triples of a sorted array with at least three elements."""
    n = F.size(tags)
    return F.flatten(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.flatten(F.transform(
        F.sequence(i + 1, n - 1), lambda j: F.transform(F.slice(tags, j + 1, n), lambda last: F.array(
            F.element_at(tags, i), F.element_at(tags, j), last))))))


def _closed(candidates: DataFrame, least: int) -> DataFrame:
    """(base, bundle, messages) for every base that enough messages hold.

    ``candidates`` has a row (base, tags, copies) for each list of tags that
    holds a base. The tags that are there as often as the base belong to it.
    """
    size = candidates.groupBy("base").agg(F.sum("copies").alias("messages")).where(F.col("messages") >= least)
    tags = candidates.join(size, "base").select("base", "messages", F.explode("tags").alias("tag"), "copies")
    always = tags.groupBy("base", "messages", "tag").agg(F.sum("copies").alias("n")).where(F.col("n") == F.col("messages"))
    return always.groupBy("base", "messages").agg(F.sort_array(F.collect_list("tag")).alias("bundle"))


def frequent_bundles(lists: DataFrame, least: int = 2) -> DataFrame:
    """(bundle, messages): closed sets of three or more tags that at least ``least`` messages hold.

    ``lists`` has one row (tags, copies) for each distinct sorted list of tags.
    """
    lists = stored(lists.where(F.size("tags") >= 3), "bundle-lists")
    candidates = lists.select(F.explode(_triples(F.col("tags"))).alias("base"), "tags", "copies")
    found: list[DataFrame] = []
    while True:
        closed = stored(_closed(candidates, least), "bundle-closures")
        new = closed.select("bundle", "messages").distinct()
        for known in found:
            new = new.join(known, "bundle", "left_anti")
        new = stored(new, "bundles")
        if new.isEmpty():
            return reduce(DataFrame.union, found, new)
        found.append(new)
        # The lists that hold a new bundle are those that held a base of it.
        holding = (candidates.join(closed.join(new.select("bundle"), "bundle", "left_semi"), "base")
                   .select("bundle", "tags", "copies").distinct())
        more = F.explode(F.array_except("tags", "bundle"))
        extended = holding.select("bundle", "tags", "copies", more.alias("tag"))
        candidates = stored(extended.select(F.array_sort(F.concat("bundle", F.array("tag"))).alias("base"), "tags", "copies")
                            .distinct(), "bundle-candidates")


def hashtag_bundles(parsed: DataFrame, least: int = 2) -> DataFrame:
    """(tags, messages, lift) of every closed set of three or more tags; redelivered messages count once.

    ``lift`` is how much more often the tags come together than if each were
    used by itself.
    """
    tags = F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col("msg.entities.hashtags.text"), F.array().cast("array<string>")),
                                                  lambda t: t.isNotNull())))
    messages = admitted(parsed).select("line_id", tags.alias("tags")).join(redelivered_lines(parsed), "line_id", "left_anti")
    lists = stored(messages.groupBy("tags").agg(F.count(F.lit(1)).alias("copies")), "tag-lists")
    total = lists.agg(F.sum("copies")).first()[0] or 0
    share = lists.select(F.explode("tags").alias("tag"), "copies").groupBy("tag").agg((F.sum("copies") / total).alias("share"))
    bundles = frequent_bundles(lists, least)
    alone = (bundles.select("bundle", "messages", F.explode("bundle").alias("tag")).join(share, "tag")
             .groupBy("bundle", "messages").agg(F.sort_array(F.collect_list("share")).alias("shares")))
    product = F.aggregate("shares", F.lit(1.0), lambda a, b: a * b)
    return alone.select(F.col("bundle").alias("tags"), "messages", (F.col("messages") / total / product).alias("lift"))
