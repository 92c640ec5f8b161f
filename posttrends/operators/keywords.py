"""Keyword rule diagnostics: how often each needle matches and wins, and
which rules match the same posts, and the words that go with each keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posttrends.functions.keywords import LOWER_TEXT, KeywordRule, keyword_label, matched_priorities, with_lower_text
from posttrends.functions.text import words
from posttrends.operators.counts import without_stop_words


def _rules_frame(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    data = [(r.priority, r.label, r.counted) for r in rules]
    return posts.sparkSession.createDataFrame(data, "priority int, label string, counted boolean")


def keyword_rule_hits(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    """Per rule: posts its needle matches (hits) and posts whose keyword is
    its label (wins; 0 for rules that are not counted).

    Each post emits one small event per matched rule plus one for its label;
    a single aggregation counts them, and the rule table is joined only to
    the handful of resulting rows.
    """
    event = "struct<priority:int,label:string>"
    hits = F.transform(matched_priorities(F.col("text"), rules),
                       lambda p: F.struct(p.alias("priority"), F.lit(None).cast("string").alias("label")))
    label = keyword_label(F.col("text"), rules)
    win = F.when(label.isNotNull(),
                 F.array(F.struct(F.lit(None).cast("int").alias("priority"), label.alias("label"))))
    events = posts.select(F.explode(F.concat(hits, F.coalesce(win, F.array().cast(f"array<{event}>")))).alias("e"))
    counts = events.groupBy(F.col("e.priority").alias("priority"), F.col("e.label").alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    hit_n = counts.where(F.col("priority").isNotNull()).select("priority", F.col("n").alias("hits"))
    win_n = counts.where(F.col("label").isNotNull()).select("label", F.col("n").alias("wins"))
    zero = F.lit(0).cast("bigint")
    rules_df = _rules_frame(posts, rules)
    return (rules_df.join(hit_n, "priority", "left").join(win_n, "label", "left")
            .select("priority", "label",
                    F.coalesce(F.col("hits"), zero).alias("hits"),
                    F.when(F.col("counted"), F.coalesce(F.col("wins"), zero)).otherwise(zero).alias("wins")))


def keyword_rule_overlap(posts: DataFrame, rules: list[KeywordRule]) -> DataFrame:
    """Posts matched by both rules of each pair (priority_a < priority_b), pairs with n > 0.

    Pairs are formed inside a post among the rules it matches (at most the
    rule count), never across posts.
    """
    hit = matched_priorities(F.col(LOWER_TEXT), rules, lowered=True)
    per_post = with_lower_text(posts.select("text")).select(F.array_sort(hit).alias("hit")).where(F.size("hit") >= 2)
    n = F.size("hit")
    pairs = per_post.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.transform(F.sequence(i + 1, n - 1),
                              lambda j: F.struct(F.element_at("hit", i + 1).alias("a"),
                                                 F.element_at("hit", j + 1).alias("b")))))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    names = _rules_frame(posts, rules)
    la = names.select(F.col("priority").alias("a"), F.col("label").alias("label_a"))
    lb = names.select(F.col("priority").alias("b"), F.col("label").alias("label_b"))
    return counts.join(la, "a").join(lb, "b").select("label_a", "label_b", "n")


def keyword_context_words(posts: DataFrame, rules: list[KeywordRule], stop: DataFrame) -> DataFrame:
    """How much more often a word is in posts with a keyword than in all posts.

    A post counts once for each of its words. ``lift`` is the share of the
    keyword's posts that hold the word over the share of all posts that do.
    """
    labelled = posts.select(keyword_label(F.col("text"), rules).alias("keyword"), "text")
    pairs = labelled.select("keyword", F.explode(F.array_distinct(words("text"))).alias("word"))
    counts = without_stop_words(pairs.groupBy("keyword", "word").agg(F.count(F.lit(1)).alias("n")), stop)
    # A word has at most one row per keyword here.
    counts = counts.withColumn("word_posts", F.sum("n").over(Window.partitionBy("word")))
    per_keyword = labelled.groupBy("keyword").agg(F.count(F.lit(1)).alias("keyword_posts"))
    totals = per_keyword.withColumn("all_posts", F.sum("keyword_posts").over(Window.partitionBy(F.lit(1))))
    lift = (F.col("n") / F.col("keyword_posts")) / (F.col("word_posts") / F.col("all_posts"))
    return counts.join(totals, "keyword").select("keyword", "word", "n", "word_posts", lift.alias("lift"))
