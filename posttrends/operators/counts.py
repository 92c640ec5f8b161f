"""Untruncated counts per bucket: the base of every ranking.

All counts are ``groupBy().agg(count)``; Spark combines them map-side, so
a hot key (a bot author, a viral tag) is reduced to one row per task before
the shuffle. Stop words and empty tokens are removed before counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttrends.functions.keywords import KeywordRule, keyword_label
from posttrends.functions.text import legacy_word_lists, words


def _by(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def count_rows(df: DataFrame, keys: Sequence[Column | str], n: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def hashtag_counts(hashtags: DataFrame, by: str | Sequence[str] | None = "hour") -> DataFrame:
    """Rows per exact (case-sensitive) tag; repeated rows count again."""
    return count_rows(hashtags, _by(by) + ["hashtag"])


def user_counts(posts: DataFrame, by: str | Sequence[str] | None = "hour") -> DataFrame:
    """Posts per (user_id, username) pair: a renamed author counts once per name."""
    return count_rows(posts, _by(by) + ["user_id", "username"])


def with_keyword(posts: DataFrame, rules: list[KeywordRule], col: str = "keyword") -> DataFrame:
    return posts.withColumn(col, keyword_label(F.col("text"), rules))


def label_counts(posts: DataFrame, rules: list[KeywordRule], by: str | Sequence[str] | None = "hour") -> DataFrame:
    """Posts per keyword label, the null (unmatched) group included."""
    return count_rows(with_keyword(posts, rules), _by(by) + ["keyword"])


def without_stop_words(rows: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Drop rows whose word is in the stop list (column ``word``), whatever its letter case."""
    listed = stop.select(F.lower("word").alias("_stop"))
    return rows.join(listed, F.lower(F.col(column)) == F.col("_stop"), "left_anti")


def word_rows(posts: DataFrame, stop: DataFrame, keep: Sequence[str] = ("hour",)) -> DataFrame:
    """One row per non-stop word occurrence in its own case, with the ``keep`` columns."""
    return without_stop_words(posts.select(*keep, F.explode(words(F.col("text"))).alias("word")), stop)


def word_counts(posts: DataFrame, stop: DataFrame, by: str | Sequence[str] | None = "hour") -> DataFrame:
    """Occurrences per case-sensitive non-stop word; repeated posts count again.

    Words are counted before the stop list is joined, so the join sees each
    word once per bucket.
    """
    keys = _by(by)
    occurrences = posts.select(*keys, F.explode(words(F.col("text"))).alias("word"))
    return without_stop_words(count_rows(occurrences, keys + ["word"]), stop)


def stop_set(stop: DataFrame) -> list[str]:
    """The stop list as values, for tests on the elements of arrays."""
    return sorted({r[0].lower() for r in stop.select("word").collect() if r[0] is not None})


def legacy_word_counts(posts: DataFrame, stop: DataFrame, by: str = "hour") -> DataFrame:
    """The collector's original word report counts.

    Each single-space piece is split again at word gaps; stop words are
    removed from that list, and the remaining list, even empty, is the
    grouping key. ``word`` is the list joined with ``|``.
    """
    listed = stop_set(stop)
    pieces = posts.where(F.col("text").isNotNull()).select(
        by, F.explode(legacy_word_lists(F.col("text"))).alias("piece"))
    if listed:
        pieces = pieces.select(by, F.filter("piece", lambda w: ~F.lower(w).isin(listed)).alias("piece"))
    counted = count_rows(pieces, [by, "piece"])
    return counted.select(by, F.concat_ws("|", "piece").alias("word"), "n")
