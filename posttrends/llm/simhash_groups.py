"""Groups of near-duplicate documents by the bit distance of their SimHash.

A fingerprint has 64 bits; two fingerprints link when at most
``max_distance`` bits differ, and a group is whatever links join. Links are
found without comparing all pairs: fingerprints are cut into so few segments
that, in any linked pair, one segment differs in at most one bit. Every
segment is indexed once for each of its bits with that bit blanked out, so
such a pair shares an index key; an equality join brings it together and the
whole distance is then checked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns
from posttrends.operators.components import connected_components
from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_CHUNK = 1 << 16


def _fingerprinter(words_per_shingle: int) -> Callable[[], Callable[[list], list]]:
    def fingerprint(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        if not words:
            return 0
        n = max(1, len(words) - words_per_shingle + 1)
        ones = np.zeros(64, np.int64)
        for start in range(0, n, _CHUNK):
            stop = min(n, start + _CHUNK)
            part = words[start:stop + words_per_shingle - 1]
            if stop - start == 1:
                shingles = [b" ".join(part)]
            else:
                shingles = map(b" ".join, zip(*(part[i:] for i in range(words_per_shingle)), strict=False))
            hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", stop - start)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        packed = np.packbits(2 * ones > n, bitorder="little")
        return int(packed.view("<i8")[0])

    return lambda: lambda texts: [[fingerprint(t) for t in texts]]


def with_fingerprint(docs: DataFrame, text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS,
                     name: str = "simhash") -> DataFrame:
    """Add the 64-bit SimHash of each text as a (signed) long.

    Words are lower-cased (A-Z) and joined by one space into shingles, each
    counted as often as it occurs. A shorter text is one shingle; a text that
    is null or has no word gets 0.
    """
    return add_text_columns(docs, text_col, [T.StructField(name, T.LongType())], _fingerprinter(words_per_shingle))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs in at most one bit.

    With s segments that all differ in two bits or more, 2s bits differ, so s
    must exceed half of ``max_distance``.
    """
    count = max_distance // 2 + 1
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _index_keys(fingerprint: Column, max_distance: int) -> Column:
    """All one-wildcard segment keys: segment bits without the blanked one, plus the blank's place."""
    keys = []
    for first, width in _segments(max_distance):
        segment = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        for bit in range(width):
            blanked = segment.bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1))
            keys.append(F.struct(F.lit(first + bit).cast("short").alias("place"), blanked.alias("rest")))
    return F.array(*keys)


def _first_shared_place(difference: Column, max_distance: int) -> Column:
    """Of all index keys that a pair shares, the place of the first, so that it is reported once."""
    place = F.lit(None).cast("int")
    for first, width in reversed(_segments(max_distance)):
        within = difference.bitwiseAND(F.lit(((1 << width) - 1) << first if first + width < 64 else -(1 << first)))
        place = (F.when(within == 0, first).when(F.bit_count(within) == 1, F.bit_count(within - 1)).otherwise(place))
    return place


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one row per distinct value in column ``simhash``. The
    index has 64 rows for each of them, which Spark's size estimate does not
    know, so the join is told to shuffle both sides instead of broadcasting one.
    """
    index = fingerprints.select(F.col("simhash").alias("a"), F.explode(_index_keys(F.col("simhash"), max_distance)).alias("k"))
    one = index.select("a", "k.place", "k.rest")
    other = index.select(F.col("a").alias("b"), F.col("k.place").alias("other_place"), F.col("k.rest").alias("other_rest"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.bit_count(difference) <= max_distance) & (F.col("place") == _first_shared_place(difference, max_distance))
    meets = (F.col("place") == F.col("other_place")) & (F.col("rest") == F.col("other_rest"))
    return one.join(other.hint("merge"), meets & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, simhash, component_id): the smallest id that links reach from each document.

    Copies share a fingerprint and meet in an aggregation, so only distinct
    fingerprints are indexed and linked. Documents without a word share the
    zero fingerprint and link like any other. Repeated ids keep their rows;
    a null id is kept and stands only for a group without any other id.
    """
    prints = stored(with_fingerprint(docs.select(id_col, text_col), text_col, words_per_shingle).drop(text_col),
                    "fingerprints")
    classes = stored(prints.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "fingerprint-classes")
    reached = connected_components(fingerprint_links(classes.select("simhash"), max_distance))
    roots = classes.join(reached.withColumnRenamed("v", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("c", "simhash").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(roots.join(smallest, "root").select("simhash", "component_id"), "fingerprint-groups")
    return prints.join(groups, "simhash").select(id_col, "simhash", "component_id")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
