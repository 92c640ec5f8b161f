"""Near-duplicate texts by the overlap of their word shingles, found along chosen paths.

Each text is the set of its shingles, and texts link when the Jaccard
similarity of their sets reaches a threshold. Candidates come from random
trees. A tree sends every set to the child named by its smallest token under
the node's hash function, so similar sets tend to take the same path. Nodes
that stay large are branched further, on more tokens than one now and then, so
that a pair at the threshold is expected to stay together while less similar
ones part. Small nodes are compared exhaustively by short sketches. Repeating
independent trees brings the share of pairs that meet to the target recall.

Sets that a sketch finds close form blocks, and in each block all links are
decided on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns, text_bytes
from posttrends.operators.components import connected_components
from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RECALL = 0.9999
# Nodes of at most so many sets are compared exhaustively, and others that need no more comparisons.
SMALL_NODE = 1024
# Branchings after which a node is compared whatever its size.
MAX_BRANCHINGS = 12
# Shingles that one task compares at once, roughly; larger blocks are cut into parts, and all parts compared.
SHINGLES_PER_PART = 1 << 19
# Up to so many sets, the keys of their texts are sent to all tasks; beyond, the texts are shuffled to meet them.
MAX_KEYS_SENT = 1 << 19
# Minwise tokens a set keeps for branching and sketching.
_TOKENS = 64
_CHUNK = 4096
# The lower bit of each two.
_PLACES = 0x5555555555555555
_MIX = np.random.default_rng(7).integers(1, 1 << 63, (_TOKENS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; A-Z are lower-cased, a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= words_per_shingle:
        shingles = {b" ".join(words)}
    else:
        shingles = set(map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False)))
    return np.sort(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles)))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the smallest hash of the set, which names its token."""
    least = np.full(_TOKENS, (1 << 32) - 1, np.uint64)
    for start in range(0, len(shingles), _CHUNK):
        np.minimum(least, ((shingles[start:start + _CHUNK] * _MIX) >> np.uint64(32)).min(axis=1), out=least)
    return least.astype(np.uint32)


def _describer(words_per_shingle: int) -> Callable[[], Callable[[list], list]]:
    def describe(texts: list) -> list:
        sizes, names, tokens = [], [], []
        for text in texts:
            shingles = shingle_set(text, words_per_shingle)
            sizes.append(len(shingles))
            names.append(xxhash.xxh64_intdigest(shingles.tobytes()))
            tokens.append(_minwise(shingles))
        table = np.array(tokens, np.uint32).reshape(-1, _TOKENS)
        # Two bits of every token.
        sketch = np.packbits((table[:, :, None] >> np.arange(2, dtype=np.uint32)) & 1, axis=None, bitorder="little")
        sketch = sketch.view("<i8").reshape(-1, 2)
        ends = pa.array(np.arange(0, table.size + 1, _TOKENS, np.int32))
        return [sizes, np.array(names, np.uint64).view(np.int64), sketch[:, 0], sketch[:, 1],
                pa.ListArray.from_arrays(ends, pa.array(table.view(np.int32).ravel()))]

    return lambda: describe


def _trees(similarity: float, recall: float) -> int:
    """Trees needed for a pair at the threshold, if its node is branched up to four times."""
    meets = 1.0
    for _ in range(4):
        meets = 1 - (1 - similarity * meets) * (1 - (1 / similarity - 1) * similarity * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * meets))


def _allowance(similarity: float) -> int:
    """How many places the sketches of two similar sets may differ in.

    Different tokens differ in three of four sketches, so that share of the
    dissimilar part is expected; five standard deviations more are let through.
    """
    share = (1 - similarity) * 3 / 4
    return math.ceil(_TOKENS * share + 5 * math.sqrt(_TOKENS * share * (1 - share)))


def _close(one: str, other: str, similarity: float) -> Column:
    """Whether two sets may be similar enough, by their sizes and sketches."""
    differ = []
    for part in ("s0", "s1"):
        bits = F.col(f"{one}.{part}").bitwiseXOR(F.col(f"{other}.{part}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        differ.append(F.bit_count(either.bitwiseAND(F.lit(_PLACES))))
    size = [F.col(f"{x}.n") for x in (one, other)]
    return (differ[0] + differ[1] <= _allowance(similarity)) & (F.least(*size) >= similarity * F.greatest(*size))


def _node_linker(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the sets of a node that are far from its first one with all others.

    However many are close to each other, a set is reported once at most, with
    the first set that it is joined to.
    """
    most = _allowance(similarity)

    def link(node: pa.Table) -> pa.Table:
        ids, sizes, near = (node.column(c).to_numpy() for c in ("id", "n", "near"))
        sketches = [node.column(c).to_numpy().view(np.uint64) for c in ("s0", "s1")]
        head = int(np.flatnonzero(ids == node.column("head")[0].as_py())[0])
        far = np.flatnonzero(~near)
        root = np.where(near, head, np.arange(len(ids)))
        step = max(1, SMALL_NODE ** 2 // len(ids))
        for rows in np.split(far, range(step, len(far), step)):
            differ = np.zeros((len(rows), len(ids)), np.uint8)
            for sketch in sketches:
                bits = sketch[rows, None] ^ sketch
                differ += np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(_PLACES))
            close = ((differ <= most) & (np.minimum(sizes[rows, None], sizes) >= similarity * np.maximum(sizes[rows, None], sizes)))
            for row, others in zip(rows, close, strict=True):
                joined = np.unique(root[others])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        told = np.append(far, head)
        told = told[root[told] != told]
        return pa.table({"a": pa.array(ids[told], pa.int64()), "b": pa.array(ids[root[told]], pa.int64())})

    return link


def _candidate_links(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(a, b): links that join any two sets that meet in a tree and look close.

    In every node each set is first compared with the node's first one. Only
    those that are not close to it still have to be compared with all others.
    """
    trees = _trees(similarity, recall)
    brief = sets.select("id", F.struct("id", "n", "s0", "s1").alias("x"))
    nodes = sets.select("id", F.posexplode(F.slice("tokens", 1, trees)).alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "id")
    links = []
    for branching in range(MAX_BRANCHINGS + 1):
        heads = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("head")).where("size > 1")
        # The second key lets adaptive execution split a node that holds many sets.
        shared = nodes.withColumn("key", F.hash("node")).join(heads.withColumn("key", F.hash("node")), ["node", "key"])
        shared = (shared.join(brief, "id").join(brief.select(F.col("id").alias("head"), F.col("x").alias("h")), "head")
                  .select("node", "size", "id", "head", "x", _close("x", "h", similarity).alias("near")))
        shared = stored(shared, "join-nodes")
        links.append(shared.where("near and id != head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct())
        far = shared.where("not near").groupBy("node").agg(F.count(F.lit(1)).alias("far"), F.max("size").alias("size"))
        far = stored(far.withColumn("large", F.lit(branching < MAX_BRANCHINGS) & (F.col("far") * F.col("size") > SMALL_NODE ** 2)),
                     "join-open-nodes")
        large = far.where("large").select("node")
        # In a node of two sets nothing is left to compare.
        small = shared.join(far.where("not large and size > 2").select("node"), "node", "left_semi")
        links.append(small.select("node", "head", "near", "x.*").groupBy("node").applyInArrow(_node_linker(similarity), "a long, b long"))
        if large.isEmpty():
            break

        # One more token for every node, and a second one for so many that 1 / similarity are taken on average.
        def child(salt: int) -> Column:
            place = F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(_TOKENS - trees)) + trees
            return F.xxhash64("node", F.lit(salt), F.get("tokens", place.cast("int")))

        second = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1000)) < 1000 * (1 / similarity - 1)
        chosen = F.when(second, F.array(child(1), child(2))).otherwise(F.array(child(1)))
        members = shared.select("node", "id").join(large, "node", "left_semi")
        nodes = members.join(sets.select("id", "tokens"), "id").select(F.explode(chosen).alias("node"), "id")
    return reduce(DataFrame.union, links)


def _linked(one: list[np.ndarray], other: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of two lists are similar, by their full intersections."""
    sizes = [np.array([len(s) for s in part]) for part in (one, other)]
    _, code, times = np.unique(np.concatenate([*one, *other]), return_inverse=True, return_counts=True)
    useful = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[useful] = np.arange(len(useful))
    row = np.repeat(np.arange(len(one) + len(other)), np.concatenate(sizes))
    common = np.zeros((len(one), len(other)), np.float32)
    column = place[code]
    for start in range(0, len(useful), _CHUNK):
        hit = (column >= start) & (column < start + _CHUNK)
        held = np.zeros((len(one) + len(other), min(_CHUNK, len(useful) - start)), np.float32)
        held[row[hit], column[hit] - start] = 1
        common += held[:len(one)] @ held[len(one):].T
    either = sizes[0][:, None] + sizes[1][None, :] - common
    return common >= similarity * either - 1e-6


def _block_linker(words_per_shingle: int, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Decides a block's links and reports a few that join the same sets."""
    def link(block: pa.Table) -> pa.Table:
        ids, part = block.column("id").to_numpy(), block.column("part").to_numpy()
        texts = text_bytes(block.column("text").combine_chunks())
        names, index = np.unique(ids, return_index=True)
        sets, part = [shingle_set(texts[i], words_per_shingle) for i in index], part[index]
        one = np.flatnonzero(part == part.min())
        other = np.flatnonzero(part == part.max())
        links = _linked([sets[i] for i in one], [sets[i] for i in other], similarity)
        root, before = np.arange(len(sets)), None
        while before is None or (root != before).any():
            before = root.copy()
            root[other] = np.minimum(root[other], np.where(links, root[one][:, None], len(sets)).min(axis=0, initial=len(sets)))
            root[one] = np.minimum(root[one], np.where(links, root[other][None, :], len(sets)).min(axis=1, initial=len(sets)))
        joined = np.flatnonzero(root != np.arange(len(sets)))
        return pa.table({"a": pa.array(names[joined], pa.int64()), "b": pa.array(names[root[joined]], pa.int64())})

    return link


def _confirmed_links(docs: DataFrame, sets: DataFrame, candidates: DataFrame, words_per_shingle: int,
                     similarity: float) -> DataFrame:
    """(a, b): enough links between sets to join all that are similar and share a candidate block."""
    reached = connected_components(candidates)
    members = sets.join(reached.withColumnRenamed("v", "id"), "id", "left").select(
        "id", "n", "doc", "text_key", F.coalesce("c", "id").alias("block"))
    blocks = members.groupBy("block").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.sum("n") / SHINGLES_PER_PART).alias("parts"))
    members = members.join(blocks.where("size > 1"), "block")
    # A set of a large block goes to one task for every part of the block.
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    members = stored(members.select("id", "doc", "text_key", "block", "parts", own.alias("part")), "join-blocks")
    texts = docs.select(F.col("id").alias("doc"), "text").withColumn("text_key", F.xxhash64("text"))
    met = members.withColumnRenamed("doc", "d").withColumnRenamed("text_key", "k")
    if members.count() <= MAX_KEYS_SENT:
        met = F.broadcast(met)
    found = texts.join(met, F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    tasks = found.select("id", "part", "text", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    keys = [F.col("block"), F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")]
    return tasks.groupBy(*keys).applyInArrow(_block_linker(words_per_shingle, similarity), "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS,
                   similarity: float = MIN_SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(id, n_shingles, component_id): each document's set size and the smallest id that links reach from it.

    Equal sets are one set with many documents. A text that is null or has no
    word has no shingle and links with nothing. Rows that repeat an id are
    kept; a null id stands only for a group without any other id. ``recall``
    is the share of pairs right at the threshold that are found; closer pairs
    are missed far more rarely.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    long = T.LongType()
    fields = [T.StructField("n", long), T.StructField("name", long), T.StructField("s0", long), T.StructField("s1", long),
              T.StructField("tokens", T.ArrayType(T.IntegerType()))]
    described = add_text_columns(docs.withColumn("text_key", F.xxhash64("text")), "text", fields, _describer(words_per_shingle))
    described = stored(described.drop("text"), "join-texts")
    some = F.min(F.struct(F.col("id").isNull().alias("unknown"), F.col("id").alias("doc"), "text_key", "s0", "s1", "tokens"))
    sets = stored(described.where("n > 0").groupBy("name", "n").agg(some.alias("m"))
                  .select(F.col("name").alias("id"), "n", "m.doc", "m.text_key", "m.s0", "m.s1", "m.tokens"), "join-sets")
    candidates = _candidate_links(sets, similarity, recall)
    links = _confirmed_links(docs, sets, candidates, words_per_shingle, similarity)
    reached = connected_components(links).withColumnRenamed("v", "id")
    roots = sets.join(reached, "id", "left").select("id", "doc", F.coalesce("c", "id").alias("root"))
    first = roots.groupBy("root").agg(F.min("doc").alias("component_id"))
    groups = stored(roots.join(first, "root").select(F.col("id").alias("name"), "component_id"), "join-groups")
    alone = described.where("n = 0").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    return described.where("n > 0").join(groups, "name").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id").union(alone)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates by four-word shingles; the first of each group is kept."""
    groups = similar_groups(spark.read.parquet(table_path(tables_dir, "documents")), words_per_shingle=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
