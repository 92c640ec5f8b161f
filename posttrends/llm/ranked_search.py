"""Exact ranked search: the best documents for each of a set of query texts.

Documents are first reduced to the terms that any query holds. Tasks then
build FP-trees over blocks of documents: each document is the list of its
terms from the most to the least frequent one, so documents that begin alike
share a path. Every node knows the largest count of each term and the smallest
length norm below it, which bounds the score of all its documents, and a
query walks the tree depth first and leaves out what can't enter its best
results any more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns, tidy
from posttrends.operators.ranking import top_k_per
from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

TOP = 10
# Queries that one pass over the documents answers; more are taken in turns.
QUERIES_PER_PASS = 1_000
# A tree covers at most about so many documents and term counts.
DOCS_PER_TREE = 1 << 15
COUNTS_PER_TREE = 1 << 21
# Neighbouring documents of a tree that share a leaf.
DOCS_PER_LEAF = 64
_SCALE = 1_000_000_000

# Everything ASCII but digits and letters separates terms; A-Z become a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


def _term_counter(codes: dict[bytes, int]):
    def count(texts: list) -> list:
        sizes, ends, found, times = [], [0], [], []
        for text in texts:
            words = terms(text)
            known = Counter(filter(None, map(codes.get, words)))
            sizes.append(len(words))
            found.extend(known.keys())
            times.extend(known.values())
            ends.append(len(found))
        ends = pa.array(ends, pa.int32())
        return [sizes, pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))]

    return lambda: count


def _part(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs ``tf`` times adds to a score, before its weight; grows with tf, falls with norm."""
    return (_SCALE * tf) // (1000 * tf + 8 * norm)


class FPTree:
    """Documents with shared paths of frequency-ordered terms, and the bounds of every subtree.

    Terms are numbered from the most frequent one. Nodes are numbered so that
    a parent comes before its children; a leaf holds documents that stand next
    to each other in path order.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, codes: np.ndarray, tfs: np.ndarray,
                 vocabulary: int):
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((codes, owner))
        codes, tfs = codes[order], tfs[order]
        starts = np.cumsum(sizes) - sizes
        big_endian, cuts = codes.astype(">u4").tobytes(), (4 * starts).tolist()
        paths = [big_endian[a:a + 4 * n] for a, n in zip(cuts, sizes.tolist(), strict=True)]
        ranked = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.norms, sizes, starts = ids[ranked], norms[ranked], sizes[ranked], starts[ranked]
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(self.ends[-1]) + np.repeat(starts - self.ends[:-1], sizes)
        self.codes, self.tfs = codes[take], tfs[take].astype(np.int64)
        self.first, self.last, self.children = [0], [len(ids)], []
        self._grow(sizes)
        self.max_tf = np.zeros((len(self.first), vocabulary), np.int32)
        self.min_norm = np.zeros(len(self.first), np.int64)
        for node in range(len(self.first) - 1, -1, -1):
            if below := self.children[node]:
                self.max_tf[node] = self.max_tf[below].max(axis=0)
                self.min_norm[node] = self.min_norm[below].min()
            else:
                a, b = self.first[node], self.last[node]
                own = slice(self.ends[a], self.ends[b])
                np.maximum.at(self.max_tf[node], self.codes[own], self.tfs[own])
                self.min_norm[node] = self.norms[a:b].min()

    def _grow(self, sizes: np.ndarray) -> None:
        """Split nodes where their documents' paths part, until a leaf's worth of documents is left."""
        depth = [0]
        for node in self._nodes():
            a, b, d = self.first[node], self.last[node], depth[node]
            self.children.append([])
            if b - a <= DOCS_PER_LEAF:
                continue
            one, other = (self.codes[self.ends[i]:self.ends[i + 1]] for i in (a, b - 1))
            shared = min(len(one), len(other))
            parted = np.flatnonzero(one[d:shared] != other[d:shared])
            d += int(parted[0]) if len(parted) else shared - d
            at = self.ends[a:b] + d
            here = np.where(sizes[a:b] > d, self.codes[np.minimum(at, len(self.codes) - 1)], -1)
            cuts = [a, *(np.flatnonzero(np.diff(here)) + a + 1).tolist(), b]
            if len(cuts) == 2:
                cuts = [*range(a, b, DOCS_PER_LEAF), b]
            start = a
            for cut, following in zip(cuts[1:], [*cuts[2:], None], strict=True):
                # Small neighbouring branches share a leaf.
                if following is None or following - start > DOCS_PER_LEAF:
                    self.children[node].append(len(self.first))
                    self.first.append(start)
                    self.last.append(cut)
                    depth.append(d)
                    start = cut

    def _nodes(self) -> Iterator[int]:
        node = 0
        while node < len(self.first):
            yield node
            node += 1

    def best(self, query: np.ndarray, weights: np.ndarray, top: int) -> list[tuple[int, int]]:
        """The ``top`` (score, id) above 0, highest first, ties by smaller id."""
        bounds = _part(self.max_tf[:, query].astype(np.int64), self.min_norm[:, None]) @ weights
        weight_of = np.zeros(self.max_tf.shape[1], np.int64)
        weight_of[query] = weights
        found: list[tuple[int, int]] = []
        least, stack = 1, [0]
        while stack:
            node = stack.pop()
            if bounds[node] < least:
                continue
            if below := self.children[node]:
                stack.extend(sorted(below, key=bounds.__getitem__))
                continue
            a, b = self.first[node], self.last[node]
            own = slice(self.ends[a], self.ends[b])
            weight = weight_of[self.codes[own]]
            hit = np.flatnonzero(weight)
            doc = np.searchsorted(self.ends[a + 1:b + 1], hit + self.ends[a], side="right")
            scores = np.zeros(b - a, np.int64)
            np.add.at(scores, doc, weight[hit] * _part(self.tfs[own][hit], self.norms[a:b][doc]))
            good = np.flatnonzero(scores >= least)
            if len(good):
                found = sorted([*found, *zip((-scores[good]).tolist(), self.ids[a:b][good].tolist(), strict=True)])[:top]
                least = -found[-1][0] if len(found) == top else 1
        return [(-score, doc_id) for score, doc_id in found]


def _in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of about a tree's worth of documents at a time: ids, norms, sizes, codes, tfs."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        codes, tfs = batch.column("codes"), batch.column("tfs")
        held.append([batch.column("id").to_numpy(zero_copy_only=False), batch.column("norm").to_numpy(),
                     np.diff(codes.offsets.to_numpy()), codes.flatten().to_numpy(), tfs.flatten().to_numpy()])
        if sum(len(h[0]) for h in held) >= DOCS_PER_TREE or sum(len(h[3]) for h in held) >= COUNTS_PER_TREE:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held = []
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _search(docs: DataFrame, queries: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """(query, id, score): the best documents of every query, for one pass's worth of queries."""
    codes = {word: i for i, word in enumerate(sorted({w for _, words in queries for w in words}), start=1)}
    fields = [T.StructField("n_terms", T.LongType()), T.StructField("codes", T.ArrayType(T.IntegerType())),
              T.StructField("tfs", T.ArrayType(T.IntegerType()))]
    vectors = stored(add_text_columns(docs, "text", fields, _term_counter(codes)).drop("text"), "term-vectors")
    n_docs, all_terms = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of these queries.
    df = dict(vectors.select(F.explode("codes").alias("code")).groupBy("code").count().collect())
    rank = np.zeros(len(codes) + 1, np.int32)
    frequent = sorted(df, key=lambda code: (-df[code], code))
    rank[frequent] = np.arange(len(frequent))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[code] + 1))) for code in frequent], np.int64)
    wanted = [(number, np.array(sorted(rank[codes[w]] for w in set(words) if codes[w] in df), np.int32))
              for number, words in queries]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, norms, sizes, found, tfs in _in_blocks(batches):
            tree = FPTree(ids, norms, sizes, rank[found], tfs, len(frequent))
            best = [(number, doc_id, score) for number, query in wanted if len(query)
                    for score, doc_id in tree.best(query, weight[query], top)]
            if best:
                columns = zip(*best, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    norm = F.expr(f"10 + (90 * n_terms * {n_docs}L) div {max(all_terms, 1)}L")
    return (vectors.where((F.size("codes") > 0) & F.col("id").isNotNull()).select("id", norm.alias("norm"), "codes", "tfs")
            .mapInArrow(tidy(run), "query long, id long, score long"))


def best_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", top: int = TOP) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents of each query text, best first.

    A query's terms count once each; equal scores go to the smaller doc_id.
    Only scores above 0 are returned, so a query that is null, empty or
    unknown to all documents has no row. Repeated rows on either side are
    ranked by themselves; documents without an id are left out, but count.
    Document ids are longs.
    Queries pass through the driver, a fixed number at a time.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    rows = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{query_text}`").alias("text"))
    stream, found = enumerate(rows.toLocalIterator()), []
    while block := list(islice(stream, QUERIES_PER_PASS)):
        hits = _search(docs, [(i, terms((row.text or "").encode())) for i, row in block], top)
        names = rows.sparkSession.createDataFrame([(i, row.id) for i, row in block],
                                                  T.StructType([T.StructField("query", T.LongType()), rows.schema["id"]]))
        best = top_k_per(hits, "query", [F.col("score").desc(), F.col("id").asc()], top)
        found.append(best.withColumnRenamed("id", "doc").join(names, "query")
                     .select(F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score"))
    if not found:
        return docs.limit(0).select(F.lit(None).cast(rows.schema["id"].dataType).alias(query_id), F.lit(0).alias("rank"),
                                    F.col("id").alias(doc_id), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, over all documents."""
    return best_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
