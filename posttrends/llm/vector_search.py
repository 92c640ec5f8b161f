"""Exact top-k search by inner product for a large set of query vectors.

Queries and data are grouped into the Voronoi cells of a few pivot vectors. A
query cell with pivot p and radius u bounds the score of each of its queries q
with any vector x: ``|q.x - p.x| <= u |x|``. One pass over the data finds, per
query cell, a score that k vectors surely reach for each of its queries. The
radius of a data cell then tells whether anything in it can reach that score;
if not, the two cells never meet. Of the other data cells, a query cell gets
only the vectors that can still reach its score. Pairs of cells are solved in
blocks of bounded size and the best k per query are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

PIVOTS = 32
QUERIES_PER_BLOCK = 512
VECTORS_PER_SALT = 200_000
_EXACT = float(1 << 53)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


class _Cells(NamedTuple):
    pivots: np.ndarray
    radius: np.ndarray  # largest distance of a query from its pivot; -1 where a cell has no query
    reached: np.ndarray  # a score that k vectors reach for every query of the cell

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (rows ** 2).sum(1)[:, None] - 2 * rows @ self.pivots.T + (self.pivots ** 2).sum(1)
        cell = squares.argmin(1)
        return cell, np.linalg.norm(rows - self.pivots[cell], axis=1)

    def slack(self, rows: np.ndarray) -> np.ndarray:
        """How far scores of a cell's queries can lie from the pivot's, rounding included."""
        norms = np.linalg.norm(rows, axis=1)[:, None]
        return norms * (np.maximum(self.radius, 0) + 1e-9 * (1 + np.linalg.norm(self.pivots, axis=1)))


def _choose_pivots(vectors: DataFrame, pivots: int, width: int) -> np.ndarray:
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * pivots).collect()
    padded = np.array([r.vector + [0.0] * (width - len(r.vector)) for r in rows]).reshape(len(rows), width)
    _, first = np.unique(padded, axis=0, return_index=True)
    return padded[np.sort(first)[:pivots]]


def _assign(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """Add the nearest pivot as ``cell``, and the distance from it."""
    cells = _Cells(pivots, np.zeros(0), np.zeros(0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance = cells.nearest(_matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cell, pa.int32()), pa.array(distance)],
                names=["vec_id", "vector", "cell", "distance"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, cell int, distance double")


def _sizes(assigned: DataFrame, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Radius and number of members of every cell; a cell without any has radius -1."""
    radius, members = np.full(cells, -1.0), np.zeros(cells, np.int64)
    for row in assigned.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radius[row.cell], members[row.cell] = row.radius, row.n
    return radius, members


def _meeting(cells: _Cells, data_radius: np.ndarray) -> np.ndarray:
    """For every query cell (row) and data cell (column), whether a vector of one may be among the best of the other."""
    norms, outer = np.linalg.norm(cells.pivots, axis=1), np.maximum(data_radius, 0)
    most = cells.pivots @ cells.pivots.T + norms[:, None] * outer + np.maximum(cells.radius, 0)[:, None] * (norms + outer)
    most += 1e-9 * (1 + norms[:, None]) * (1 + norms + outer)
    return (most >= cells.reached[:, None]) & (cells.radius >= 0)[:, None] & (data_radius >= 0)


def _sure_scores(vectors: DataFrame, cells: _Cells, width: int, count: int) -> DataFrame:
    """Per batch and cell, the ``count`` best scores that hold for every query of the cell."""
    used = np.flatnonzero(cells.radius >= 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            if len(rows):
                least = np.sort((rows @ cells.pivots.T - cells.slack(rows))[:, used], axis=0)[-count:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(used, len(least)), pa.int32()), pa.array(least.ravel())], names=["cell", "score"])

    return vectors.select("vector").mapInArrow(run, "cell int, score double")


def _needed_blocks(data: DataFrame, cells: _Cells, width: int, meeting: np.ndarray, salts: np.ndarray) -> DataFrame:
    """Per batch and pair of cells that meet, one row with the vectors that may be among the best of the queries."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_rows, all_ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy(zero_copy_only=False)
            data_cells = batch.column("cell").to_numpy(zero_copy_only=False)
            for data_cell in np.unique(data_cells):
                inside = data_cells == data_cell
                rows, ids = all_rows[inside], all_ids[inside]
                salt = int(ids[0]) % int(salts[data_cell])
                kind = "<i2" if np.abs(rows).max(initial=0) < 1 << 15 else "<f8"
                needed = (rows @ cells.pivots.T + cells.slack(rows) >= cells.reached) & meeting[:, data_cell]
                for cell in np.flatnonzero(needed.any(axis=0)):
                    take = needed[:, cell]
                    yield pa.RecordBatch.from_pydict({
                        "cell": pa.array([cell], pa.int32()), "data_cell": pa.array([data_cell], pa.int32()),
                        "salt": pa.array([salt], pa.int32()), "ids": [ids[take].astype("<i8").tobytes()], "kind": [kind],
                        "rows": [rows[take].astype(kind).tobytes()]})

    return (data.select("vec_id", "vector", "cell")
            .mapInArrow(run, "cell int, data_cell int, salt int, ids binary, kind string, rows binary"))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(left.shape[1], 1) < _EXACT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _solve(width: int, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.column("queries").slice(i, 1).flatten()
                query_ids = block.field("vec_id").to_numpy(zero_copy_only=False)
                queries = _matrix(block.field("vector"), width)
                ids = np.frombuffer(batch.column("ids")[i].as_py(), "<i8")
                rows = np.frombuffer(batch.column("rows")[i].as_py(), batch.column("kind")[i].as_py())
                scores = _products(queries, rows.reshape(len(ids), width).astype(np.float64))
                found = []
                for query, line in zip(query_ids, scores, strict=True):
                    other = np.flatnonzero(ids != query)
                    if len(other) > k:
                        least = np.partition(line[other], -k)[-k]
                        other = other[line[other] >= least]
                    best = other[np.lexsort((ids[other], -line[other]))][:k]
                    found.append((np.full(len(best), query), ids[best], line[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column), pa.int64()) for column in zip(*found, strict=True)],
                    names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of largest inner product for each query.

    ``vectors`` has vec_id (long) and vector (array of whole numbers as
    double, without nulls); rows for which ``is_query`` holds are also the
    queries. A query's own id never answers it. Equal scores rank by vec_id.
    Vectors of fewer components count as ending in zeros, repeated rows each
    take a rank but ask only once, and a query with fewer than k candidates
    gets them all.
    """
    vectors = vectors.select("vec_id", "vector")
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    chosen = _choose_pivots(vectors, pivots, size.width) if size.n else np.zeros((1, 0))
    # Sorted by cell where they lie, so most batches hold vectors of one cell and nothing is shuffled.
    data = stored(_assign(vectors, chosen, size.width).sortWithinPartitions("cell"), "search-vectors")
    asked = data.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "cell", "distance")).alias("query"))
    queries = stored(asked.select("vec_id", "query.*"), "search-queries")
    radius, held = _sizes(queries, len(chosen))
    data_radius, members = _sizes(data, len(chosen))
    nowhere = np.full(len(chosen), -np.inf)

    # One vector more than k, as a query may meet itself among them.
    best = Window.partitionBy("cell").orderBy(F.col("score").desc())
    sure = _sure_scores(data, _Cells(chosen, radius, nowhere), size.width, k + 1)
    kth = sure.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).where(F.col("rank") == k + 1)
    reached = nowhere.copy()
    for row in kth.collect():
        reached[row.cell] = row.score

    cells = _Cells(chosen, radius, reached)
    meeting, salts = _meeting(cells, data_radius), members // VECTORS_PER_SALT + 1
    met = vectors.sparkSession.createDataFrame(
        [(int(i), int(j), int(salts[j])) for i, j in np.argwhere(meeting)], "cell int, data_cell int, salts int")
    parts = F.element_at(F.array(*[F.lit(math.ceil((int(n) + 1) / QUERIES_PER_BLOCK)) for n in held]), F.col("cell") + 1)
    blocks = (queries.groupBy("cell", F.pmod(F.xxhash64("vec_id"), parts).alias("part"))
              .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")).join(met, "cell")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))))
    needed = _needed_blocks(data, cells, size.width, meeting, salts)
    pairs = needed.join(blocks, ["cell", "data_cell", "salt"]).select("queries", "ids", "kind", "rows")
    found = pairs.mapInArrow(_solve(size.width, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k nearest embeddings, by inner product of 1/256 steps, of every fiftieth embedding."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = (spark.read.parquet(table_path(tables_dir, "embeddings"))
               .where(F.col("vec_id").isNotNull() & usable).select("vec_id", steps.alias("vector")))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, k)
