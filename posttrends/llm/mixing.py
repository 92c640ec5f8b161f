"""Mix sources of documents to target weights without sorting documents.

Every document has a fixed pseudo-random place, the hash of its id. A source
gives as many whole passes over its documents as its target holds, then the
documents placed below a cut, so a larger target keeps all that a smaller one
took. The cut is found from sums of words per source and range of places: the
range in which the budget ends is split again, until one place is left. Only
these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
# A place has 60 bits and is narrowed down by 15 bits a pass.
_STEPS, _STEP_BITS = 4, 15


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _STEPS * _STEP_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target): how many words each source should give.

    Sources in code-point order (null last) take the weights in turn and
    share ``total_share`` times all words by them. No target exceeds
    ``max_passes`` times its source; what is over is shared again among the
    others. That is the one level at which min(limit, level * weight) adds up
    to the total, found from running sums over the sources by the level at
    which each reaches its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("limit", (F.col("source_size") * max_passes).cast("double"))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    sources = sources.withColumn("level", level)
    holds = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    sources = sources.withColumn("level", F.max(holds).over(everything))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", target.alias("target"))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, passes, cut): how far into its places each source is taken.

    ``sizes`` has doc_id, source and size. Documents placed below ``cut`` are
    taken once more than ``passes`` times. A document at which the budget
    ends is taken when that comes nearer to the target. Rows that repeat an
    id share a place and are taken together.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("passes", passes.cast("int")), "mix-targets")
    placed = sizes.select("source", "size", _place(F.col("doc_id")).alias("place"))
    rest = F.floor(F.col("target") - F.col("passes") * F.col("source_size"))
    ends = targets.select("source", rest.alias("rest"),
                          F.lit(0).cast("long").alias("range"))
    for step in range(1, _STEPS + 1):
        shift = (_STEPS - step) * _STEP_BITS
        end = ends.withColumnRenamed("source", "end_source")
        inside = placed.join(end, placed.source.eqNullSafe(end.end_source)
                             & (F.shiftright("place", shift + _STEP_BITS) == F.col("range")))
        sums = (inside.groupBy("source", "rest", F.shiftright("place", shift).alias("range"))
                .agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("range")
        sums = sums.withColumn("until", F.sum("words").over(running))
        ends = (sums.where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
                .select("source", (F.col("rest") - F.col("until") + F.col("words")).alias("rest"), "range", "words"))
        # Written, so that Spark sees how small it is and does not deal documents out by source.
        ends = stored(ends, "mix-ends")
    cuts = ends.select(F.col("source").alias("end_source"),
                       (F.col("range") + (2 * F.col("rest") >= F.col("words")).cast("long")).alias("cut"))
    cut = F.when(F.col("target") > F.col("passes") * F.col("source_size"), F.col("cut"))
    return stored(targets.join(cuts, targets.source.eqNullSafe(cuts.end_source), "left")
                  .select("source", "source_size", "target", "passes", F.coalesce(cut, F.lit(0)).alias("cut")), "mix-cuts")


def with_copies(docs: DataFrame, cuts: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add ``copies``, how many times the mix takes each document, and ``columns`` of ``cuts``."""
    cuts = cuts.select(F.col("source").alias("mix_source"), F.col("passes").alias("mix_passes"),
                       F.col("cut").alias("mix_cut"), *columns)
    copies = F.col("mix_passes") + (_place(F.col("doc_id")) < F.col("mix_cut")).cast("int")
    return (docs.drop("copies", *columns).join(cuts, docs.source.eqNullSafe(cuts.mix_source))
            .withColumn("copies", copies).drop("mix_source", "mix_passes", "mix_cut"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size), written once so that later passes do not read texts again."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                    max_passes: int = MAX_PASSES) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its columns as they were."""
    sizes = document_sizes(docs)
    cuts = source_cuts(sizes, source_targets(sizes, weights, total_share, max_passes))
    chosen = with_copies(docs, cuts).where("copies > 0")
    return (chosen.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sizes = document_sizes(spark.read.parquet(table_path(tables_dir, "documents")))
    cuts = source_cuts(sizes, source_targets(sizes))
    return with_copies(sizes, cuts, ("source_size", "target")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
