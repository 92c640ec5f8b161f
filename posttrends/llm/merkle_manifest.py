"""A Merkle manifest of a dataset: one digest for all rows, one proof for each.

Rows are the leaves of one tree per group; the groups' roots, in group order,
are the leaves of a last tree. In a tree, every run of ``FANOUT`` neighbours
(the last run may be shorter) is hashed into their parent until one node is
left. A row's proof holds its siblings level by level, so anyone who has the
root can check one row without the others.

Each level is one window pass: lag and lead at fixed offsets, masked by the
node's place in its run and by the run's length, give a node its siblings, and
the first node of each run hashes the run into the parent. Windows cover
blocks of a bounded number of runs, so a group of any size is spread over many
tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

FANOUT = 8
# Neighbouring nodes that share one window; a multiple of FANOUT.
BLOCK = 4096
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each as ``-`` if null, else its UTF-8 length, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), "")
                  .cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's ``slot`` within its ``grp`` under ``order`` and the group's ``size``.

    Rows are sorted across tasks and written with ids that rise in every
    task; the few group starts per task turn these into slots, so no group
    has to fit into one task.
    """
    task = F.shiftright("seq", 33)
    rows = stored(rows.orderBy("grp", *order).withColumn("seq", F.monotonically_increasing_id()), "manifest-sorted")
    parts = rows.groupBy("grp", task.alias("task")).agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    before = group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("grp", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(group).alias("size"))
    return (rows.withColumn("task", task).join(starts, ["grp", "task"])
            .withColumn("slot", F.col("seq") + F.col("shift")).drop("seq", "task", "shift"))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the joined digests of a node's siblings on its left and right."""
    place = F.col("slot") % FANOUT
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("slot") + place)
    row = Window.partitionBy("grp", F.floor(F.col("slot") / BLOCK)).orderBy("slot")
    before = [F.when(place >= k, F.lag("digest", k).over(row)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(place + k < run, F.lead("digest", k).over(row)) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """Nodes of the next level, hashed by the first node of each run; finished trees have none."""
    first = _with_siblings(nodes.where("size > 1")).where(F.col("slot") % FANOUT == 0)
    return first.select("grp", F.floor(F.col("slot") / FANOUT).alias("slot"),
                        F.ceil(F.col("size") / FANOUT).alias("size"),
                        F.sha2(F.concat("digest", "after").cast("binary"), 256).alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over numbered leaves, from the leaves up."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while largest > 1:
        levels.append(stored(_parents(levels[-1]), "manifest-level"))
        largest = -(-largest // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [nodes.where("size = 1").select("grp", "digest") for nodes in levels])


def _proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``siblings``, their tree's root as ``subroot``, and ``root``.

    ``roots`` holds (grp, subroot, above, root), where ``above`` is the part
    of the proof that follows a group's own root. Proofs are handed down, so
    every level is joined once to the one above it, which has an eighth of
    its nodes.
    """
    known = None
    for nodes in reversed(levels):
        proven = nodes.where("size = 1").join(roots, "grp").withColumnRenamed("above", "siblings")
        if known is not None:
            above = known.select("grp", F.col("slot").alias("run"), F.col("siblings").alias("above"), "subroot", "root")
            inner = (_with_siblings(nodes.where("size > 1")).withColumn("run", F.floor(F.col("slot") / FANOUT))
                     .join(above, ["grp", "run"])
                     .withColumn("siblings", F.concat(F.array(F.struct("before", "after")), "above"))
                     .drop("run", "above", "before", "after"))
            proven = inner.unionByName(proven)
        known = proven
    return known


def with_proofs(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> DataFrame:
    """Add ``siblings`` (the proof), ``subroot`` (the group's root) and ``root`` to every row.

    ``rows`` has each row's own digest in column ``digest``. Groups follow
    each other by the UTF-8 bytes of ``group``, null first; rows of a group by
    ``order``, nulls first, and then by digest, so repeated rows have their
    own leaves. An empty table gives no row. Other columns are kept, so leave
    out wide ones that can be joined back.
    """
    own = [c for c in rows.columns if c != digest]
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-")).alias("grp"),
                         F.col(f"`{digest}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in own]).alias("kept"))
    leaves = stored(_numbered(leaves, [F.col(f"kept.`{c}`") for c in order] + [F.col("digest")]), "manifest-leaves")
    levels = [leaves, *_levels(leaves.select("grp", "slot", "size", "digest"))[1:]]
    subroots = _roots(levels).select(F.lit("").alias("grp"), "digest", F.col("grp").alias("name"))
    top = _levels(_numbered(subroots, [F.col("name")]))
    end = _roots(top).select("grp", F.col("digest").alias("subroot"), F.array().cast(_SIBLINGS).alias("above"),
                             F.col("digest").alias("root"))
    roots = _proofs(top, end).select(F.col("name").alias("grp"), F.col("digest").alias("subroot"),
                                     F.col("siblings").alias("above"), "root")
    return _proofs(levels, stored(roots, "manifest-roots")).select(
        *[F.col(f"kept.`{c}`").alias(c) for c in own], F.col("digest").alias(digest), "siblings", "subroot", "root")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof digest, and whether a tampered copy is caught.

    About a third of the documents are checked with their text in lower case:
    theirs is verified only if that changes nothing.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    fields = {c: F.col(c) for c in DOCUMENT_FIELDS}
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    shown = fields | {"text": F.when(tampered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))}
    leaves = stored(docs.select("doc_id", "lang", row_digest(*fields.values()).alias("leaf"),
                                row_digest(*shown.values()).alias("shown")), "manifest-documents")
    proven = with_proofs(leaves, "lang", ["doc_id"], "leaf").withColumn("folded_root", fold(F.col("shown"), F.col("siblings")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
