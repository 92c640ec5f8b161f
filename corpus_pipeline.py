"""Build a training corpus: from crawled documents to mixed, encoded text.

Each stage takes the documents that the one before it kept, whole and with
all their columns, and is written before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.language_spans import UNDETERMINED, learn_languages, with_language
from posttrends.llm.mixing import mixed_documents
from posttrends.llm.piece_transducer import piece_model, with_pieces
from posttrends.llm.quality_rules import judged, learn_from_labels
from posttrends.llm.simhash_groups import near_duplicate_groups
from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

# Share of a text's letters that must be in its main language.
MIN_LANGUAGE_SHARE = 0.5


def _with_own_columns(docs: DataFrame, needed: tuple[str, ...], kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a filter that adds columns, and return those of ``docs`` as they were, whatever their names."""
    aside = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in needed}
    rows = kept(docs.select(*[F.col(f"`{c}`").alias(aside.get(c, c)) for c in docs.columns]))
    return rows.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def in_one_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language holds half of the letters.

    If no document tells its language, none can be learned, and all with a letter stay.
    """
    model = learn_languages(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    keeps = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SHARE)
    return _with_own_columns(docs, ("text",), lambda rows: with_language(rows, model).where(keeps))


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from the labels table."""
    rules = learn_from_labels(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return _with_own_columns(docs, ("text",), lambda rows: judged(rows, rules).where("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that repeat an id are one document and stay or go together; so do
    rows without an id, which stay.
    """
    groups = near_duplicate_groups(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def in_target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document that is taken twice comes back as two rows."""
    return mixed_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text; returns doc_id, n_pieces, restored and piece_ids."""
    return with_pieces(docs.select("doc_id", "text"), piece_model()).select("doc_id", "n_pieces", "restored", "piece_ids")


STAGES = [
    ("language", in_one_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("mix", in_target_mix),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
