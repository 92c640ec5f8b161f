"""Landed feed files, read in batch or as a stream.

A landing folder holds Parquet files of feed lines (line_id, landed_at,
batch_file, value), one file per landed batch. The stream reader takes
files oldest first, a bounded number per trigger, with the declared schema.
Files may sit directly in the folder or in sub-folders (one per batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posttrends.schemas import FEED_LINE_SCHEMA


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def stream_landed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(FEED_LINE_SCHEMA).option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_landing_file(batch: DataFrame, path: str) -> None:
    """Land one batch of feed lines as a new file set under ``path``."""
    batch.select(*[f.name for f in FEED_LINE_SCHEMA.fields]).write.mode("append").parquet(path)
