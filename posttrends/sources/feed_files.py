"""Raw feed files as they arrive: text files with one JSON message per line, plain or gzip-compressed.

Files may sit in sub-folders. Each line comes with ``batch_file``, the path of
its file below the folder without ``.gz``, so compressing a file changes
nothing. Lines end at a line feed, a carriage return, or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader


def _lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    rows = reader.option("recursiveFileLookup", "true").text(folder)
    # File paths are URLs, in which a plus sign is itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root = "/" + folder.split("://")[-1].removeprefix("file:").strip("/") + "/"
    below = F.substring_index(path, root, -1)
    return rows.select(F.regexp_replace(below, r"\.gz\z", "").alias("batch_file"), "value")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(batch_file, value) of every line of every file under ``folder``."""
    return _lines(spark.read, folder)


def stream_feed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a stream that takes up files as they land, oldest first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader, folder)
