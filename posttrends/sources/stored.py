"""Intermediate tables written to the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from posttrends.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return a reader of it.

    The result has no lineage, so later jobs neither repeat the work nor
    lose it with an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
