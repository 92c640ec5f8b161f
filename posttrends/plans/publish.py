"""Writing job results: hour-partitioned tables and headerless CSV reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from posttrends.session import work_dir
from posttrends.sources.csv import write_report
from posttrends.sources.stored import stored
from posttrends.sources.tables import read_partitioned, write_partitioned


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def publish_report(spark: SparkSession, report: DataFrame, name: str, by: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Write ``report`` as headerless CSV (one folder per bucket with ``by``) and return its rows.

    The rows are stored as Parquet first, so they are computed once.
    """
    rows = stored(report, f"{name}-rows")
    write_report(rows, out_dir or work_dir(spark, name), by=by)
    return rows


def publish_table(spark: SparkSession, table: DataFrame, name: str, schema, by: str = "hour",
                  out_dir: str | None = None) -> DataFrame:
    """Append ``table`` as Parquet partitioned by ``by`` and return it read back."""
    path = out_dir or work_dir(spark, name)
    write_partitioned(table, path, by)
    return read_partitioned(spark, path, schema)
