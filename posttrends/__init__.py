"""Spark-native engine for hourly trend reports over a social-media post feed.

The package turns raw feed messages into hour-partitioned ``posts`` and
``hashtags`` tables, and derives hourly, 12-hour-block and whole-capture
reports from them: top hashtags, authors and words, tracked keyword counts
and texts, plus data-quality, graph, approximate and streaming variants.

Layout:

* ``functions``  column expressions: text cleaning, word splitting, keyword
  rules, hour buckets.
* ``sources``    readers and writers: stored tables, headerless CSV, landed
  feed files.
* ``operators``  DataFrame -> DataFrame transformations (ingest, counts,
  rankings, reports, graphs, sketches, models).
* ``plans``      runnable jobs taking ``(spark, tables_dir)``: read the
  tables, run the operators, write the outputs.
* ``streaming``  Structured Streaming ingest and live counts.
"""

from posttrends.session import CAPTURE_START_MS, build_session, work_dir

__all__ = ["CAPTURE_START_MS", "build_session", "work_dir"]
