"""Expected results of some jobs, stated as DuckDB SQL.

Each ``sql/<job>.sql`` file answers the same question as the job of that
name, over views named after the stored tables. They are used to check
the Spark jobs, never to run them.
"""

from __future__ import annotations

from importlib import resources


# A file that starts with this line continues the common table expressions of shared/feed_rows.sql.
USES_FEED = "-- Uses the rows of the feed.\n"


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has one."""
    folder = resources.files("posttrends.plans").joinpath("sql")
    feed, out = folder.joinpath("shared", "feed_rows.sql").read_text(encoding="utf-8"), {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            sql = entry.read_text(encoding="utf-8")
            out[entry.name[:-4]] = feed + sql if sql.startswith(USES_FEED) else sql
    return dict(sorted(out.items()))
