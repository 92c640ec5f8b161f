"""Feed lines -> admitted messages -> posts and hashtags rows.

Each line is parsed once, into a variant value; malformed lines are flagged, never fatal.
Every step is a narrow projection or filter, so ingest runs with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posttrends.functions.buckets import epoch_ms, event_hour
from posttrends.functions.text import best_text, clean_text
from posttrends.session import CAPTURE_START_MS, HOUR_MS

# Rejection reasons, in the order they are tested.
REASONS = ("broken_json", "not_a_post", "no_author", "no_time", "bad_time", "no_text")

# Members whose presence marks a delete or rate-limit notice.
NOTICES = ("delete", "limit")


def _message(parsed: Column) -> Column:
    """The message fields of a parsed line; a member of an unexpected type is missing but does not spoil the rest."""
    def text(path: str) -> Column:
        return F.try_variant_get(parsed, f"$[0].{path}", "string")

    user, tweet, entities = (F.try_variant_get(parsed, f"$[0].{name}", "map<string,variant>")
                             for name in ("user", "extended_tweet", "entities"))
    return F.struct(
        text("id_str").alias("id_str"), text("timestamp_ms").alias("timestamp_ms"),
        F.when(user.isNotNull(), F.struct(text("user.id_str").alias("id_str"),
                                          text("user.screen_name").alias("screen_name"))).alias("user"),
        text("text").alias("text"), text("lang").alias("lang"),
        F.when(tweet.isNotNull(), F.struct(text("extended_tweet.full_text").alias("full_text"))).alias("extended_tweet"),
        F.when(entities.isNotNull(), F.struct(
            F.try_variant_get(parsed, "$[0].entities.hashtags", "array<struct<text:string>>").alias("hashtags")))
        .alias("entities"),
        text("delete.status.id_str").alias("withdraws"))


def _once(name: str, value: Column) -> list[Column | str]:
    """All columns and ``value`` as ``name``, from a one-element generator.

    Filters and projections on the new column are not pushed beneath a
    generator, so the value is computed once per row, however often it is used.
    """
    return ["*", F.explode(F.array(value)).alias(name)]


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add ``msg`` (the parsed message) and ``reason`` (null when admitted).

    Each line is parsed once. It is parsed in brackets: whatever follows its
    first object is then an error or a second element. Lines that are no single
    object have a null message.
    """
    value = F.col("value")
    tree = lines.select(*_once("tree", F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))))
    white = F.lit(" \t\n\r")
    one_object = (F.startswith(F.ltrim(value, white), F.lit("{")) & F.endswith(F.rtrim(value, white), F.lit("}"))
                  & F.try_variant_get("tree", "$[0]", "variant").isNotNull()
                  & F.try_variant_get("tree", "$[1]", "variant").isNull())
    parsed = tree.select(*_once("msg", F.when(one_object, _message(F.col("tree")))))
    return parsed.withColumn("reason", rejection_reason(F.col("msg"), F.col("value"))).drop("tree")


def rejection_reason(msg: Column, value: Column) -> Column:
    """First failed admission test, or null for an admitted post message."""
    user = msg["user"]
    ts = msg["timestamp_ms"]
    no_author = user.isNull() | user["id_str"].isNull() | user["screen_name"].isNull()
    bad_time = ~ts.rlike(r"^[0-9]+\z")
    complete = ~no_author & ts.isNotNull() & ~bad_time & msg["text"].isNotNull()
    notice = F.arrays_overlap(F.json_object_keys(value), F.array(*[F.lit(n) for n in NOTICES]))
    return (
        F.when(msg.isNull(), F.lit("broken_json"))
        .when(complete, F.lit(None).cast("string"))
        .when(notice, F.lit("not_a_post"))
        .when(no_author, F.lit("no_author"))
        .when(ts.isNull(), F.lit("no_time"))
        .when(bad_time, F.lit("bad_time"))
        .otherwise(F.lit("no_text"))
    )


def admitted(parsed: DataFrame, legacy: bool = False) -> DataFrame:
    """Admitted lines; ``legacy`` also demands extended_tweet and entities,
    as the collector's original admission did."""
    out = parsed.where(F.col("reason").isNull())
    if legacy:
        out = out.where(F.col("msg.extended_tweet").isNotNull() & F.col("msg.entities").isNotNull())
    return out


def message_time(parsed: DataFrame, origin_ms: int = CAPTURE_START_MS) -> DataFrame:
    ts = F.col("msg.timestamp_ms").try_cast("bigint")
    return parsed.withColumn("timestamp_ms", ts).withColumn("hour", event_hour(F.col("timestamp_ms"), origin_ms))


def raw_best_text() -> Column:
    """The message's full text when non-empty, else its short text; not cleaned."""
    return best_text(F.col("msg.extended_tweet.full_text"), F.col("msg.text"))


def _names(line: str | tuple[str, ...]) -> tuple[str, ...]:
    return (line,) if isinstance(line, str) else line


def to_posts(parsed: DataFrame, origin_ms: int = CAPTURE_START_MS, legacy: bool = False,
             with_id: bool = False, line: str | tuple[str, ...] = "line_id") -> DataFrame:
    """One post row per admitted line: author, cleaned text, hour, time.

    ``line`` names the columns that tell where a row came from.

    ``legacy`` reproduces the collector's original admission, which lost
    messages without extended_tweet or entities and messages with any tag.
    """
    rows = admitted(parsed, legacy)
    if legacy:
        tags = F.col("msg.entities.hashtags")
        rows = rows.where(tags.isNull() | (F.size(tags) == 0))
    rows = message_time(rows, origin_ms)
    cols = [F.col(c) for c in _names(line)]
    if with_id:
        cols.append(F.col("msg.id_str").alias("id_str"))
    cols += [
        F.col("msg.user.id_str").alias("user_id"),
        F.col("msg.user.screen_name").alias("username"),
        clean_text(raw_best_text()).alias("text"),
        F.col("hour"),
        F.col("timestamp_ms"),
    ]
    return rows.select(*cols)


def to_hashtags(parsed: DataFrame, origin_ms: int = CAPTURE_START_MS, legacy: bool = False,
                extra: tuple[str, ...] = (), line: str | tuple[str, ...] = "line_id") -> DataFrame:
    """One row per element of entities.hashtags of an admitted line, repeats kept.

    ``pos`` is the 1-based array position; elements with a null text give no
    row. ``extra`` names further columns to carry: ``user_id``, ``id_str``.
    """
    rows = message_time(admitted(parsed, legacy), origin_ms)
    carried = [*map(F.col, _names(line)), F.col("hour"), F.col("timestamp_ms")]
    if "user_id" in extra:
        carried.append(F.col("msg.user.id_str").alias("user_id"))
    if "id_str" in extra:
        carried.append(F.col("msg.id_str").alias("id_str"))
    exploded = rows.select(*carried, F.posexplode(F.col("msg.entities.hashtags")).alias("p0", "tag"))
    return (exploded.where(F.col("tag.text").isNotNull())
            .select(*_names(line), (F.col("p0") + 1).cast("int").alias("pos"),
                    F.col("tag.text").alias("hashtag"), "hour", "timestamp_ms",
                    *extra))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every rejected line with its first failing reason, unchanged otherwise."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "batch_file", "reason", "value")


def validation_summary(parsed: DataFrame) -> DataFrame:
    """Lines per outcome: a rejection reason or 'ok'."""
    return (parsed.groupBy(F.coalesce(F.col("reason"), F.lit("ok")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def clean_texts(parsed: DataFrame) -> DataFrame:
    return admitted(parsed).select("line_id", clean_text(raw_best_text()).alias("text"))


def language_shares(parsed: DataFrame, hours: int = 24, origin_ms: int = CAPTURE_START_MS) -> DataFrame:
    """Admitted lines per event hour and message language (null when missing), and their share of the hour."""
    rows = message_time(admitted(parsed), origin_ms).where(F.col("hour").between(0, hours - 1))
    counts = rows.groupBy("hour", F.col("msg.lang").alias("language")).agg(F.count(F.lit(1)).alias("n"))
    posts = F.sum("n").over(Window.partitionBy("hour"))
    return counts.withColumn("posts", posts).withColumn("share", F.col("n") / F.col("posts"))


def late_landings(parsed: DataFrame, origin_ms: int = CAPTURE_START_MS, min_lag_ms: int = HOUR_MS) -> DataFrame:
    """Admitted lines that landed more than ``min_lag_ms`` after their own time."""
    rows = message_time(admitted(parsed), origin_ms).withColumn("landed_ms", epoch_ms("landed_at"))
    return (rows.withColumn("lag_ms", F.col("landed_ms") - F.col("timestamp_ms"))
            .where(F.col("lag_ms") > min_lag_ms)
            .select("line_id", F.col("msg.id_str").alias("id_str"), "hour",
                    event_hour(F.col("landed_ms"), origin_ms).alias("landed_hour"), "lag_ms"))


def duplicate_deliveries(parsed: DataFrame) -> DataFrame:
    """Message ids carried by two or more admitted lines.

    Values are compared by a digest, so no raw message is sorted or shuffled.
    """
    rows = admitted(parsed).where(F.col("msg.id_str").isNotNull())
    rows = rows.select(F.col("msg.id_str").alias("id_str"), "line_id", F.sha2("value", 256).alias("digest"))
    return (rows.groupBy("id_str")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
                 (F.min("digest") == F.max("digest")).alias("identical"))
            .where(F.col("copies") >= 2))


def redelivered_lines(parsed: DataFrame) -> DataFrame:
    """(line_id) of admitted lines whose message id an earlier line has; lines without an id are never listed.

    They are found from ids alone, so texts are not sorted to find them.
    """
    ids = admitted(parsed).select("line_id", F.col("msg.id_str").alias("id_str")).where(F.col("id_str").isNotNull())
    first = ids.groupBy("id_str").agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = first.where(F.col("copies") > 1).select("id_str", "first")
    return ids.join(repeated, "id_str").where(F.col("line_id") != F.col("first")).select("line_id")


def dedup_posts(parsed: DataFrame, origin_ms: int = CAPTURE_START_MS) -> DataFrame:
    """Post rows keeping, per non-null message id, only the line with the
    smallest line_id; lines without an id are all kept."""
    return to_posts(parsed, origin_ms, with_id=True).join(redelivered_lines(parsed), "line_id", "left_anti")


def withdrawn_messages(parsed: DataFrame) -> DataFrame:
    """Ids of the messages that a delete notice of the feed withdraws: (id_str)."""
    ids = parsed.select(F.col("msg.withdraws").alias("id_str"))
    return ids.where(F.col("id_str").isNotNull()).distinct()
