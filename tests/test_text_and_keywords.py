"""Cleaning, word splitting, keyword rules and hour buckets on hand-made rows."""

import random

import pytest
from pyspark.sql import functions as F

from posttrends.functions.buckets import blocks_of, event_hour
from posttrends.functions.keywords import DEFAULT_RULES, KeywordRule, keyword_label, matches_extract
from posttrends.functions.text import clean_text
from posttrends.operators.counts import legacy_word_counts, word_counts
from posttrends.session import CAPTURE_START_MS

CLEANING = [
    ("ok\U0001F600 \U0001F1F5\U0001F1F7go\U0001F680", "ok go"),
    ("❤ \U0001F915", "❤ \U0001F915"),
    ("a,b\nc", "a b c"),
    ("see https://x.example/a,b now", "see  b now"),
    ("HTTP://X http httpd", "HTTP://X http "),
    ("hi @bob: me@x.example @", "hi  me @"),
    ('say "hi"', "say hi"),
    ("@bob　hello x", "　hello x"),
    ("http://x y", " y"),
    ("@http://x y", "@ y"),
    ('ht"tp://x', "http://x"),
    ("a\rb", "a\rb"),
    ("  edge  ", "  edge  "),
    (None, None),
]


def test_clean_text(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(CLEANING)], "i int, t string")
    got = dict(df.select("i", clean_text("t").alias("c")).collect())
    assert [got[i] for i in range(len(CLEANING))] == [b for _, b in CLEANING]


KEYWORDS = [
    ("the FLU is here", "flu", True),
    ("flu season", None, False),
    (" flu season", "flu", True),
    ("got the flu.", None, False),
    ("an influenza wave", None, False),
    ("a trumpet solo", "trump", False),
    ("measles and Trump", "trump", True),
    ("measles then headaches", "headache", True),
    ("on ebola and zika today", "zika", True),
    ("on ebola and diarrhea", "diarrhea", True),
    ("#StopMeaslesNow", "measles", True),
    ("100%_flu_ stays literal", None, False),
    (None, None, False),
]


def test_keyword_label_and_extract(spark):
    rules = list(DEFAULT_RULES)
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(KEYWORDS)], "i int, text string")
    rows = {r.i: (r.k, r.x) for r in df.select("i", keyword_label("text", rules).alias("k"),
                                                 matches_extract("text", rules).alias("x")).collect()}
    assert [rows[i] for i in range(len(KEYWORDS))] == [(k, x) for _, k, x in KEYWORDS]


def test_any_number_of_rules(spark):
    rules = [KeywordRule(i, f"label{i}", f"needle{i}.", True, i % 2 == 0) for i in range(1, 1502)]
    df = spark.createDataFrame([("a needle1500. here",), ("needle7. and needle3.",), ("none",), (None,)], "text string")
    got = df.select(keyword_label("text", rules), matches_extract("text", rules)).collect()
    assert [tuple(r) for r in got] == [("label1500", True), ("label3", False), (None, False), (None, False)]


def test_word_counts_default_and_legacy(spark):
    posts = spark.createDataFrame([(0, "The cat  Cat cat. the\tdog cat\tdog"), (0, None)], "hour int, text string")
    stop = spark.createDataFrame([("the",), ("",)], "word string")
    default = {r.word: r.n for r in word_counts(posts, stop).collect()}
    assert default == {"cat": 2, "dog": 2, "Cat": 1, "cat.": 1}
    legacy = {r.word: r.n for r in legacy_word_counts(posts, stop).collect()}
    assert legacy == {"": 2, "cat": 1, "Cat": 1, "cat.": 1, "dog": 1, "cat|dog": 1}


def test_word_gaps_keep_unicode_spaces(spark):
    posts = spark.createDataFrame([(0, "a b c　d\x0be\x0cf")], "hour int, text string")
    got = sorted(r.word for r in word_counts(posts, spark.createDataFrame([], "word string")).collect())
    assert got == ["a b", "c　d", "e", "f"]


@pytest.mark.parametrize("offset,hour", [(-1, -1), (0, 0), (3_599_999, 0), (3_600_000, 1)])
def test_event_hour(spark, offset, hour):
    df = spark.createDataFrame([(CAPTURE_START_MS + offset,)], "ts long")
    assert df.select(event_hour("ts")).first()[0] == hour


def test_blocks(spark):
    hours = [0, 11, 12, 13, 24, 25, -1]
    df = spark.createDataFrame([(h,) for h in hours], "hour int")
    inc = {r.hour: sorted(r.b) for r in df.select("hour", blocks_of("hour").alias("b")).collect()}
    dis = {r.hour: sorted(r.b) for r in df.select("hour", blocks_of("hour", inclusive_end=False).alias("b")).collect()}
    assert inc == {0: [0], 11: [0], 12: [0, 1], 13: [1], 24: [1], 25: [], -1: []}
    assert dis == {0: [0], 11: [0], 12: [1], 13: [1], 24: [], 25: [], -1: []}


def test_keyword_extract_ignores_case_of_needles_with_regex_chars(spark):
    rules = list(DEFAULT_RULES)
    df = spark.createDataFrame([("MEASLES",), ("zika",), (" zika ",)], "text string")
    got = [r[0] for r in df.select(keyword_label(F.col("text"), rules)).collect()]
    assert got == ["measles", None, "zika"]
