"""Tracked keyword rules compiled into column expressions.

A rule is (priority, label, needle, counted, extracted). A needle matches
when it is a literal substring of the lower-cased text, padding spaces
included. A post's keyword is the label of the counted rule with the lowest
priority that matches; the extract keeps a post when any extracted rule
matches. The rule table is configuration: it is read once on the driver and
becomes one constant array that every post is matched against, so any number
of rules needs neither a join nor a longer expression per rule.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class KeywordRule:
    priority: int
    label: str
    needle: str
    counted: bool
    extracted: bool


# Default tracked keywords, in priority order: (priority, label, needle,
# counted, extracted). The flu, zika and ebola needles carry one space on each side.
DEFAULT_RULES = (
    KeywordRule(1, "trump", "trump", True, False),
    KeywordRule(2, "headache", "headache", True, True),
    KeywordRule(3, "flu", " flu ", True, True),
    KeywordRule(4, "zika", " zika ", True, True),
    KeywordRule(5, "diarrhea", "diarrhea", True, True),
    KeywordRule(6, "ebola", " ebola ", True, True),
    KeywordRule(7, "measles", "measles", True, True),
)


def load_rules(rules: DataFrame) -> list[KeywordRule]:
    """Read a keyword rule table into a list ordered by priority."""
    rows = rules.select("priority", "label", "needle", "counted", "extracted").collect()
    out = [KeywordRule(int(r.priority), r.label, r.needle, bool(r.counted), bool(r.extracted)) for r in rows]
    return sorted(out, key=lambda r: r.priority)


LOWER_TEXT = "_text_lower"


def _lower(text: Column | str, lowered: bool = False) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return c if lowered else F.lower(c)


def with_lower_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the lower-cased text as ``_text_lower``, computed once per row.

    It comes from a one-element generator, so a filter on it is not pushed
    below and rewritten with one ``lower`` call per needle. Match on it with
    ``lowered=True``.
    """
    return df.select("*", F.explode(F.array(F.lower(F.col(text)))).alias(LOWER_TEXT))


def _matching(lowered: Column, rules: list[KeywordRule]) -> Column:
    """The rules, in the given order, whose needle the text contains; null for a null text.

    The text is bound to a name outside the test of the rules, so it is
    lower-cased once however many there are.
    """
    table = json.dumps([{"priority": r.priority, "label": r.label, "needle": r.needle} for r in rules])
    constant = F.from_json(F.lit(table), "array<struct<priority:int,label:string,needle:string>>")
    found = F.transform(F.array(lowered), lambda text: F.filter(constant, lambda rule: text.contains(rule["needle"])))
    return F.when(lowered.isNotNull(), F.get(found, F.lit(0)))


def keyword_label(text: Column | str, rules: list[KeywordRule], lowered: bool = False) -> Column:
    """Label of the first matching counted rule, or null."""
    counted = sorted((r for r in rules if r.counted), key=lambda r: r.priority)
    return F.get(_matching(_lower(text, lowered), counted), F.lit(0))["label"]


def matches_extract(text: Column | str, rules: list[KeywordRule], lowered: bool = False) -> Column:
    """True when any extracted rule matches; false for null text."""
    return F.coalesce(F.size(_matching(_lower(text, lowered), [r for r in rules if r.extracted])) > 0, F.lit(False))


def matched_priorities(text: Column | str, rules: list[KeywordRule], lowered: bool = False) -> Column:
    """Array of the priorities of every rule whose needle the text contains; empty for a null text."""
    return F.coalesce(_matching(_lower(text, lowered), rules)["priority"], F.array().cast("array<int>"))
