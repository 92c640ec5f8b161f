"""Quality filter made of readable rules that are learned from labelled documents.

Every text is reduced to a few counts. From labelled documents, sequential
covering learns an ordered list of rules, each a conjunction of thresholds
on ratios of these counts: a rule is grown on two thirds of the rows until it
covers bad texts only, shortened on the rest, and kept if it holds up there;
then the rows it covers are set aside and the next rule is sought. The list
becomes one conditional Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns
from posttrends.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Rules are learned from at most about so many labelled documents, picked by a hash of their id.
MAX_LABELLED = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_digits",
          "n_same_as_last")
_WHITE = b" \t\n\x0b\x0c\r"
_DIGITS = b"0123456789"


def _repeated_window_words(words: list[bytes], vocabulary: set[bytes]) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    n, size = len(words) - REPEAT_WINDOW + 1, len(vocabulary)
    if n < 2 or size == len(words):
        return 0
    code = dict(zip(vocabulary, range(size), strict=True))
    codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
    window, span = codes[:n], size
    for i in range(1, REPEAT_WINDOW):
        if span * size >= 1 << 62:  # number the windows so far anew, so that products stay exact
            window = np.unique(window, return_inverse=True)[1]
            span = n
        window, span = window * size + codes[i:i + n], span * size
    order = np.argsort(window, kind="stable")
    same = np.diff(window[order]) == 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    marks = np.zeros(len(words) + 1, np.int64)
    marks[:n] += repeated
    marks[REPEAT_WINDOW:REPEAT_WINDOW + n] -= repeated
    return int(np.count_nonzero(np.cumsum(marks[:-1])))


def _duplicate_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return len(lines) - len(set(lines)), len(lines)


def _counts(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    vocabulary = set(words)
    duplicates, lines = _duplicate_lines(text)
    chars = len(text.decode("utf-8", "replace")) - len(text) + len(text.translate(None, _WHITE))
    follows = sum(map(bytes.__eq__, words[1:], words)) if len(vocabulary) < len(words) else 0
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), duplicates,
            _repeated_window_words(words, vocabulary), lines, len(vocabulary),
            len(text) - len(text.translate(None, _DIGITS)), follows)


def _counter() -> Callable[[list], list]:
    return lambda texts: list(zip(*map(_counts, texts), strict=True)) or [[] for _ in COUNTS]


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS``; all are 0 for a text that is null or has no word.

    A line counts as duplicate when it has a word and equals an earlier line.
    """
    return add_text_columns(docs, text_col, [T.StructField(c, T.LongType()) for c in COUNTS], _counter)


def fails_base_rules() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


RATIOS: dict[str, Callable[[], Column]] = {
    "chars_per_word": lambda: _ratio("word_chars", "n_words"),
    "symbols_per_word": lambda: _ratio("n_symbols", "n_words"),
    "duplicate_line_share": lambda: _ratio("n_dup_lines", "n_lines"),
    "repeated_word_share": lambda: _ratio("n_repeat_words", "n_words"),
    "distinct_word_share": lambda: _ratio("n_distinct", "n_words"),
    "digits_per_char": lambda: _ratio("n_digits", "word_chars"),
    "doubled_word_share": lambda: _ratio("n_same_as_last", "n_words"),
    "words": lambda: F.col("n_words").cast("double"),
}


class Condition(NamedTuple):
    ratio: str
    at_least: bool
    value: float

    def column(self) -> Column:
        ratio = RATIOS[self.ratio]()
        return ratio >= self.value if self.at_least else ratio < self.value

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, list(RATIOS).index(self.ratio)]
        return values >= self.value if self.at_least else values < self.value


Rule = list[Condition]


def covered(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule], initial=True, axis=0) & np.ones(len(rows), bool)


def _grow(rows: np.ndarray, bad: np.ndarray, thresholds: list[np.ndarray], max_conditions: int) -> Rule:
    """Add the condition of the largest information gain until no good row is covered."""
    rule: Rule = []
    while len(rule) < max_conditions and bad.any() and not bad.all():
        before, best = np.log2(bad.mean()), (1e-9, None)
        for name, column, cuts in zip(RATIOS, rows.T, thresholds, strict=True):
            place = np.searchsorted(cuts, column, side="right")
            p = np.cumsum(np.bincount(place[bad], minlength=len(cuts) + 1))[:-1]
            n = np.cumsum(np.bincount(place[~bad], minlength=len(cuts) + 1))[:-1]
            for at_least, hits, misses in ((False, p, n), (True, bad.sum() - p, (~bad).sum() - n)):
                gain = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(hits + misses, 1e-9)) - before)
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), Condition(name, at_least, float(cuts[gain.argmax()])))
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[1].holds(rows)
        rows, bad = rows[inside], bad[inside]
    return rule


def _precision(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> float:
    inside = covered(rule, rows)
    return (bad[inside].sum() + 0.5) / (inside.sum() + 1.0)


def learn_rules(rows: np.ndarray, bad: np.ndarray, min_precision: float = 0.9, max_rules: int = 16,
                max_conditions: int = 4, cuts: int = 64) -> list[Rule]:
    """An ordered list of rules that cover ``bad`` rows and hardly any other.

    ``rows`` has one column per ratio. Every third row only serves to shorten
    and to judge rules. Without bad rows, or when no rule holds up, the list
    is empty.
    """
    rules: list[Rule] = []
    check = np.arange(len(rows)) % 3 == 2
    while len(rules) < max_rules and bad[~check].any():
        thresholds = [np.unique(np.quantile(column, np.linspace(0, 1, cuts))) for column in rows[~check].T]
        rule = _grow(rows[~check], bad[~check], thresholds, max_conditions)
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: _precision(r, rows[check], bad[check]))
        if _precision(rule, rows[check], bad[check]) < min_precision:
            break
        rules.append(rule)
        left = ~covered(rule, rows)
        rows, bad, check = rows[left], bad[left], check[left]
    return rules


def passes_rules(rules: Sequence[Rule]) -> Column:
    """The decision list as an expression: false at the first rule that covers a row, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        condition = rule[0].column()
        for more in rule[1:]:
            condition = condition & more.column()
        verdict = F.when(condition, F.lit(False)).otherwise(verdict)
    return verdict


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from documents whose label ``quality`` is 0 (bad) or 1.

    More than ``max_labelled`` labels are thinned by a hash of the id; only
    the ratios of these documents reach the driver.
    """
    labels = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    labels = labels.select("doc_id", F.col("quality").alias("label_quality"))
    share = max_labelled / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = with_text_counts(docs.select("doc_id", "text").join(labels, "doc_id")).where(~fails_base_rules())
    table = rows.orderBy(F.xxhash64("doc_id"), "doc_id").select(
        (F.col("label_quality") == 0).alias("bad"), *[r().alias(name) for name, r in RATIOS.items()]).toPandas()
    return learn_rules(table[list(RATIOS)].to_numpy(np.float64), table["bad"].to_numpy(bool))


def judged(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to every document."""
    failed = fails_base_rules()
    return (with_text_counts(docs.drop("base_failed", "kept"))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & passes_rules(rules)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, under rules learned from the labels table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    rules = learn_from_labels(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return judged(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
