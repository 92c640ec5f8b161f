"""Language of whole texts and of the spans inside mixed-language texts.

Each word is scored in every learned language by its letter trigrams; only
languages that are written in the word's script are candidates. A Viterbi
pass over the words of a text then finds the cheapest labelling when every
change of language costs a fixed penalty, so single odd words do not cut a
span in two.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns, text_bytes, tidy
from posttrends.llm.splits import held_out
from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
# At most about so many texts of each language are learned from, picked by a hash of their id.
MAX_TEXTS_PER_LANGUAGE = 4_000

# First code points of writing systems (letters from there up to the next entry).
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic and Syriac
    0x0900,  # scripts of India and its neighbours
    0x0E00,  # Thai and Lao
    0x0F00,  # Tibetan and Burmese
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # Latin with more accents
    0x1F00,  # Greek with more accents
    0x2000,  # symbols and others
    0x3040,  # Kana
    0x3100,  # Bopomofo and others
    0x3400,  # Han
    0xA000,  # others
    0xAC00,  # Hangul syllables
    0xD7B0,  # others
    0x20000,  # rare Han
])
_SAME_SCRIPT = {12: 0, 13: 1, 19: 10, 21: 17}
_SCRIPT_OF = np.array([_SAME_SCRIPT.get(i, i) for i in range(len(SCRIPT_STARTS))])

_BUCKETS = 1 << 16
# Signs such as fractions and circled numbers are part of words to regular expressions, but no letters.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(0x80, 0x20000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
_NOT_LETTERS = re.compile(rf"[^\w\n]+|[\d_{_NUMBER_SIGNS}]+")
_CACHED_WORDS = 400_000
_IMPOSSIBLE = -1e4


class LanguageModel(NamedTuple):
    languages: list[str]
    log_share: np.ndarray  # trigram bucket x language
    written_in: np.ndarray  # script x language, true where the language uses the script


def _letter_trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter of all words: its word's number, its trigram's bucket and its script."""
    text = "\n" + b"\n".join(words).decode("utf-8", "replace").lower() + "\n"
    points = np.frombuffer(_NOT_LETTERS.sub("", text).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    gap = points == 10
    word = np.cumsum(gap)[1:-1] - 1
    mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77)
             + points[2:] * np.uint64(0xC2B2AE3D))
    bucket = ((mixed ^ (mixed >> np.uint64(17))) % np.uint64(_BUCKETS)).astype(np.int64)
    script = _SCRIPT_OF[np.searchsorted(SCRIPT_STARTS, points[1:-1], side="right") - 1]
    letters = ~gap[1:-1]
    return word[letters], bucket[letters], script[letters]


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, kind, key, n): how often each trigram bucket and each script occurs per language."""
    for batch in batches:
        counts: dict[tuple[str, str], np.ndarray] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text")), strict=True):
            _, bucket, script = _letter_trigrams(text.split())
            for kind, keys, size in (("bucket", bucket, _BUCKETS), ("script", script, len(SCRIPT_STARTS))):
                so_far = counts.setdefault((lang, kind), np.zeros(size, np.int64))
                np.add.at(so_far, keys, 1)
        for (lang, kind), so_far in counts.items():
            keys = np.flatnonzero(so_far)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(keys), pa.string()), "kind": pa.array([kind] * len(keys), pa.string()),
                "key": pa.array(keys, pa.int64()), "n": pa.array(so_far[keys], pa.int64())})


def learn_languages(texts: DataFrame, max_texts: int = MAX_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn trigram shares and scripts from columns doc_id, text and lang.

    Rows without text or language teach nothing. What reaches the driver is
    bounded by the number of languages times that of trigram buckets.
    """
    texts = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # Written first, so that Spark sees how small the table is and samples texts where they are.
    sizes = stored(texts.groupBy("lang").agg((F.lit(float(max_texts)) / F.count(F.lit(1))).alias("share")), "language-sizes")
    chosen = texts.join(sizes, "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text")
    table = (chosen.mapInArrow(tidy(_count_trigrams), "lang string, kind string, key long, n long")
             .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique(), key=lambda name: name.encode())
    counts = {"bucket": np.zeros((_BUCKETS, len(languages))), "script": np.zeros((len(SCRIPT_STARTS), len(languages)))}
    column = table["lang"].map({name: i for i, name in enumerate(languages)})
    for kind, target in counts.items():
        rows = table["kind"] == kind
        target[table["key"][rows], column[rows]] = table["n"][rows]
    smoothed = counts["bucket"] + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
                         counts["script"] >= 0.01 * np.maximum(counts["script"].sum(axis=0), 1))


class _WordScores(dict):
    """Numbers words as they are looked up and scores the new ones in bulk."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.new = model, []
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def score_new(self) -> None:
        word, bucket, script = _letter_trigrams(self.new)
        letters = np.bincount(word, minlength=len(self.new))
        scores = np.stack([np.bincount(word, share[bucket], len(self.new)) for share in self.model.log_share.T],
                          axis=1).astype(np.float64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        allowed = self.model.written_in[script[first]]
        allowed |= ~allowed.any(axis=1, keepdims=True)
        scores[word[first]] += np.where(allowed, 0, _IMPOSSIBLE)
        self.scores = np.concatenate([self.scores, scores.astype(np.float32)])
        self.letters = np.concatenate([self.letters, letters])
        self.new = []


def _cheapest_labels(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, scores: np.ndarray,
                     penalty: float) -> np.ndarray:
    """A language number for every word; all texts advance together, one word a step.

    Texts must be ordered by falling length, so those that still have words
    are always the first ones.
    """
    number = np.min_scalar_type(scores.shape[1])
    labels = np.zeros(len(codes), number)
    if not len(codes):
        return labels
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    own, came_from = np.arange(scores.shape[1], dtype=number), []
    for step, m in enumerate(active):
        so_far = total[:m]
        switched = so_far.max(axis=1, keepdims=True) - penalty
        came_from.append(np.where(so_far >= switched, own, so_far.argmax(axis=1)[:, None].astype(number)))
        best = np.maximum(so_far, switched)
        best += scores[codes[starts[:m] + step]]
        total[:m] = best - best.max(axis=1, keepdims=True)
    label = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        m = active[step]
        labels[starts[:m] + step] = label[:m]
        label[:m] = came_from[step][np.arange(m), label[:m]]
    return labels


def _labeller(model: LanguageModel, penalty: float) -> Callable[[], Callable[[list], list]]:
    def make() -> Callable[[list], list]:
        known = _WordScores(model)

        def label(texts: list) -> list:
            nonlocal known
            if len(known) > _CACHED_WORDS:
                known = _WordScores(model)
            codes = []
            for text in texts:
                words = (text or b"").split()
                codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            known.score_new()
            lengths = np.array([len(c) for c in codes], np.int64)
            order = np.argsort(-lengths, kind="stable")
            flat = np.concatenate([codes[i] for i in order] or [np.zeros(0, np.int32)])
            ends = np.cumsum(lengths[order])
            labels = _cheapest_labels(flat, ends - lengths[order], lengths[order], known.scores, penalty)
            letters = known.letters[flat]
            found: list = [(UNDETERMINED, 0.0, [])] * len(texts)
            for i, end in zip(order, ends, strict=True):
                part = slice(end - lengths[i], end)
                weight = np.bincount(labels[part], letters[part], len(model.languages))
                if weight.sum() > 0:
                    top, own = int(weight.argmax()), labels[part]
                    cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
                    found[i] = (model.languages[top], float(weight[top] / weight.sum()),
                                [(model.languages[own[a]], a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)])
            return [list(column) for column in zip(*found, strict=True)] or [[], [], []]

        return label

    return make


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                  penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to every document.

    ``lang_pred`` is the language of most letters and ``lang_score`` its share
    of them; a text that is null or has no letter is ``und`` with score 0 and
    no span. Spans cover all words in order. Without a learned language every
    text is ``und``.
    """
    if not model.languages:
        return docs.drop("lang_pred", "lang_score", "lang_spans").select(
            "*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score"),
            F.array().cast("array<struct<lang:string,first_word:long,n_words:long>>").alias("lang_spans"))
    span = T.StructType([T.StructField("lang", T.StringType()), T.StructField("first_word", T.LongType()),
                         T.StructField("n_words", T.LongType())])
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
              T.StructField("lang_spans", T.ArrayType(span))]
    return add_text_columns(docs, text_col, fields, _labeller(model, penalty))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held = held_out(F.col("doc_id"), 4)
    model = learn_languages(docs.where(~held).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
