"""Katz backoff language model that is learned from, and applied to, a whole corpus.

Pairs of words are counted over the corpus, whatever the words. Small counts are discounted by Good-Turing estimates, and what
this frees in a context goes to the words not seen after it, in proportion to
their single probabilities:

    P(w | h) = discounted c(h, w) / c(h)   if h w was seen
             = weight(h) P(w)              if not

The backoff weights make every context add up to exactly 1. A word's id is a
64-bit hash of it; the most frequent words have small numbers instead, and
what is known of these is kept in every task. The pair table lies in buckets,
whose number grows with the corpus: by context, or, as the sums of frequent
contexts are known everywhere, by the pair itself, so no bucket is hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posttrends.llm.batches import text_bytes, tidy
from posttrends.llm.splits import held_out
from posttrends.sources.stored import stored
from posttrends.sources.tables import table_path

# Ids below this are those of the end and of the most frequent words; all tasks know their statistics.
SYMBOLS = 1 << 18
END = 0
# Counts above this are trusted as they are.
MAX_DISCOUNTED = 5
# There is a bucket for about so many tokens, and at least so many buckets.
TOKENS_PER_BUCKET, MIN_BUCKETS = 1 << 23, 64
# About so many of the most frequent pairs are known to all tasks, so no pair that is looked up elsewhere is hot.
COMMON_PAIRS = 1 << 19

_PAIR_TABLE = "bucket int, contexts binary, words binary, counts binary, word_counts binary"
_LOOKUPS = """bucket int, asks boolean, home long, contexts binary, words binary, counts binary, word_counts binary,
places binary, doc_ids binary, sums binary"""
_ANSWERS = "home long, doc_ids binary, sums binary"
_SLICE_BYTES = 4 << 20
_HELD_BACK = 1 << 20
# Larger counts of pairs are not told apart when the common ones are chosen.
MAX_TALLIED = 1 << 20
_KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def good_turing(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factor for each count 0..MAX_DISCOUNTED, given how many events have each count up to one more.

    Where the estimates are no use, as in a tiny corpus, half a count is taken off.
    """
    r = np.arange(1, MAX_DISCOUNTED + 1)
    n = counts_of_counts.astype(float)
    plain = (r - 0.5) / r
    if (n[1:] > 0).all():
        common = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else plain
        if (factors > 0).all() and (factors < 1).all():
            plain = factors
    return np.concatenate([[1.0], plain])


class _OtherWords(dict):
    """Ids of words that are no symbols, made when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = int.from_bytes(blake2b(word, digest_size=8).digest(), "little") | 1 << 63
        return found


class Vocabulary(NamedTuple):
    """Word statistics of the training texts; ``words`` maps the most frequent words to their symbols."""

    words: dict[bytes, int]
    counts: np.ndarray  # per symbol
    tokens: int
    distinct: int
    factors: np.ndarray  # Good-Turing factors of words
    unseen: float  # what discounting takes from words and leaves to all unseen ones
    total: float  # what the discounted counts and the unseen ones add up to

    @property
    def buckets(self) -> int:
        return max(MIN_BUCKETS, self.tokens // TOKENS_PER_BUCKET)

    def ids(self, texts: Iterable[bytes | None]) -> list[np.ndarray]:
        """Ids of each text's words, framed by the end."""
        get, other, found = self.words.get, _OtherWords(), []
        for text in texts:
            words = (text or b"").lower().split()
            found.append(np.fromiter((END, *[get(w) or other[w] for w in words], END), np.uint64, len(words) + 2))
        return found

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Probability by itself of words with these counts; a count of 0 stands for all unseen words."""
        return np.where(counts > 0, _discounted(counts, self.factors), self.unseen) / self.total


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; the end of a text counts as the empty word."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in text_bytes(batch.column("text")):
                counts.update((text or b"").lower().split())
            if batch.num_rows:
                counts[b""] = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(tidy(run), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(word_counts: DataFrame, symbols: int = SYMBOLS) -> Vocabulary:
    """Make the most frequent words symbols, at most ``SYMBOLS`` with the end; only these reach the driver."""
    sums = (word_counts.groupBy(F.least("n", F.lit(MAX_DISCOUNTED + 2)).alias("n"))
            .agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).collect())
    tokens = sum(row.tokens for row in sums)
    counts_of_counts = np.zeros(MAX_DISCOUNTED + 3)
    for row in sums:
        counts_of_counts[row.n] = row.words
    is_end = F.length("word") == 0
    ends = word_counts.where(is_end).agg(F.sum("n")).first()[0] or 0
    frequent = (word_counts.where(~is_end & (F.col("n") > MAX_DISCOUNTED)).orderBy(F.col("n").desc(), "word")
                .limit(symbols - 1).collect())
    factors, r = good_turing(counts_of_counts), np.arange(MAX_DISCOUNTED + 1)
    taken = float((counts_of_counts[r] * r * (1 - factors)).sum())
    unseen = taken or 1.0
    return Vocabulary({bytes(row.word): i for i, row in enumerate(frequent, 1)},
                      np.array([ends, *(row.n for row in frequent)], np.int64), tokens,
                      sum(row.words for row in sums), factors, unseen, tokens - taken + unseen)


def _slices(texts: list) -> Iterator[tuple[int, list]]:
    """Runs of texts of bounded size (or one longer text), each with its first position."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= _SLICE_BYTES:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _pack(values: np.ndarray) -> bytes:
    """Compressed 64-bit integers: the first bytes of all, then their second ones, and so on, as most are small."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: str = "<u8") -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit number for each pair."""
    return contexts * _KEY_FACTOR + words


def _buckets(contexts: np.ndarray, words: np.ndarray, together: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets that hold all pairs with the same id in ``together``, except that symbols are dealt out by pair."""
    return (np.where(together < SYMBOLS, _keys(contexts, words), together) % np.uint64(buckets)).astype(np.int32)


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket, the positions of its pairs in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for at in np.split(order, cuts[1:]) if len(order) else ():
        yield int(bucket[at[0]]), at


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in the order of their keys, and their summed counts."""
    contexts, words, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    keys = _keys(contexts, words)
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return contexts[order[first]], words[order[first]], np.add.reduceat(counts[order], first)


def _pair_rows(bucket: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row of the pair table for each bucket."""
    rows = [(b, *(_pack(column[at]) for column in columns)) for b, at in _by_bucket(bucket)]
    values = [list(column) for column in zip(*rows, strict=True)]
    values += [[None] * len(rows)] * (5 - len(values))
    return pa.RecordBatch.from_arrays([pa.array(values[0], pa.int32()), *(pa.array(v, pa.binary()) for v in values[1:])],
                                      names=["bucket", "contexts", "words", "counts", "word_counts"])


def _word_counts(words: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """How often the second word of each pair occurs, given all pairs of those that are no symbols."""
    found, other = np.zeros(len(words), np.int64), words >= SYMBOLS
    found[~other] = vocabulary.counts[words[~other].astype(np.int64)]
    names, place = np.unique(words[other], return_inverse=True)
    found[other] = np.bincount(place, counts[other], len(names))[place]
    return found


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Distinct pairs by bucket, how often each occurs, and how often its second word does.

    For the latter all pairs with the same second word meet in one task, so a
    bucket's pairs come in several rows.
    """
    buckets = vocabulary.buckets

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, texts in _slices(text_bytes(batch.column("text"))):
                ids = vocabulary.ids(texts)
                contexts, words = np.concatenate([i[:-1] for i in ids]), np.concatenate([i[1:] for i in ids])
                parts.append(_add_up([(contexts, words, np.ones(len(words), np.int64))]))
            if parts:
                contexts, words, counts = _add_up(parts) if len(parts) > 1 else parts[0]
                yield _pair_rows(_buckets(contexts, words, words, buckets), contexts, words, counts)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(parts: list) -> pa.RecordBatch:
            contexts, words, counts = _add_up(parts)
            return _pair_rows(_buckets(contexts, words, contexts, buckets), contexts, words, counts,
                              _word_counts(words, counts, vocabulary))

        current, parts, waiting = None, [], 0
        for batch in batches:
            for bucket, contexts, words, counts, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != current and parts:
                    yield rows(parts)
                    parts, waiting = [], 0
                current = bucket
                parts.append((_unpack(contexts), _unpack(words), _unpack(counts, "<i8")))
                waiting += len(parts[-1][0])
                if waiting > len(parts[0][0]) + _HELD_BACK:
                    parts, waiting = [_add_up(parts)], 0
        if parts:
            yield rows(parts)

    blocks = texts.select("text").mapInArrow(tidy(count), _PAIR_TABLE)
    return blocks.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(tidy(merge), _PAIR_TABLE)


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= MAX_DISCOUNTED, factors[np.minimum(counts, MAX_DISCOUNTED)], 1.0)


def _read_pairs(row: dict) -> tuple[np.ndarray, ...]:
    """Contexts, words, counts and counts of the words."""
    return (_unpack(row["contexts"]), _unpack(row["words"]), _unpack(row["counts"], "<i8"),
            _unpack(row["word_counts"], "<i8"))


def _normalise(total: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Totals and backoff weights that make each context add up to 1.

    Given are its count, what discounting leaves of it, and the single
    probabilities of the words seen after it. A context whose counts are all
    too large to be discounted gives up one count, so that words not seen
    after it stay possible.
    """
    total = np.where(total - kept < 1e-9 * total, total + 1.0, total)
    full = covered > 1 - 1e-12
    total = np.where(full, kept, total)
    return total, np.where(full, 1.0, (1 - kept / total) / np.where(full, 1.0, 1 - covered))


_NO_PAIRS = dict.fromkeys(("contexts", "words", "counts", "word_counts"), _pack(np.zeros(0, np.int64)))


class BucketScores(NamedTuple):
    """What a bucket's pairs and contexts add to the log10 probability that a word has by itself."""

    keys: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray

    def of(self, contexts: np.ndarray, words: np.ndarray, model: PairModel) -> np.ndarray:
        """The same for any pairs that belong to the bucket; nothing is added after an unknown context."""
        known, at = _look_up(self.contexts, contexts)
        gains = np.zeros(len(contexts))
        gains[known] = self.unseen[at[known]]
        symbol = contexts < SYMBOLS
        gains[symbol] = model.backoff[contexts[symbol].astype(np.int64)]
        hit, at = _look_up(self.keys, _keys(contexts, words))
        gains[hit] = self.seen[at[hit]]
        return gains


class PairModel(NamedTuple):
    """What tasks need besides the pair table: bounded by the number of symbols."""

    factors: np.ndarray
    totals: np.ndarray  # per symbol as context, the count that its discounted pair counts are divided by
    backoff: np.ndarray  # log10 of weight(h)
    common: np.ndarray  # sorted keys of frequent pairs
    common_gains: np.ndarray

    def scores(self, rows: list[dict], vocabulary: Vocabulary) -> BucketScores:
        """Scores of a bucket from all its rows."""
        contexts, words, counts, word_counts = map(np.concatenate, zip(*map(_read_pairs, rows), strict=True))
        names, place, sums = _context_sums(contexts, counts, word_counts, self.factors, vocabulary)
        total, weight = _normalise(*sums)
        backoff, symbol = np.log10(weight), names < SYMBOLS
        total[symbol], backoff[symbol] = (a[names[symbol].astype(np.int64)] for a in (self.totals, self.backoff))
        seen = np.log10(_discounted(counts, self.factors) / total[place]) - np.log10(vocabulary.shares(word_counts))
        order = np.argsort(keys := _keys(contexts, words))
        return BucketScores(keys[order], seen[order], names, backoff)


def _context_sums(contexts: np.ndarray, counts: np.ndarray, word_counts: np.ndarray, factors: np.ndarray,
                  vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct contexts, each pair's place among them, and what ``_normalise`` needs of them."""
    names, place = np.unique(contexts, return_inverse=True)
    values = counts, _discounted(counts, factors), vocabulary.shares(word_counts)
    return names, place, [np.bincount(place, v, len(names)).astype(np.float64) for v in values]


def fit_pairs(pair_table: DataFrame, vocabulary: Vocabulary) -> PairModel:
    """Estimate discounts, and backoff weights of frequent contexts, from a written pair table."""
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                r, n = np.unique(np.minimum(_unpack(counts, "<i8"), MAX_TALLIED), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(r), pa.array(n)], names=["r", "n"])

    n = np.zeros(MAX_TALLIED + 1)
    tallied = pair_table.select("counts").mapInArrow(tidy(tally), "r long, n long")
    for row in tallied.groupBy("r").agg(F.sum("n").alias("n")).collect():
        n[row.r] = row.n
    factors = good_turing(np.append(n[:MAX_DISCOUNTED + 2], n[MAX_DISCOUNTED + 2:].sum()))
    # The smallest count that no more than COMMON_PAIRS pairs reach.
    least = MAX_TALLIED - int((np.cumsum(n[::-1]) <= COMMON_PAIRS).sum()) + 1

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                contexts, _, counts, word_counts = _read_pairs(row)
                at = contexts < SYMBOLS
                names, _, sums = _context_sums(contexts[at], counts[at], word_counts[at], factors, vocabulary)
                yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), *map(pa.array, sums)], names=list("habc"))

    totals, backoff = np.ones(len(vocabulary.counts)), np.zeros(len(vocabulary.counts))
    sums = pair_table.mapInArrow(tidy(add), "h long, a double, b double, c double").groupBy("h").agg(*map(F.sum, "abc")).collect()
    if sums:
        names, *values = (np.array(column) for column in zip(*sums, strict=True))
        totals[names], weight = _normalise(*values)
        backoff[names] = np.log10(weight)
    model = PairModel(factors, totals, backoff, np.zeros(0, np.uint64), np.zeros(0))

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                contexts, words, counts, word_counts = _read_pairs(row)
                at = np.flatnonzero((contexts < SYMBOLS) & (counts >= least))
                context = contexts[at].astype(np.int64)
                gains = np.log10(_discounted(counts[at], factors) / totals[context] / vocabulary.shares(word_counts[at]))
                yield _batch("keys binary, gains binary", _keys(contexts[at], words[at]), gains)

    picked = pair_table.mapInArrow(tidy(pick), "keys binary, gains binary").collect()
    if picked:
        keys = np.concatenate([np.frombuffer(row["keys"], np.uint64) for row in picked])
        order = np.argsort(keys)
        gains = np.concatenate([np.frombuffer(row.gains, np.float64) for row in picked])
        model = model._replace(common=keys[order], common_gains=gains[order])
    return model


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in a sorted table, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[place] == keys, place


def _batch(schema: str, *values: object) -> pa.RecordBatch:
    """A batch of one row with the columns of ``schema``; arrays are stored as their bytes."""
    types = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = [field.split() for field in schema.split(",")]
    return pa.RecordBatch.from_arrays(
        [pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], types[kind])
         for v, (_, kind) in zip(values, columns, strict=True)], names=[name for name, _ in columns])


def _pair_scores(docs: DataFrame, pair_table: DataFrame, vocabulary: Vocabulary, model: PairModel) -> DataFrame:
    """Parts of each document's sums: tokens, and over its frequent words known ones, base and score.

    Every frequent word is first scored by itself. What common pairs add is
    known at once; the others travel to their bucket of the pair table, which
    sends back what they add. Questions and answers travel in blocks, one per
    slice of documents and bucket.
    """
    buckets = vocabulary.buckets
    # The last place stands for all words that are no symbols.
    known_, base_, logs_ = (np.append(v, 0.0) for v in (
        vocabulary.counts > 0, np.log10(vocabulary.counts + 1), np.log10(vocabulary.shares(vocabulary.counts))))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8")
            for first, texts in _slices(text_bytes(batch.column("text"))):
                codes = vocabulary.ids(texts)
                contexts, words = np.concatenate([c[:-1] for c in codes]), np.concatenate([c[1:] for c in codes])
                sizes = np.array([len(c) - 1 for c in codes])
                place, own = np.repeat(np.arange(len(codes)), sizes), ids[first:first + len(codes)]
                home, word = int(own[0]), np.minimum(words, len(known_) - 1).astype(np.int64)
                hit, at = _look_up(model.common, _keys(contexts, words))
                logs = logs_[word]
                logs[hit] += model.common_gains[at[hit]]
                sums = np.stack([sizes, *(np.bincount(place, v, len(codes)) for v in (known_[word], base_[word], logs))])
                yield _batch(_LOOKUPS, home % buckets, True, home, None, None, None, None, None, _pack(own), sums.astype("<f8"))
                contexts, words, place = contexts[~hit], words[~hit], place[~hit]
                for bucket, at in _by_bucket(_buckets(contexts, words, contexts, buckets)):
                    present, places = np.unique(place[at], return_inverse=True)
                    yield _batch(_LOOKUPS, bucket, True, home, _pack(contexts[at]), _pack(words[at]), None, None,
                                 _pack(np.diff(places, prepend=0)), _pack(own[present]), None)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, scores, current = [], None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != current:
                    table, scores, current = [], None, row["bucket"]
                if not row["asks"]:
                    table.append(row)
                elif row["sums"] is not None:
                    yield _batch(_ANSWERS, row["home"], row["doc_ids"], row["sums"])
                else:
                    if scores is None:
                        scores, table = model.scores(table or [_NO_PAIRS], vocabulary), []
                    gains = scores.of(_unpack(row["contexts"]), _unpack(row["words"]), model)
                    yield _batch(_ANSWERS, row["home"], row["doc_ids"],
                                 np.bincount(np.cumsum(_unpack(row["places"], "<i8")), gains))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(answers: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            order = np.argsort(ids := np.concatenate([i for i, _ in answers]), kind="stable")
            first = np.flatnonzero(np.concatenate([[True], np.diff(ids[order]) != 0]))
            sums = np.add.reduceat(np.concatenate([s for _, s in answers], axis=1)[:, order], first, axis=1)
            return pa.RecordBatch.from_arrays([pa.array(ids[order][first]), *map(pa.array, sums)],
                                              names=["doc_id", "n_tokens", "n_known", "base", "score"])

        home, answers = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["home"] != home and answers:
                    yield rows(answers)
                    answers = []
                home, ids = row["home"], _unpack(row["doc_ids"], "<i8")
                sums = np.frombuffer(row["sums"], "<f8").reshape(-1, len(ids))
                answers.append((ids, sums if len(sums) == 4 else np.concatenate([np.zeros((3, len(ids))), sums])))
        if answers:
            yield rows(answers)

    absent = F.lit(None).cast("binary")
    known = pair_table.select(
        "bucket", F.lit(False).alias("asks"), F.lit(None).cast("long").alias("home"), "contexts", "words", "counts",
        "word_counts", *(absent.alias(name) for name in ("places", "doc_ids", "sums")))
    met = known.unionByName(docs.select("doc_id", "text").mapInArrow(tidy(ask), _LOOKUPS))
    answers = met.repartition("bucket").sortWithinPartitions("bucket", "asks").mapInArrow(tidy(answer), _ANSWERS)
    return answers.repartition("home").sortWithinPartitions("home").mapInArrow(
        tidy(gather), "doc_id long, n_tokens double, n_known double, base double, score double")


def _rare_word_scores(docs: DataFrame, word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The same sums over the words that are no symbols: each one's probability by itself."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, texts in _slices(text_bytes(batch.column("text"))):
                found = []
                for doc_id, text in zip(ids[first:], texts, strict=False):
                    rare = Counter(w for w in (text or b"").lower().split() if w not in vocabulary.words)
                    found.extend((doc_id, word, n) for word, n in rare.items())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.binary(), pa.int64()), strict=True)]
                    if found else [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int64())],
                    names=["doc_id", "word", "times"])

    factors = F.array(*[F.lit(float(f)) for f in vocabulary.factors], F.lit(1.0))
    factor = F.get(factors, F.least("n", F.lit(MAX_DISCOUNTED + 1)).cast("int"))
    share = F.coalesce(F.col("n") * factor, F.lit(vocabulary.unseen)) / F.lit(vocabulary.total)
    rare = docs.select("doc_id", "text").mapInArrow(tidy(run), "doc_id long, word binary, times long")
    return (rare.join(word_counts, "word", "left").groupBy("doc_id").agg(
        F.lit(0.0).alias("n_tokens"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).cast("double").alias("n_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"),
        F.sum(F.col("times") * F.log10(share)).alias("score")))


def score_documents(docs: DataFrame, training: Column, symbols: int = SYMBOLS) -> DataFrame:
    """Learn from the documents for which ``training`` holds and score all of them.

    Returns per doc_id: n_tokens (words and the end), n_known (tokens that
    training has), train_tokens, base_score (add-one single-word model) and
    score (this model), both log10 of the text's probability; all unseen words
    together are one event. How many words are ``symbols`` changes the speed, not
    the result. A null or empty text is its end alone. Rows that
    repeat an id come back as one, with their mean; rows without an id teach
    but are not returned.
    """
    texts = docs.where(training)
    word_counts = stored(count_words(texts), "word-counts")
    vocabulary = build_vocabulary(word_counts, symbols)
    pair_table = stored(count_pairs(texts, vocabulary), "pair-counts")
    model = fit_pairs(pair_table, vocabulary)
    asked = docs.where(F.col("doc_id").isNotNull())
    parts = _pair_scores(asked, pair_table, vocabulary, model).unionByName(
        _rare_word_scores(asked, word_counts, vocabulary))
    copies = F.sum(F.when(F.col("n_tokens") > 0, 1).otherwise(0))
    sums = parts.groupBy("doc_id").agg(*[(F.sum(c) / copies).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    all_slots = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return sums.select("doc_id", F.round("n_tokens").cast("long").alias("n_tokens"),
                       F.round("n_known").cast("long").alias("n_known"),
                       F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * all_slots).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held = held_out(F.col("doc_id"), 7)
    return score_documents(docs, ~held).select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                               "base_score", "score")
