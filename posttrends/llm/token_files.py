"""Token ids of a corpus in grammar-compressed files with random access.

Documents are encoded in order of their id. Every block of documents gets a
small grammar: the most frequent pairs of neighbouring ids are replaced by new
symbols, over and over. A file row holds one block: its documents, their
symbols, the rules, and how many ids each rule expands to, so any document, or
any stretch inside one, is decoded without touching the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from posttrends.llm.batches import held_by_worker, text_bytes, tidy
from posttrends.session import work_dir
from posttrends.sources.tables import table_path

END_ID = 0
TOKENS_PER_BLOCK = 1 << 20
ROUNDS = 8
RULES_PER_ROUND = 2048
MIN_PAIR_COUNT = 16
_CACHED_PIECES = 699_000
_PIECES_A_CALL = 16
_CHARACTERS_AT_ONCE = 8_000_000

# Kinds of UTF-8 bytes. Words of letters up to U+023F, ASCII digits and marks, and single line feeds fall into
# pieces where the kind changes; a byte-level tokenizer never joins those. Other words stay whole.
_OTHER, _SPACE, _LETTER, _DIGIT, _MARK, _LINE_FEED = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xC9)]] = _LETTER
_KINDS[48:58] = _DIGIT
_KINDS[[32, 10]] = _SPACE, _LINE_FEED

BLOCK_SCHEMA = """shard int, block int, start_in_shard long, n_tokens long, doc_ids binary, doc_symbols binary,
symbols binary, symbol_bytes int, base int, rules binary, rule_lengths binary"""


def _stretches(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with these starts and sizes, one after the other."""
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    at += np.arange(len(at))
    return ids[at]


class CachedEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering the pieces of their words.

    The tokenizer always starts a new word at a space that stands between two
    characters that are no white space, so the ids of a text are those of its
    parts between such spaces. A text with other white space around a space is
    encoded in one go. Many texts are taken together, so each word is looked
    at once for all of them, and only pieces not met before are tokenized.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Takes pieces never met before, for which the library's own cache is only a cost.
        self.uncached = Tokenizer.from_file(tokenizer_file)
        self.uncached.model._resize_cache(0)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        # The vocabulary writes the space byte as this letter.
        self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        # Known pieces, and where the ids of each stand.
        self.pieces = pa.array([], pa.large_string())
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces that make up the words, with a space before each word, and the first piece of each word."""
        spaced = pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type))
        _, offsets, joined = spaced.buffers()
        bounds = np.frombuffer(offsets, np.int64)[:len(words) + 1]
        data = np.frombuffer(joined, np.uint8)[:bounds[-1]]
        kinds = _KINDS[data]
        before, after = kinds[:-1], kinds[1:]
        begins = np.ones(len(data), bool)
        # An apostrophe stays with the letters after it, as in "it's".
        begins[1:] = (before != after) & (before != _SPACE) & ~((data[:-1] == ord("'")) & (after == _LETTER))
        strange = kinds == _OTHER
        strange[1:] |= (before == _LINE_FEED) & (after == _LINE_FEED)
        # The signs for times and divided by stand among the letters.
        strange[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
        whole = np.logical_or.reduceat(strange, bounds[:-1])
        for token in self.added:
            whole |= pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        begins &= ~np.repeat(whole, np.diff(bounds))
        begins[bounds[:-1]] = True
        cuts = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(words.type, len(cuts), [None, pa.py_buffer(np.append(cuts, len(data))), joined])
        return pieces, np.searchsorted(cuts, bounds[:-1])

    def _learn(self, new: pa.Array) -> None:
        texts = new.to_numpy(zero_copy_only=False).tolist()
        opens = np.array([text[0] == " " for text in texts], bool)
        opening, inner = ([texts[i] for i in np.flatnonzero(chosen)] for chosen in (opens, ~opens))
        together = ["".join(opening[i:i + _PIECES_A_CALL]) for i in range(0, len(opening), _PIECES_A_CALL)]
        encoded = [array("I", e.ids) for e in self.uncached.encode_batch_fast(together + inner, add_special_tokens=False)]
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        n_opening = sum(map(len, encoded[:len(together)]))
        sizes = np.zeros(len(texts), np.int64)
        # Pieces hold no space but the one before them, so an id that opens with one is their first.
        sizes[opens] = np.diff(np.flatnonzero(self.opens_word[ids[:n_opening]]), append=n_opening)
        sizes[~opens] = [len(e) for e in encoded[len(together):]]
        starts = np.zeros(len(texts), np.int64)
        order = np.concatenate([np.flatnonzero(opens), np.flatnonzero(~opens)])
        starts[order] = np.cumsum(sizes[order]) - sizes[order] + len(self.ids)
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def _keep(self, used: np.ndarray) -> None:
        self.pieces = self.pieces.take(pa.array(used))
        self.ids = _stretches(self.ids, self.starts[used], self.sizes[used])
        self.sizes = self.sizes[used]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, with a space before each, and their number per word."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        pieces, firsts = self._split(words)
        place = pc.fill_null(pc.index_in(pieces, self.pieces), -1).to_numpy().astype(np.int64)
        missing = place < 0
        new = pieces.filter(pa.array(missing)).dictionary_encode()
        if len(self.pieces) + len(new.dictionary) > _CACHED_PIECES:
            # Frequent pieces are nearly all in use now too.
            used, place[~missing] = np.unique(place[~missing], return_inverse=True)
            self._keep(used)
        place[missing] = new.indices.to_numpy() + len(self.pieces)
        if len(new):
            self._learn(new.dictionary)
        sizes = self.sizes[place]
        return _stretches(self.ids, self.starts[place], sizes), np.add.reduceat(sizes, firsts)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        firsts, _, rests = zip(*(text.partition(" ") for text in texts), strict=True)
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        found = split.values.dictionary_encode()
        words, place, bounds = found.dictionary, found.indices.to_numpy(), split.offsets.to_numpy()
        length = pc.binary_length(words).to_numpy()
        whole = (length == 0) | (pc.binary_length(pc.utf8_trim_whitespace(words)).to_numpy() != length)
        sizes = np.zeros(len(words), np.int64)
        ids, sizes[~whole] = self._encode_words(words.filter(pa.array(~whole)))
        n_ids = sizes[place]
        encoded = _stretches(ids, (np.cumsum(sizes) - sizes)[place], n_ids).tobytes()
        cuts = (np.concatenate([[0], np.cumsum(n_ids)])[bounds] * 4).tolist()
        odd_texts = np.logical_or.reduceat(whole[place], bounds[:-1]).tolist()
        for text, first, odd, begin, end in zip(texts, firsts, odd_texts, cuts[:-1], cuts[1:], strict=True):
            yield self._encode(text) if odd or first != first.rstrip() else self._encode(first) + encoded[begin:end]

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= _CHARACTERS_AT_ONCE:
                yield from self._encode_together(held)
                held, size = [], 0
        if held:
            yield from self._encode_together(held)


class Grammar(NamedTuple):
    base: int  # symbols from here on are rules
    rules: np.ndarray  # two symbols each
    lengths: np.ndarray  # ids that each rule expands to

    def expansions(self) -> list[bytes]:
        """The ids of every symbol, as bytes."""
        out = [i.to_bytes(4, "little") for i in range(self.base)]
        for left, right in self.rules.tolist():
            out.append(out[left] + out[right])
        return out


def compress(ids: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Replace frequent pairs inside documents; returns symbols, their ends per document, and the grammar.

    All frequent pairs of a round are replaced at once, from left to right
    where they overlap. Ids of up to 16 bits stay so, rules included.
    """
    base = int(ids.max(initial=0)) + 1
    narrow = base < 1 << 16
    room = (1 << 16) - base if narrow else (1 << 31) - base
    symbols, ends = ids.astype(np.uint32), np.array(doc_ends, np.int64)
    rules = np.zeros((0, 2), np.int64)
    lengths = np.ones(base, np.int64)
    for _ in range(ROUNDS):
        if narrow:
            keys = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        else:
            keys = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        ordered = np.sort(np.delete(keys, ends[:-1] - 1))
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        counts = np.diff(starts, append=len(ordered))
        often = np.flatnonzero(counts >= MIN_PAIR_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][:min(RULES_PER_ROUND, room - len(rules))]
        if not len(often):
            break
        pairs = np.sort(ordered[starts[often]])
        shift = pairs.dtype.type(16 if narrow else 32)
        left, right = (pairs >> shift).astype(np.int64), (pairs & ((pairs.dtype.type(1) << shift) - pairs.dtype.type(1))).astype(np.int64)
        # A table of the pairs, with a row for each left symbol and a column for each right one.
        row, column = np.zeros(base + len(rules), np.uint16), np.zeros(base + len(rules), np.uint16)
        for numbers, symbol in ((row, np.unique(left)), (column, np.unique(right))):
            numbers[symbol] = np.arange(1, len(symbol) + 1)
        table = np.full((row.max() + 1, column.max() + 1), -1, np.int16)
        table[row[left], column[right]] = np.arange(len(pairs))
        rows, columns = row[symbols[:-1]], column[symbols[1:]]
        rows[ends[:-1] - 1] = 0
        at = np.flatnonzero((rows != 0) & (columns != 0))
        rule = table[rows[at], columns[at]]
        hit = rule >= 0
        at, rule = at[hit], rule[hit]
        place = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        keep = (place - run_start) % 2 == 0
        at, rule = at[keep], rule[keep]
        symbols[at] = base + len(rules) + rule.astype(np.int64)
        symbols = np.delete(symbols, at + 1)
        ends -= np.searchsorted(at, ends - 1)
        rules = np.concatenate([rules, np.stack([left, right], axis=1)])
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
    return symbols, ends, Grammar(base, rules, lengths[base:])


def _pack(block: int, start: int, doc_ids: list[int], encoded: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    ends = np.cumsum([len(e) // 4 for e in encoded])
    symbols, symbol_ends, grammar = compress(ids, ends)
    width = 2 if grammar.base + len(grammar.rules) <= 1 << 16 else 4
    return {"shard": TaskContext.get().partitionId(), "block": block, "start_in_shard": start, "n_tokens": len(ids),
            "doc_ids": np.array(doc_ids, "<i8").tobytes(),
            "doc_symbols": np.diff(symbol_ends, prepend=0).astype("<u4").tobytes(),
            "symbols": symbols.astype(f"<u{width}").tobytes(), "symbol_bytes": width, "base": grammar.base,
            "rules": grammar.rules.astype("<u4").tobytes(), "rule_lengths": grammar.lengths.astype("<u4").tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode columns doc_id and text and write one shard of blocks per range of ids.

    A text that is null or empty is the end id alone. Rows without an id are
    left out; rows that repeat an id are all written, one after the other.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held_by_worker(CachedEncoder, tokenizer_file)
        block = start = held = 0
        doc_ids: list[int] = []
        encoded: list[bytes] = []
        for batch in batches:
            texts = ((text or b"").decode("utf-8", "replace") for text in text_bytes(batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts), strict=True):
                encoded.append(ids + end)
                doc_ids.append(doc_id)
                held += len(encoded[-1]) // 4
                if held >= TOKENS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist([_pack(block, start, doc_ids, encoded)], schema)
                    block, start, held, doc_ids, encoded = block + 1, start + held, 0, [], []
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_pack(block, start, doc_ids, encoded)], schema)

    ordered = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(tidy(run), BLOCK_SCHEMA).write.parquet(path)


def _grammar(row: dict) -> Grammar:
    return Grammar(row["base"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64),
                   np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64))


def _documents(row: dict) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids as bytes) of a block, in order."""
    expansions = _grammar(row).expansions()
    symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
    ends = np.cumsum(np.frombuffer(row["doc_symbols"], "<u4").astype(np.int64))
    begin = 0
    for doc_id, end in zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), ends.tolist(), strict=True):
        yield doc_id, b"".join(map(expansions.__getitem__, symbols[begin:end].tolist()))
        begin = end


def read_slice(row: dict, document: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of the block's document at index ``document``.

    Rule lengths lead to the symbols that hold them; no other is expanded.
    """
    grammar = _grammar(row)
    ends = np.cumsum(np.frombuffer(row["doc_symbols"], "<u4").astype(np.int64))
    symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
    symbols = symbols[ends[document - 1] if document else 0:ends[document]].astype(np.int64)
    until = np.cumsum(np.concatenate([np.ones(grammar.base, np.int64), grammar.lengths])[symbols])
    begin, stop = np.searchsorted(until, first, side="right"), np.searchsorted(until, last, side="left") + 1
    stack, ids = symbols[begin:stop][::-1].tolist(), []
    while stack:
        symbol = stack.pop()
        if symbol < grammar.base:
            ids.append(symbol)
        else:
            stack.extend(grammar.rules[symbol - grammar.base][::-1].tolist())
    skip = first - (int(until[begin - 1]) if begin else 0)
    return np.array(ids[skip:skip + last - first], "<u4")


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value;
    with ``digest`` their CRC-32 comes as ``ids_crc32`` instead.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    value, kind = ("ids_crc32", pa.int64()) if digest else ("ids", pa.binary())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(d, len(ids) // 4, zlib.crc32(ids) if digest else ids) for d, ids in _documents(row)]
                doc_ids, sizes, values = zip(*found, strict=True)
                starts = np.cumsum([row["shard_start"] + row["start_in_shard"], *sizes])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(values, kind)], names=["doc_id", "start", "n_tokens", value])

    return blocks.join(starts, "shard").mapInArrow(
        tidy(run), f"doc_id long, start long, n_tokens long, {value} {'long' if digest else 'binary'}")


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files, read them back, and return each document's place and checksum.

    The tokenizer ``byte_bpe_50k.json`` is taken from ``tokenizer_dir`` or the
    folder named by TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer)
    return read_token_files(spark, path, digest=True)
