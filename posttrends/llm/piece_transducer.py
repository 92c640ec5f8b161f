"""SentencePiece encoding and decoding as a shortest path through a transducer.

The model file is compiled into a weighted transducer that reads text and
writes piece ids. The pieces form its states and arcs, character by character.
The normaliser, which turns every space into a mark, is composed with them at
once, so arcs read the space itself. A character without a piece has an arc of
its own that writes its bytes. Composed with a text, the transducer has one path
per way to cut the text into pieces. The path of least weight in the tropical
semiring (weights add along a path, the minimum is taken over paths) is the
encoding.

Summed scores alone cannot express the order in which a merge-trained model
joins pieces. States therefore remember the last piece, and the arc to the next
one weighs infinity unless merging their joint text would leave exactly these
two. Sequences in which all neighbours agree are the model's own encodings, so
of all paths to a position one at most stays finite.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from posttrends.llm.batches import add_text_columns, held_by_worker
from posttrends.sources.tables import table_path

MARK = "▁"
_WORD = re.compile(" +[^ ]*")
_CACHED_WORDS = 700_000
_CACHED_PAIRS = 1_000_000
# Characters that a rewriting normaliser would change.
_PROBE = "ﬁ ①  a　b"


class PieceTransducer:
    """Encodes and decodes texts with a merge-trained SentencePiece model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize(_PROBE) != MARK + _PROBE.replace(" ", MARK):
            raise ValueError("only models that keep characters as they are and mark spaces are supported")
        ids = range(model.vocab_size())
        self.spelled = [b""] * len(ids)
        self.byte_ids: dict[int, int] = {}
        # What a piece writes and weighs; pieces are written as they are read, with spaces for marks.
        self.writes: dict[str, tuple[int, ...]] = {}
        self.weight: dict[str, float] = {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.spelled[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                read = piece.replace(MARK, " ")
                self.writes[read], self.weight[read] = (i,), -model.get_score(i)
                self.spelled[i] = read.encode()
        if any(" " in piece.lstrip(" ") for piece in self.writes):
            raise ValueError("only models whose pieces start at a space, if they hold one, are supported")
        # The arcs of each state by the character they read; a state that ends a piece holds it under the empty string.
        self.start: dict = {}
        for piece in self.writes:
            state = self.start
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        self.words: dict[str, bytes] = {}
        # Weight of the arc from a last piece to the next one.
        self.steps: dict[str, dict[str, float]] = {}
        self.pairs = 0
        self.merges: dict[str, list[tuple[float, str, str]] | None] = {}

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece, in order: weight, and the first and last part after it.

        They end with a sentinel of infinite weight; None if merging does not
        end with the whole piece.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            joined = [self.weight.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(joined)
            if least == np.inf:
                return None
            at = joined.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            steps.append((least, parts[0], parts[-1]))
        return [*steps, (np.inf, piece, piece)]

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        if piece not in self.merges:
            self.merges[piece] = self._merges(piece)
        return self.merges[piece]

    def _agree(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces ends with exactly these two.

        Each side merges as it would alone, the least weight first, until a
        merge across the border would come before the next one of either side.
        """
        ours, theirs = self._history(left), self._history(right)
        if ours is None or theirs is None:
            return False
        if not left:
            return True
        i = j = 0
        last, first = left[-1], right[0]
        across = self.weight.get(last + first, np.inf)
        while True:
            (next_left, _, then_last), (next_right, then_first, _) = ours[i], theirs[j]
            if next_left <= across and next_left <= next_right and next_left < np.inf:
                i += 1
                if then_last == last:
                    continue
                last = then_last
            elif across <= next_right:
                return across == np.inf
            else:
                j += 1
                if then_first == first:
                    continue
                first = then_first
            across = self.weight.get(last + first, np.inf)

    def _byte_arc(self, character: str) -> str:
        """Add the arc that spells a character without a piece in bytes."""
        ids = tuple(self.byte_ids[b] for b in character.encode())
        self.writes[character] = ids
        self.start.setdefault(character, {})[""] = character
        return character

    def _step(self, last: str, piece: str) -> float:
        self.pairs += 1
        # Byte arcs are no merges, so they have no weight of their own.
        return self.weight.get(piece, 0.0) if self._agree(last, piece) else np.inf

    def _shortest_path(self, word: str) -> list[str]:
        """The pieces on the path of least weight that reads ``word``.

        Weights are settled from left to right: every arc from a position
        leads to a later one. ``last`` holds the final piece of the best path
        to each position; no other piece has a finite path there.
        """
        if self.pairs > _CACHED_PAIRS:
            self.steps, self.pairs = {}, 0
        size, start = len(word), self.start
        total = [0.0] + [np.inf] * size
        last = [""] * (size + 1)
        for begin in range(size):
            so_far = total[begin]
            if so_far == np.inf:
                continue
            before = last[begin]
            steps = self.steps.get(before)
            if steps is None:
                steps = self.steps[before] = {}
            if "" not in start.get(word[begin], ()):
                self._byte_arc(word[begin])
            state, end = start, begin
            while end < size and (state := state.get(word[end])) is not None:
                end += 1
                piece = state.get("")
                if piece is not None:
                    weight = steps.get(piece)
                    if weight is None:
                        weight = steps[piece] = self._step(before, piece)
                    if so_far + weight < total[end]:
                        total[end], last[end] = so_far + weight, piece
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _encode_word(self, word: str) -> bytes:
        return array("i", [i for piece in self._shortest_path(word) for i in self.writes[piece]]).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids as little-endian 32-bit integers; none for an empty text.

        No piece reaches over the start of a run of spaces, so words are
        encoded one by one and frequent ones are remembered.
        """
        if not text:
            return b""
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " ":
            words = [word[1:] for word in _WORD.findall(" " + text)]
        else:
            words = text.split(" ")
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > _CACHED_WORDS:
            self.words, new = {}, set(words)
        for word in new:
            self.words[word] = self._encode_word(" " + word)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids as given by ``encode``; a mark in the text comes back as a space."""
        spelled = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return spelled.decode("utf-8", "replace")[1:]


def _encoder(model_file: str) -> Callable[[], Callable[[list], list]]:
    def make() -> Callable[[list], list]:
        transducer = held_by_worker(PieceTransducer, model_file)

        def encode(texts: list) -> list:
            ids, restored = [], []
            for text in texts:
                text = (text or b"").decode("utf-8", "replace")
                ids.append(transducer.encode(text))
                restored.append(transducer.decode(ids[-1]) == text)
            counts = [len(i) // 4 for i in ids]
            offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            return [pa.ListArray.from_arrays(offsets, values), counts, restored]

        return encode

    return make


def with_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``restored`` (whether decoding gives the text back).

    A text that is null or empty has no pieces.
    """
    fields = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType()),
              T.StructField("restored", T.BooleanType())]
    return add_text_columns(docs, text_col, fields, _encoder(model_file))


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the SentencePiece model in ``tokenizer_dir`` or the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_pieces(docs, piece_model(tokenizer_dir)).select("doc_id", "n_pieces", "restored", "piece_ids")
