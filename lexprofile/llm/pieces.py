"""SentencePiece BPE encoding and decoding of a text column.

Merging pairs by score gives the one sequence of pieces in which every two
neighbours are stable: merging their joined text again yields the same two.
So an encoding can be found from left to right: take the longest piece that an
Aho-Corasick automaton finds at a position and is stable after the piece
before it, else a shorter one, else go back one piece.  A position that had to
be given up is marked and never tried again, which keeps the search linear.

No piece joins letters with other characters or goes on after a word's end, so
runs of either are encoded one by one, and frequent ones only once per process.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
# A process remembers up to twice so many words, the latest ones, and so many pairs of pieces.
KNOWN_WORDS, KNOWN_PAIRS = 100_000, 200_000
# Longer words, such as encoded data or text without spaces, hardly come again and are not remembered.
LONGEST_KNOWN = 64
NEVER = float("-inf")
# Runs of letters and runs of other characters, each with the spaces before it.
LETTER, OTHER = r"[^\W\d_²]", f"(?:[^\\w{SPACE}]|[\\d_²])"
WORDS = re.compile(f"{SPACE}*{LETTER}+|{SPACE}*{OTHER}+|{SPACE}+")
CROSSING = f"{LETTER}[{SPACE}]|{OTHER}[{SPACE}]|{LETTER}{OTHER}|{OTHER}{LETTER}"
Piece = model_pb2.ModelProto.SentencePiece


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("pieces_one_by_one", _one_by_one)


class PieceCodec:
    """Encodes and decodes as the model file ``model`` (its bytes) says."""

    def __init__(self, model: bytes) -> None:
        proto = model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != model_pb2.TrainerSpec.BPE
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or not proto.trainer_spec.byte_fallback
        ):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        if any(p.type == Piece.USER_DEFINED for p in proto.pieces):
            raise ValueError("pieces defined by the user are not supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == Piece.NORMAL}
        if any(re.search(CROSSING, piece) for piece in self.ids):
            raise ValueError("pieces that join letters with other characters are not supported")
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == Piece.NORMAL}
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.byte_ids = [0] * 256
        self.surfaces = [p.piece.replace(SPACE, " ") for p in proto.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == Piece.BYTE:
                byte = int(p.piece[3:-1], 16)
                self.byte_ids[byte] = i
                self.surfaces[i] = bytes([byte]).decode("utf-8", "surrogateescape")
            elif p.type == Piece.CONTROL:
                self.surfaces[i] = ""
            elif p.type == Piece.UNKNOWN:
                self.surfaces[i] = proto.trainer_spec.unk_surface
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.stable: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a piece, or None if merging its text gives something else."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            best = joined.index(max(joined))
            if joined[best] == NEVER:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts at one end of a piece as it grows, each with the score of the merge that ends it."""
        if (piece, side) not in self.edges:
            parts, part, score = [], piece, NEVER
            while len(part) > 1 and (halves := self._halves(part)):
                parts.append((part, score))
                part, score = halves[side], self.scores[part]
            self.edges[piece, side] = [(part, score), *reversed(parts)] if len(part) == 1 else []
        return self.edges[piece, side]

    def _is_stable(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the same two again.

        Replays the merges next to the border in the order of their scores,
        the left one first of equals, and looks for one across it.  Without a
        left piece it tells whether merging gives the right one at all.
        """
        ends, starts = self._edge(left, 1) if left else [("", NEVER)], self._edge(right, 0)
        if not ends or not starts:
            return False
        i = j = 0
        while True:
            (end, left_score), (start, right_score) = ends[i], starts[j]
            across = self.scores.get(end + start, NEVER) if end else NEVER
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == NEVER:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def split(self, word: str) -> list[str]:
        """The pieces of one word; a character without a piece stands alone."""
        longest = [1] * len(word)
        for end, length in self.automaton.iter(word):
            longest[end - length + 1] = length
        stable, scores = self.stable, self.scores
        failed = bytearray(len(word) + 1)
        pieces = [""]
        start, end = 0, longest[0]
        while start < len(word):
            piece = word[start:end]
            if not failed[end] and (piece in scores or end == start + 1):
                pair = pieces[-1], piece
                fits = stable.get(pair)
                if fits is None:
                    if len(stable) >= KNOWN_PAIRS:
                        stable.clear()
                    fits = stable[pair] = self._is_stable(*pair)
                if fits:
                    pieces.append(piece)
                    start = end
                    end += longest[end] if end < len(word) else 0
                    continue
            end -= 1
            while end == start:
                failed[start] = 1
                end = start - 1
                start -= len(pieces.pop())
        return pieces[1:]

    def _packed(self, word: str) -> bytes:
        """The ids of one word as packed 32-bit numbers."""
        packed = self.known.get(word) or self.known_before.get(word)
        if packed is None:
            found: list[int] = []
            for piece in self.split(word):
                if piece in self.ids:
                    found.append(self.ids[piece])
                else:
                    found.extend(self.byte_ids[b] for b in piece.encode())
            packed = np.array(found, dtype=np.int32).tobytes()
        if len(word) > LONGEST_KNOWN:
            return packed
        if len(self.known) >= KNOWN_WORDS:
            self.known_before, self.known = self.known, {}
        self.known[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of the pieces of a text; none for an empty one."""
        if not text:
            return np.empty(0, dtype=np.int32)
        known, packed = self.known, self._packed
        words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([known.get(w) or packed(w) for w in words]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts before it.

        Bytes that are not valid UTF-8 each become U+FFFD.
        """
        text = "".join(map(self.surfaces.__getitem__, ids.tolist()))
        first = next((i for i in ids.tolist() if self.surfaces[i]), None)
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "pieces_one_by_one")
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The bytes of a tokenizer model file on the machine that builds the query."""
    with open(path, "rb") as file:
        return file.read()


def _encode(codec: PieceCodec, texts: pa.Array) -> pa.ListArray:
    ids = [codec.encode(text.as_py()) for text in texts]
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([np.empty(0, np.int32), *ids]))


def _decode(codec: PieceCodec, sequences: pa.ListArray) -> pa.Array:
    ids, ends = sequences.values.to_numpy(zero_copy_only=False), sequences.offsets.to_numpy()
    return pa.array((codec.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)), pa.string())


def encoded(spark: SparkSession, text: Column | str, model: bytes) -> Column:
    """Array of piece ids of a text; empty for null or empty text."""
    shared = spark.sparkContext.broadcast(model)
    column = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(_codec(shared.value), texts)

    return encode(F.coalesce(column, F.lit("")))


def decoded(spark: SparkSession, ids: Column | str, model: bytes) -> Column:
    """The text of an array of piece ids; empty for null and for no ids."""
    shared = spark.sparkContext.broadcast(model)
    column = F.col(ids) if isinstance(ids, str) else ids

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return _decode(_codec(shared.value), sequences)

    return decode(F.coalesce(column, F.array().cast("array<int>")))


def encoded_and_decoded(spark: SparkSession, text: Column | str, model: bytes) -> Column:
    """Struct of a text's piece ``ids`` and the text ``decoded`` from them, made by one Python process.

    Null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(model)
    column = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids = _encode(codec, texts)
        return pa.StructArray.from_arrays([ids, _decode(codec, ids)], ["ids", "decoded"])

    return both(F.coalesce(column, F.lit("")))
