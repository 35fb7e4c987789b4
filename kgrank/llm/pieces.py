"""Texts to SentencePiece ids and back, with the ids that the sentencepiece library gives.

A byte-pair model joins neighbouring pieces, best score first and leftmost among equals.
What it gives for a text has one property that makes a single pass enough: every prefix of
the text ends in one piece only, and a piece can follow another exactly if joining the two
pieces' characters alone would leave the border between them.  So an automaton lists the
pieces that end at each character, the one that fits the prefix before it goes into a table
of last pieces, and the ids are read off backwards from the text's end.

The model's own pieces tell where a text can be cut into words that no piece crosses.  Each
distinct word of a task is encoded once, as long as it is remembered.  Time grows with a text's length,
whatever it holds.

Defined results: null and empty texts give the end id alone and decode to an empty text.
Characters that the model lacks become the ids of their UTF-8 bytes, or its unknown id.
Repeated rows are encoded each.  A column that has a result's name already is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

#: The sign that a model's pieces use for a space.
SPACE = "▁"
#: Words and piece pairs that a task remembers.
KNOWN_WORDS, KNOWN_PAIRS = 1 << 18, 1 << 20
#: Longer words are not remembered.
LONG_WORD = 64


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text where no piece reaches across: before spaces, and around the largest set of
    characters, mostly letters, that share pieces with each other and with no other characters."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        word = piece.lstrip(SPACE)
        if SPACE in word:
            return re.compile("(?s:.+)")
        joined = set(word).union(*(groups.get(c, ()) for c in word))
        groups |= dict.fromkeys(joined, joined)
    largest = "".join(map(re.escape, sorted(max(groups.values(), key=len, default={"a"}))))
    return re.compile(f"{SPACE}*+[{largest}]+|{SPACE}*+[^{SPACE}{largest}]+|{SPACE}+")


class Encoder:
    """The prefix table of one byte-pair model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        lib = self.library
        special = (lib.is_control, lib.is_unknown, lib.is_byte, lib.is_unused)
        ids = {lib.id_to_piece(k): k for k in range(len(lib)) if not any(is_one(k) for is_one in special)}
        self.score = {piece: lib.get_score(k) for piece, k in ids.items()}
        chars = {c for piece in ids for c in piece}  # a lone one may lack an id and still be joined
        self.pieces = [*ids, *sorted(chars - set(ids))]
        self.out = [(ids[p],) if p in ids else self._fallback(p) for p in self.pieces]
        self.size = [len(p) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for k, piece in enumerate(self.pieces):
            if self._joined(piece) == [len(piece)]:  # others never come about
                self.automaton.add_word(piece, k)
        self.automaton.make_automaton()
        self.words = _word_pattern(ids)
        self.fits: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _fallback(self, char: str) -> tuple[int, ...]:
        lib = self.library
        found = [lib.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()]
        return tuple(found) if all(map(lib.is_byte, found)) else (lib.unk_id(),)

    def _joined(self, text: str) -> list[int]:
        """Where the pieces of a short text end, by joining its characters step by step."""
        ends, score = list(range(len(text) + 1)), self.score
        while True:
            best, at = None, 0
            for k in range(len(ends) - 2):
                found = score.get(text[ends[k]:ends[k + 2]])
                if found is not None and (best is None or found > best):
                    best, at = found, k
            if best is None:
                return ends[1:]
            del ends[at + 1]

    def _fit(self, left: int, right: int) -> bool:
        """Whether the piece ``right`` may follow the piece ``left``."""
        if len(self.fits) >= KNOWN_PAIRS:
            self.fits.clear()
        a, b = self.pieces[left], self.pieces[right]
        found = self.fits[left * len(self.pieces) + right] = self._joined(a + b) == [len(a), len(a + b)]
        return found

    def _word(self, word: str) -> tuple[int, ...]:
        size, fits, count = self.size, self.fits, len(self.pieces)
        last = [-1] * len(word)  # the last piece of each prefix; -1 for a character of no piece
        for end, piece in self.automaton.iter(word):
            before = end - size[piece]
            if last[end] < 0:
                left = last[before] if before >= 0 else -1
                if left < 0 or (fit := fits.get(left * count + piece)) or (fit is None and self._fit(left, piece)):
                    last[end] = piece
        found, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            found.append(self.out[piece] if piece >= 0 else self._fallback(word[at]))
            at -= size[piece] if piece >= 0 else 1
        return tuple(k for ids in reversed(found) for k in ids)

    def encode(self, text: str | None) -> list[int]:
        """The text's ids, without an end id."""
        found: list[int] = []
        known = self.known
        for word in self.words.findall(self.library.normalize(text or "")):
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= LONG_WORD:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    known[word] = ids
            found += ids
        return found


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _replaced(df: DataFrame, column: str, name: str, kind: DataType, convert) -> DataFrame:
    """``df`` with ``name``, made by ``convert`` from batches of ``column``, in that column's place."""
    kept = [c for c in df.columns if c not in (column, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = convert()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {name: change(batch.column(column))})

    schema = StructType([df.schema[c] for c in kept]).add(name, kind)
    return df.select(*kept, column).mapInArrow(run, schema)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text, and an end id, in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert():
        coder = Encoder(shared.value)
        end = coder.library.eos_id()
        return lambda texts: pa.array([[*coder.encode(x.as_py()), end] for x in texts], pa.list_(pa.int32()))

    return _replaced(docs, text_col, name, ArrayType(IntegerType()), convert)


def decode(rows: DataFrame, model: bytes, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """``rows`` with the text that each list of ids stands for in place of the ids."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def convert():
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=shared.value)
        return lambda lists: pa.array(
            [library.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in lists], pa.string())

    return _replaced(rows, ids_col, name, StringType(), convert)
