"""SentencePiece BPE ids of whole texts, and the texts that ids stand for.

The encoding of a text ends with one certain piece, and so does that of each of its prefixes.  An automaton
finds the pieces that end at a position; the one that fits behind the last piece of the prefix before it is
the last piece of this prefix.  Two pieces fit if merging their joined characters gives the two again.
With that table the ids are read from the end of the text to its start, in time that grows with its length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.llm.shared import with_scores

SPACE = "▁"
NEVER = float("inf")
LETTER, SIGN = r"[^\W\d_²³¹]", rf"(?:[^\w{SPACE}]|[\d_²³¹])"
#: Spaces with the run of letters or of other signs behind them; common models have no piece that reaches beyond.
WORD = re.compile(rf"{SPACE}*(?:{LETTER}+|{SIGN}+)|{SPACE}+")


class PieceEncoder:
    """Encodes and decodes texts as the library does with the same model.

    At most ``keep`` words and as many pairs of pieces are remembered; beyond that the memory starts anew.
    """

    def __init__(self, model: bytes, keep: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.cost = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.splits = all(len(WORD.findall(piece)) == 1 for piece in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.keep = keep
        self.words: dict[str, bytes] = {}
        self.behind: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        self.grown: dict[str, tuple | None] = {}

    def growth(self, piece: str) -> tuple[list, list, list] | None:
        """How ``piece`` grows from its characters: each merge's cost, and its first and last part after each.

        None for a piece that merging never gives.
        """
        if piece not in self.grown:
            parts, costs, first, last = list(piece), [], [piece[0]], [piece[-1]]
            while len(parts) > 1:
                least, i = min((self.cost.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if least == NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                costs.append(least)
                first.append(parts[0])
                last.append(parts[-1])
            self.grown[piece] = (costs + [NEVER], first, last) if len(parts) == 1 else None
        return self.grown[piece]

    def fits(self, before: str, piece: str) -> bool:
        """Whether an encoding can hold ``piece`` right behind ``before`` ('' at the start of a word).

        Both grow by their own merges, cheapest first and the left one among equals.  They fit if their parts at
        the border never merge before that.
        """
        left, right = self.growth(before) if before else None, self.growth(piece)
        fits = right is not None
        i = j = 0
        while fits and before:
            step, other, across = left[0][i], right[0][j], self.cost.get(left[2][i] + right[1][j], NEVER)
            if across < step and across <= other:
                fits = False
            elif step == other == NEVER:
                break
            elif step <= other:
                i += 1
            else:
                j += 1
        if self.pairs > self.keep:
            self.behind.clear()
            self.pairs = 0
        self.pairs += 1
        self.behind.setdefault(before, {})[piece] = fits
        return fits

    def last_pieces(self, word: str) -> list[str]:
        """For each prefix of ``word``, the last piece of its encoding ('' for the empty prefix)."""
        last, solved, none = [""] * (len(word) + 1), -1, {}
        for end, (piece, size) in self.automaton.iter(word):
            if end != solved:
                start = end + 1 - size
                before = last[start]
                if start and not before:
                    before = last[start] = word[start - 1]  # no piece ends there: the character stands alone
                fits = self.behind.get(before, none).get(piece)
                if fits or fits is None and self.fits(before, piece):
                    last[end + 1] = piece
                    solved = end
        return last

    def word_ids(self, word: str) -> bytes:
        last, end, found = self.last_pieces(word), len(word), []
        while end:
            piece = last[end] or word[end - 1]
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        found.reverse()
        return array("i", found).tobytes()

    def encode(self, text: str | None, end: bool = True) -> np.ndarray:
        """The ids of a whole text (null: empty), with the end id behind them unless ``end`` is false."""
        plain = self.library.normalize(text or "")
        words = WORD.findall(plain) if self.splits else [plain]
        if len(self.words) > self.keep:
            self.words.clear()
        parts = list(map(self.words.get, words))
        if None in parts:
            for i, word in enumerate(words):
                if parts[i] is None:
                    parts[i] = self.words[word] = self.words.get(word) or self.word_ids(word)
        if end:
            parts.append(array("i", [self.library.eos_id()]).tobytes())
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return self.library.decode(np.asarray(ids).tolist())


_encoders: dict[int, PieceEncoder] = {}


class SharedPieces:
    """Ships a model file's content to the workers; each worker builds one encoder and keeps it."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self.key = zlib.crc32(model)
        self.model = spark.sparkContext.broadcast(model)

    def get(self) -> PieceEncoder:
        if self.key not in _encoders:
            _encoders[self.key] = PieceEncoder(self.model.value)
        return _encoders[self.key]


def from_pieces(docs: DataFrame, pieces: SharedPieces, find: Callable[[PieceEncoder, np.ndarray], tuple], kind: str) -> DataFrame:
    """``docs`` with the columns ``kind`` ("name: type; ..."), which ``find`` makes of the ids of each whole text.

    The ids end with the end id, which a null or empty text has alone.  They stay in the task, so that only what is
    made of them takes room.  Columns of these names are replaced; rows keep their order, repeats and other columns.
    """
    names = [c.split(":")[0].strip() for c in kind.split(";")]

    def score(texts: pd.Series) -> pd.DataFrame:
        encoder = pieces.get()
        return pd.DataFrame([find(encoder, encoder.encode(t)) for t in texts], columns=names)

    return with_scores(docs, score, kind)


def encode_pieces(docs: DataFrame, pieces: SharedPieces) -> DataFrame:
    """``docs`` with ``ids``, as ``from_pieces`` finds them."""
    return from_pieces(docs, pieces, lambda encoder, ids: (ids,), "ids: array<int>")


def decode_pieces(encoded: DataFrame, pieces: SharedPieces) -> DataFrame:
    """``encoded`` with ``decoded``, the text that each row's ``ids`` stand for (null ids: null)."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = pieces.get()
        for rows in batches:
            yield pd.Series([None if r is None else encoder.decode(r) for r in rows], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))
