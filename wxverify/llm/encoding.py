"""Byte-level BPE ids of whole texts.

Natural text repeats its words, so each worker keeps the ids of the words it has met and asks
the tokenizer only for new ones.  The texts are cut where byte-level BPE never joins characters:
before white space that follows another character, and after a run of letters and digits that
no letter, digit, underscore or apostrophe follows.  Neither cut falls inside a special token such as
``<|endoftext|>``, so one that stands in a text gets its own id, as from the tokenizer itself.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import SparkSession

WORD = re.compile(r"\s*(?:[^\W_]+(?![\w'])|\S+)|\s+")
#: Characters that Python takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, and adds no special tokens of its own.

    At most ``keep`` words are remembered; beyond that the memory starts anew.
    """

    def __init__(self, definition: str, keep: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.keep = keep
        self.known: dict[str, bytes] = {}

    def _ask(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null or empty text has none."""
        texts = [t or "" for t in texts]
        words = [[t] if any(c in t for c in SEPARATORS) else WORD.findall(t) if t else [] for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > self.keep:
            self.known.clear()
            new = set().union(*words)
        if new:
            new = list(new)
            self.known.update(zip(new, self._ask(new)))
        ids = self.known.__getitem__
        return [b"".join(map(ids, w)) for w in words]


_encoders: dict[int, TextEncoder] = {}


class SharedEncoder:
    """Ships a tokenizer file's content to the workers; each worker builds one encoder and keeps it."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self.key = zlib.crc32(definition.encode())
        self.definition = spark.sparkContext.broadcast(definition)

    def get(self) -> TextEncoder:
        if self.key not in _encoders:
            _encoders[self.key] = TextEncoder(self.definition.value)
        return _encoders[self.key]

    def __getstate__(self):
        return {"key": self.key, "definition": self.definition}


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
