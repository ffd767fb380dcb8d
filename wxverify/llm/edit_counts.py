"""Token counts that follow edits without encoding a whole text again."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wxverify.llm.encoding import SharedEncoder, TextEncoder
from wxverify.llm.shared import text_slices

#: White space after another character: tokens never reach across it.
BORDER = re.compile(r"(?<=\S)[ \n]")
#: E-mail addresses, IPv4 addresses and long secrets, with what replaces them.
PERSONAL = [(re.compile(r"[\w.+-]+@[\w-]+\.[\w.]*\w"), "<EMAIL>"), (re.compile(r"\b\d{1,3}(?:\.\d{1,3}){3}\b"), "<IP>"),
            (re.compile(r"\b(?=\w*\d)(?=\w*[A-Za-z])\w{20,}\b"), "<SECRET>")]
COUNTS = "doc_id long, n_tokens long, n_tokens_edited long, n_edits long, chars_encoded_again long"


class CountTree:
    """A text's leaves with their characters and tokens, summed in a segment tree."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves = leaves
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + len(leaves)] = np.array(
            [[len(x), n] for x, n in zip(leaves, tokens)], np.int64).reshape(-1, 2)
        low = self.size
        while low > 1:
            self.sums[low // 2:low] = self.sums[low:2 * low].reshape(-1, 2, 2).sum(axis=1)
            low //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it; the text's end is in its last leaf."""
        if position >= self.sums[1, 0]:
            last = max([k for k, x in enumerate(self.leaves) if x], default=0)
            return last, len(self.leaves[last])
        node = 1
        while node < self.size:
            node *= 2
            if position >= self.sums[node, 0]:
                position -= int(self.sums[node, 0])
                node += 1
        return node - self.size, position

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        change = np.array([len(text), tokens]) - self.sums[self.size + leaf]
        node = self.size + leaf
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, end: int, text: str, count: Callable[[str], int]) -> int:
        """Replaces characters ``start`` to ``end`` and returns how many characters were encoded again.

        The touched leaves become one.  A neighbour joins them while tokens could reach across the
        border, which they cannot where white space follows another character.
        """
        if not self.leaves:
            self.__init__([text], [count(text)])
            return len(text)
        (first, head), (last, tail) = self.leaf_at(start), self.leaf_at(end)
        new = self.leaves[first][:head] + text + self.leaves[last][tail:]
        safe = lambda left, right: bool(left and right) and not left[-1].isspace() and right[0] in " \n"
        before = lambda: next((k for k in range(first - 1, -1, -1) if self.leaves[k]), None)
        after = lambda: next((k for k in range(last + 1, len(self.leaves)) if self.leaves[k]), None)
        while (k := before()) is not None and not safe(self.leaves[k], new):
            first, new = k, self.leaves[k] + new
        while (k := after()) is not None and not safe(new, self.leaves[k]):
            last, new = k, new + self.leaves[k]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, new, count(new) if new else 0)
        return len(new)


def count_trees(texts: Iterable[str | None], encoder: TextEncoder) -> list[CountTree]:
    """A tree for each text; a null or empty text has no leaves."""
    leaves = [split_leaves(t or "") for t in texts]
    tokens = iter([len(x) // 4 for x in encoder.encode([leaf for own in leaves for leaf in own])])
    return [CountTree(own, [next(tokens) for _ in own]) for own in leaves]


def split_leaves(text: str) -> list[str]:
    """Cuts a text where white space follows another character, at least 200 characters apart."""
    leaves, at = [], 0
    while at < len(text):
        cut = BORDER.search(text, at + 200)
        end = cut.start() if cut else len(text)
        leaves.append(text[at:end])
        at = end
    return leaves


def redactions(text: str) -> list[tuple[int, int, str]]:
    """Spans of personal data and secrets with their replacements, in order and without overlaps."""
    found = sorted((m.start(), -m.end(), new) for pattern, new in PERSONAL for m in pattern.finditer(text))
    out: list[tuple[int, int, str]] = []
    for start, end, new in found:
        if not out or start >= out[-1][1]:
            out.append((start, -end, new))
    return out


def counts_after_edits(docs: DataFrame, encoder: SharedEncoder,
                       edits: Callable[[str], list[tuple[int, int, str]]] = redactions) -> DataFrame:
    """Tokens of every whole text before and after its edits, encoding only what the edits touch.

    One row per input row: its tokens, its tokens once edited, the number of edits and the characters
    encoded again.  Null and empty texts count 0.  Repeated rows and rows without a doc_id are counted too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder.get()
        one = lambda text: len(own.encode([text])[0]) // 4
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc, text, tree in zip(part["doc_id"], part["text"], count_trees(part["text"], own)):
                    before, again, spans = tree.tokens, 0, edits(text) if text else []
                    for start, end, new in reversed(spans):  # from the end, so that earlier spans keep their places
                        again += tree.replace(start, end, new, one)
                    rows.append((doc, before, tree.tokens, len(spans), again))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in COUNTS.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(count, COUNTS)
