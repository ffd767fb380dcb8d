"""Vectorised 64-bit hashes of the words of many texts and of runs of words.

Two different words or runs share a hash with a chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
#: Characters that are hashed at once.
GROUP = 1 << 20

WHITE = b"\t\n\x0b\x0c\r "
#: Byte kinds: 0 separates words. With WORDS a word is any run between ASCII white space; with
#: LETTERS runs of letters and digits are words and the rest separates; with MARKS runs of punctuation count as words too.
WORDS = np.array([bytes([b]) not in [WHITE[k:k + 1] for k in range(6)] for b in range(256)], np.uint8)
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
MARKS = np.where(LETTERS > 0, 1, 2 * WORDS).astype(np.uint8)
#: A-Z in lower case, every other byte as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SAME = np.arange(256, dtype=np.uint8)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        size = max(length, 2 * GROUP)
        for k, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_groups(texts: Iterable[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Text numbers and texts in groups of about GROUP characters; a longer text comes in parts, cut before a space."""
    group: list[tuple[int, str]] = []
    size = 0
    for row, text in enumerate(texts):
        at, length = 0, len(text) if text else 0
        while at < length:
            end = length
            if end - at > GROUP:
                end = text.rfind(" ", at + 1, at + GROUP)
                if end < 0:
                    end = text.find(" ", at + GROUP)
                if end < 0:
                    end = length
            group.append((row, text[at:end]))
            size += end - at
            at = end
            if size >= GROUP:
                yield group
                group, size = [], 0
    if group:
        yield group


def word_hashes(texts: Iterable[str | None], kinds: np.ndarray = WORDS,
                fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, in reading order. Null and empty texts have none."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for group in text_groups(texts):
        parts = [part.encode() for _, part in group]
        raw = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        kind = kinds[raw]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        starts, ends = np.append(0, edges), np.append(edges, len(raw))
        word = kind[starts] > 0
        starts, ends = starts[word], ends[word]
        power, inverse = _power_tables(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((fold[raw].astype(np.uint64) + np.uint64(1)) * power[:len(raw)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        begins = np.cumsum([0] + [len(part) + 1 for part in parts[:-1]])
        rows.append(np.array([row for row, _ in group])[np.searchsorted(begins, starts, "right") - 1])
    return np.concatenate(hashes), np.concatenate(rows)


def runs(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``n`` words within a text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0], rows[:0]
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= np.uint64(MULTIPLIER)
        out += hashes[k:k + count]
    inside = rows[n - 1:] == rows[:count]
    return mix(out[inside]), rows[:count][inside]
