"""Finds benchmark passages in documents, edited ones too, by q-gram counts and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.llm.hashing import LETTERS, LOWER, MULTIPLIER, mix
from wxverify.llm.shared import saved, unused_name, with_scores

LEAKS = "leaks: array<struct<item_id: long, begin: int, end: int, edits: int>>"
#: Text that is hashed at once.
STRETCH = 1 << 20
#: Between two texts; no passage holds it.
BARRIER = 0


def plain(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text's bytes in lower case, with one space for whatever lies between words, and their places."""
    raw = np.frombuffer(data, np.uint8).copy()
    accented = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)
    raw[1:][accented] += 0x20  # the second byte of an accented Latin capital
    letter = LETTERS[raw] > 0
    keep = letter | (raw == BARRIER)
    keep[1:] |= letter[:-1]
    at = np.flatnonzero(keep)
    return np.where(letter, LOWER[raw], np.where(raw == BARRIER, BARRIER, 32))[at].astype(np.uint8), at


def gram_hashes(text: np.ndarray, q: int) -> np.ndarray:
    count = max(0, len(text) - q + 1)
    out = np.zeros(count, np.uint64)
    for k in range(q):
        out *= np.uint64(MULTIPLIER)
        out += text[k:k + count]
    return mix(out)


def hashes_at(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on."""
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out *= np.uint64(MULTIPLIER)
        out += text[at + k]
    return mix(out)


class ShortPassages:
    """Passages too short for q-gram counts, by length and hash; they are found word for word."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in {len(t) for _, t in items}:
            own = [(k, hashes_at(t, np.zeros(1, np.int64), length)[0]) for k, t in items if len(t) == length]
            hashes = np.array([h for _, h in own], np.uint64)
            order = np.argsort(hashes, kind="stable")
            self.by_length[length] = hashes[order], np.array([k for k, _ in own], np.int64)[order]

    def hits(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """Item, begin and end of every passage between word borders; of overlapping ones of an item the first."""
        gap = (text == 32) | (text == BARRIER)
        starts = np.append(0, np.flatnonzero(gap[:-1]) + 1)
        found = []
        for length, (hashes, ids) in self.by_length.items():
            at = starts[starts + length < len(text)]
            at = at[gap[at + length]]
            own = hashes_at(text, at, length)
            low, high = (np.searchsorted(hashes, own, side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low).tolist():
                found += [(item, int(at[k]), int(at[k]) + length) for item in ids[low[k]:high[k]].tolist()]
        kept: list[tuple[int, int, int]] = []
        for x in sorted(set(found)):
            if not kept or kept[-1][0] != x[0] or kept[-1][2] <= x[1]:
                kept.append(x)
        return kept


@dataclass
class PassageIndex:
    """The q-grams of all passages, sorted, with a small table that turns most foreign q-grams away.

    A passage of m characters may be found with up to ``rate`` * m edits.  Each edit spoils at most q
    of its m - q + 1 q-grams, so a region with e edits still shares m + 1 - q (e + 1) of them, all on
    diagonals at most e apart.
    """

    ids: list[int]
    texts: list[np.ndarray]
    q: int
    rate: float
    edits: np.ndarray = field(init=False)

    def __post_init__(self):
        size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (size * self.rate).astype(np.int64)
        self.least = size + 1 - self.q * (self.edits + 1)
        grams = [gram_hashes(t, self.q) for t in self.texts]
        flat = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[(self.grams >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal (place in the text less place in the passage) of every shared q-gram."""
        passages, diagonals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start in range(0, len(text), STRETCH):
            grams = gram_hashes(text[start:start + STRETCH + self.q - 1], self.q)
            at = np.flatnonzero(self.known[(grams >> np.uint64(44)).astype(np.int64)])
            low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
            times = high - low
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            passages.append(self.passage[entry])
            diagonals.append(np.repeat(at + start, times) - self.place[entry])
        return np.concatenate(passages), np.concatenate(diagonals)

    def regions(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passage and first diagonal of the bands that share enough q-grams.

        Bands are 2 (e + 1) diagonals wide and start every e + 1, so any e + 1 neighbours lie in one.
        """
        passage, diagonal = self.hits(text)
        step = self.edits[passage] + 1
        span = 2 * len(text) + 4
        own = passage * span + diagonal // step + len(text)
        keys, counts = np.unique(np.append(own, own - 1), return_counts=True)
        passage = keys // span
        enough = counts >= self.least[passage]
        passage, band = passage[enough], (keys % span - len(text))[enough]
        return passage, band * (self.edits[passage] + 1)

    def align(self, text: np.ndarray, passage: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and edits of the best alignment of a whole passage near each ``first`` diagonal.

        Only diagonals within e of a band are filled in.  Each cell holds edits * unit + start, so the
        smallest cell also tells where its alignment starts.  To take in a BARRIER costs more than all edits
        allowed, so an alignment stays within one text.
        """
        wanted, edits = self.texts[passage], int(self.edits[passage])
        width = 4 * edits + 3
        unit = 2 * width
        wall = unit * (edits + 1)
        begin = first - edits
        cells = np.tile(np.arange(width), (len(first), 1))
        inside = begin[:, None] + np.arange(width)
        for k, letter in enumerate(wanted.tolist()):
            at = inside + k
            found = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], BARRIER)
            across = np.where(found == BARRIER, wall, unit)
            step = cells + np.where(found == letter, 0, across)
            across = across.cumsum(axis=1)
            step[:, :-1] = np.minimum(step[:, :-1], cells[:, 1:] + unit)
            cells = np.minimum.accumulate(step - across, axis=1) + across
        best = cells.argmin(axis=1)
        value = cells[np.arange(len(first)), best]
        return begin + value % unit, begin + len(wanted) + best, value // unit

    def found(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Item, begin, end and edits of every region that holds a whole passage within its edits."""
        passages, diagonals = self.regions(text)
        for passage in np.unique(passages).tolist():
            first = diagonals[passages == passage]
            for low in range(0, len(first), 1000):
                aligned = set(zip(*(x.tolist() for x in self.align(text, passage, first[low:low + 1000]))))
                yield from ((self.ids[passage], *x) for x in sorted(aligned) if x[2] <= self.edits[passage])


class Benchmark:
    """All passages, grouped by the length of the q-grams that find them.

    A passage of m characters with e edits still shares a q-gram where q (e + 1) <= m, so short passages get
    shorter q-grams.  Those too short for any edit are found word for word.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], q: int, rate: float):
        groups: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, text in items:
            edits = int(len(text) * rate)
            length = 0 if not edits and len(text) < 2 * q else min(q, len(text) // (edits + 1))
            groups.setdefault(length, []).append((item, text))
        self.short = ShortPassages(groups.pop(0, []))
        self.long = [PassageIndex([k for k, _ in own], [t for _, t in own], length, rate) for length, own in groups.items()]

    def leaks(self, texts: pd.Series) -> list[list[tuple[int, int, int, int]]]:
        """Item, begin, end and edits of every region of every text that holds a whole passage."""
        parts = [(t or "").replace("\0", " ").encode() for t in texts]
        text, at = plain(b"\0".join(parts) + b"\0")
        starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in parts]
        for index in self.long:
            for item, begin, end, edits in index.found(text):
                a, b = int(at[max(0, begin)]), int(at[min(end, len(at)) - 1]) + 1
                row = int(np.searchsorted(starts, a, "right")) - 1
                chars = lambda stop: len(parts[row][:stop - starts[row]].decode(errors="ignore"))
                out[row].append((item, chars(a), chars(b), edits))
        out = [_distinct(own) for own in out]
        if short := self.short.by_length and self.short.hits(text):
            item, begin, end = np.array(short, np.int64).T
            a, b = at[begin], at[end - 1] + 1
            row = np.searchsorted(starts, a, "right") - 1
            chars = np.append(0, np.cumsum(np.frombuffer(b"\0".join(parts) + b"\0", np.uint8) & 0xC0 != 0x80))
            for k, own, x, y in zip(row.tolist(), item.tolist(), (chars[a] - chars[starts[row]]).tolist(),
                                    (chars[b] - chars[starts[row]]).tolist()):
                out[k].append((own, x, y, 0))
            out = [sorted(own, key=lambda r: (r[1], r[0])) for own in out]
        return out


def _distinct(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """One region, the one with the fewest edits, where regions of the same passage overlap."""
    kept: list[tuple[int, int, int, int]] = []
    for x in sorted(set(found), key=lambda r: (r[0], r[3], r[1])):
        if all(x[0] != y[0] or x[2] <= y[1] or x[1] >= y[2] for y in kept):
            kept.append(x)
    return sorted(kept, key=lambda r: (r[1], r[0]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, q: int = 10, rate: float = 0.08,
               chars_per_block: int = 4_000_000) -> DataFrame:
    """``docs`` with ``leaks``: the regions of each whole text that hold a benchmark passage.

    Case, punctuation and spacing do not count; besides, a passage may have edits in up to ``rate`` of
    its characters.  Passages too short for one edit are found between word borders.
    Null passages and those without a letter are ignored.
    The benchmark is broadcast in blocks of about ``chars_per_block`` characters, however long it is; the result of
    each block is saved before the next, so that a worker holds one block at a time.
    Null and empty texts have no leaks.  Repeated rows and passages are all reported.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // chars_per_block + 1
    out, before = docs, unused_name(docs, "before")
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = [(r["item_id"], plain(r["text"].replace("\0", " ").strip().encode())[0]) for r in rows if r["text"]]
        items = [(k, t[:-1] if t[-1] == 32 else t) for k, t in items if len(t)]
        index = docs.sparkSession.sparkContext.broadcast(Benchmark(items, q, rate))
        found = with_scores(out, lambda texts, own=index: pd.DataFrame({"leaks": own.value.leaks(texts)}), LEAKS)
        out = found if not block else found.withColumn("leaks", F.concat(before, "leaks")).drop(before)
        if block + 1 < blocks:
            out = saved(docs.sparkSession, out.withColumnRenamed("leaks", before), "benchmark-block")
    return out
