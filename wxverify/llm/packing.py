"""Best-fit packing of documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wxverify.llm.encoding import SharedEncoder
from wxverify.llm.shared import text_slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item by best-fit decreasing.

    The leaves of a segment tree are the possible remaining capacities, and each node counts the
    open bins below it, so the tightest bin that still takes an item is found in logarithmic time.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def count(room: int, change: int) -> None:
        node = room + leaves
        while node:
            tree[node] += change
            node >>= 1

    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        node = need + leaves
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            target = open_bins[room].pop()
            count(room, -1)
        else:
            room, target, made = capacity, made, made + 1
        bins[item], offsets[item] = target, capacity - room
        if room > need:
            open_bins[room - need].append(target)
            count(room - need, 1)
    return bins, offsets


def document_pieces(docs: DataFrame, encoder: SharedEncoder, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and end id, cut into pieces of at most ``capacity``; only the first may be shorter."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc, ids in zip(part["doc_id"], encoder.get().encode(part["text"])):
                    ids += end
                    total = len(ids) // 4
                    stop, start, piece = (total - 1) % capacity + 1, 0, 0
                    while start < total:
                        rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                    {"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, encoder: SharedEncoder, capacity: int = 1024, end_id: int = 2,
                   docs_per_group: int = 200_000) -> DataFrame:
    """Packs all documents into sequences of ``capacity`` ids by best-fit decreasing.

    Pieces are dealt evenly into groups of about ``docs_per_group`` documents that are packed on
    their own; a group leaves a sequence or two part-filled, which is nothing beside its tens of
    thousands.  Only lengths and checksums are shuffled, never text or ids.

    One row per piece: its document, number, first id, length and checksum, and the sequence and
    offset where it lies.  A null or empty text is one piece with the end id alone.  Rows that
    repeat a document, or have no doc_id, are packed like any other.  Extra columns are ignored.
    """
    groups = -(-docs.count() // docs_per_group) or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            pieces = pd.concat(frames, ignore_index=True).sort_values(
                ["length", "ids_crc32", "doc_id", "piece"], ignore_index=True)
            bins, offsets = best_fit(pieces["length"].to_numpy(np.int64), capacity)
            first = TaskContext.get().partitionId() << 40
            yield pieces.assign(doc_id=pieces["doc_id"].astype("Int64"), sequence_id=bins + first, offset=offsets)

    return document_pieces(docs, encoder, capacity, end_id).repartition(groups).mapInPandas(pack, PACKED)
