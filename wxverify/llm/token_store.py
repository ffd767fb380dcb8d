"""Token-id files with constant-time access by document key.

A shard is one file: a JSON header, the index, then the raw ids of its documents one after the
other, in ascending key order.  The index is a minimal perfect hash of the shard's keys: every key
has a slot of its own, which holds a fingerprint (to refuse foreign keys) and the key's record.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxverify.llm.encoding import SharedEncoder
from wxverify.llm.hashing import mix
from wxverify.llm.shared import saved, text_slices
from wxverify.session import work_path

MAGIC = b"TOKSHRD1"
MANIFEST = "shard int, path string, documents long, ids long"
RECORDS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _spread(keys: np.ndarray, salt: int) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


class PerfectHash:
    """Gives n distinct integer keys the slots 0 to n - 1.

    Each level hashes the keys still without a slot into a bit array twice their number; a bit
    that exactly one key meets is that key's, the others go on to the next level.  A key's slot is
    the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: list[int]):
        self.words, self.sizes = words, sizes
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = (_spread(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            met = np.bincount(at, minlength=size)
            levels.append(np.packbits(met == 1, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[met[at] != 1]
        return cls(np.concatenate(levels), sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets -1 or the slot of another."""
        out = np.full(len(keys), -1, np.int64)
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = (_spread(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[base + at // 64], (at % 64).astype(np.uint64)
            met = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[met]] = (self.before[base + at // 64] + lower)[met]
            left, base = left[~met], base + size // 64
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_spread(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def shard_bytes(keys: np.ndarray, lengths: np.ndarray, unkeyed: int, width: int) -> bytes:
    """Header and index of a shard whose first ``unkeyed`` records have no key.

    The keys are ascending; of records with the same key, the index names the first.
    """
    distinct, first = np.unique(keys[unkeyed:], return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    marks, records = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    marks[slots], records[slots] = fingerprints(distinct), first + unkeyed
    parts = {"bits": index.words.astype("<u8"), "marks": marks, "records": records,
             "keys": keys.astype("<i8"), "ends": np.cumsum(lengths).astype("<i8")}
    header = json.dumps({"sizes": index.sizes, "unkeyed": unkeyed, "width": width,
                         "parts": [[k, v.dtype.str, len(v)] for k, v in parts.items()]}).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *(v.tobytes() for v in parts.values())])


class TokenShard:
    """Reads one shard file: the index at once, ids on demand."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        header = json.loads(self.file.read(int.from_bytes(self.file.read(8), "little")))
        self.part = {k: np.frombuffer(self.file.read(n * np.dtype(kind).itemsize), kind)
                     for k, kind, n in header["parts"]}
        self.payload, self.width, self.unkeyed = self.file.tell(), header["width"], header["unkeyed"]
        self.index = PerfectHash(self.part["bits"], header["sizes"])
        self.keys, self.ends = self.part["keys"], self.part["ends"]

    def records(self, keys: np.ndarray) -> np.ndarray:
        """The first record of each key, or -1 where the shard has no such key."""
        keys = np.asarray(keys, np.int64)
        slots = self.index.slots(keys)
        out = np.full(len(keys), -1, np.int64)
        known = np.flatnonzero(slots >= 0)
        known = known[self.part["marks"][slots[known]] == fingerprints(keys[known])]
        out[known] = self.part["records"][slots[known]]
        return out

    def span(self, first: int, last: int) -> np.ndarray:
        """The ids of records ``first`` to ``last`` - 1 in one read."""
        begin, end = (int(self.ends[k - 1]) if k else 0 for k in (first, last))
        self.file.seek(self.payload + begin * self.width)
        return np.frombuffer(self.file.read((end - begin) * self.width), f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None."""
        record = int(self.records(np.array([key]))[0])
        return None if record < 0 else self.span(record, record + 1)


def write_token_store(docs: DataFrame, encoder: SharedEncoder, folder: str, end_id: int = 0) -> DataFrame:
    """Encodes every text, ends it with ``end_id`` and writes the shards; returns their manifest.

    Documents are range-partitioned by doc_id, so the shards in manifest order hold them in
    ascending order (rows without a doc_id first; equal ids side by side, ordered by text).  A
    null text counts as empty and an empty table has an empty manifest.  Each attempt of a task writes a
    file of its own, and only the file of the attempt that succeeded enters the manifest.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder.get()
        wide = ids_of.tokenizer.get_vocab_size() > 1 << 16
        keys, lengths, unkeyed = [], [], 0
        payload = io.BytesIO()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                ids = [x + end for x in ids_of.encode(part["text"])]
                unkeyed += int(part["doc_id"].isna().sum())
                keys.append(part["doc_id"].fillna(0).to_numpy(np.int64))
                lengths.append(np.array([len(x) // 4 for x in ids], np.int64))
                flat = np.frombuffer(b"".join(ids), "<u4")
                payload.write((flat if wide else flat.astype("<u2")).tobytes())
        if not keys:
            return
        number = TaskContext.get().partitionId()
        path = f"{folder}/shard-{number:06d}-{uuid.uuid4().hex}.ids"
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        length = np.concatenate(lengths)
        with system.open_output_stream(name) as file:
            file.write(shard_bytes(np.concatenate(keys), length, unkeyed, 4 if wide else 2))
            file.write(payload.getbuffer())
        yield pd.DataFrame({"shard": [number], "path": [path], "documents": [len(length)], "ids": [length.sum()]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(docs.sparkSession, ordered.mapInPandas(write, MANIFEST), "token-manifest")


def read_token_store(manifest: DataFrame) -> DataFrame:
    """Every document of the shards, looked up by its key: first id in the whole store, length and checksum."""
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.withColumn("first", before).repartition(max(1, manifest.count()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                shard = TokenShard(path)
                found = shard.records(shard.keys[shard.unkeyed:])
                if not np.array_equal(shard.keys[found], shard.keys[shard.unkeyed:]):
                    raise ValueError(f"the index of {path} does not match its keys")
                for low in range(0, len(shard.keys), 2000):
                    high = min(low + 2000, len(shard.keys))
                    data = shard.span(low, high).astype("<u4")
                    ends = shard.ends[low:high]
                    starts = np.append(shard.ends[low - 1] if low else 0, ends[:-1])
                    base = int(starts[0])
                    sums = [zlib.crc32(data[a - base:b - base]) for a, b in zip(starts.tolist(), ends.tolist())]
                    keys = pd.array(shard.keys[low:high], "Int64")
                    keys[:max(0, shard.unkeyed - low)] = pd.NA
                    yield pd.DataFrame({"doc_id": keys, "start": starts + first, "n_tokens": ends - starts,
                                        "ids_crc32": sums})

    return shards.select("path", "first").mapInPandas(read, RECORDS)


def token_store_digest(docs: DataFrame, encoder: SharedEncoder, end_id: int = 0) -> DataFrame:
    """Writes all documents to a new store in the shared work folder and returns what its files hold."""
    spark: SparkSession = docs.sparkSession
    return read_token_store(write_token_store(docs, encoder, work_path(spark, "token-store"), end_id))
