"""Exact similarity join of documents by the Jaccard index of their word shingles.

The join is size-aware.  A small set is described by all its subsets as large as the overlap that a link
needs: two small sets link exactly if they share one.  Large sets are joined over inverted
lists: of each set the rarest shingles are listed, as many as make sure that two linked sets share one.
The border between the two is where both cost the same.

Copies need no pairs: documents with one set are one node, and in a list every set is first
compared with the list's leader only.  What is connected after that is left out when the lists are
scanned for the pairs that remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.components import connected_components
from wxverify.llm.hashing import mix, runs, word_hashes
from wxverify.llm.shared import TABLE_ROWS, saved, summed_rows, table_rows, text_slices

#: Bits of a text's number within its slice; the others hold a shingle.
ROW_BITS = 17
SHINGLE = np.uint64((1 << (64 - ROW_BITS)) - 1)
#: Entries of the table that estimates how common a shingle is.
COMMON = 1 << 21
#: Larger sets are never enumerated.
MOST_SMALL = 12
#: What it costs to list and scan one entry, in subsets.
ENTRY_COST = 4


def shingle_sets(texts: Iterable[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and shingle, in ascending order, of every distinct run of ``words`` words.

    A text with fewer words is one shingle; one without words has none.  A-Z count as lower case.
    """
    hashes, rows = word_hashes(texts)
    count = np.bincount(rows, minlength=1)
    parts = []
    for n in range(1, words + 1):
        own = rows if n == words else rows[count[rows] == n]
        found, at = runs(hashes if n == words else hashes[count[rows] == n], own, n)
        parts.append((at.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (mix(found + np.uint64(n)) & SHINGLE))
    keys = np.sort(np.concatenate(parts))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> np.uint64(64 - ROW_BITS)).astype(np.int64), (keys & SHINGLE).astype(np.int64)


def overlap(n: int, m: int, percent: int) -> int:
    """The shingles that sets of n and m must share to link."""
    return -(-percent * (n + m) // (100 + percent))


def subset_sizes(n: int, most: int, percent: int) -> list[tuple[int, int, int]]:
    """For each partner size up to ``most``: it, the shared subset's size, and the role (2: same size, 1: larger, 0: smaller)."""
    partners = [m for m in range(1, most + 1) if 100 * min(n, m) >= percent * max(n, m)]
    return [(m, overlap(n, m, percent), 2 if m == n else int(n > m)) for m in partners]


def small_limit(sizes: dict[int, int], percent: int) -> int:
    """The largest size to enumerate: where subsets and lists together cost least for these set sizes."""
    from math import comb

    def cost(limit: int) -> int:
        subsets = sum(h * sum(comb(n, c) for _, c, _ in subset_sizes(n, limit, percent))
                      for n, h in sizes.items() if n <= limit)
        listed = sum(h * ENTRY_COST * (n - -(-percent * n // 100) + 1) for n, h in sizes.items()
                     if 100 * n >= percent * (limit + 1))
        return subsets + listed

    return min(range(MOST_SMALL + 1), key=cost)


def _nodes(rows: np.ndarray, shingles: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and fingerprint of every text's set."""
    size = np.bincount(rows, minlength=count)
    total = np.zeros(count, np.uint64)
    if len(rows):
        starts = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
        total[rows[starts]] = np.add.reduceat(mix(shingles.view(np.uint64)), starts)
    return size, mix(total + size.astype(np.uint64)).view(np.int64)


def row_key() -> Column:
    """Tells rows apart that lack a doc_id or share one, and spreads copies of a text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def document_sets(docs: DataFrame, words: int) -> tuple[DataFrame, np.ndarray]:
    """doc_id, row_key, n_shingles, node (the set's fingerprint, null for an empty set) and small sets themselves; and
    how often shingles of each entry of the COMMON table occur."""
    spark = docs.sparkSession
    no_table, no_document = dict.fromkeys(["at", "lot", "width", "data"]), dict.fromkeys(["doc_id", "row_key", "node", "shingles"])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.zeros(COMMON, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                rows, shingles = shingle_sets(part["text"], words)
                common += np.bincount(shingles % COMMON, minlength=COMMON)
                size, node = _nodes(rows, shingles, len(part))
                cuts = np.searchsorted(rows, np.arange(len(part) + 1))
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "row_key": part["row_key"].array, "n_shingles": size,
                                    "node": pd.array(node, "Int64"),
                                    "shingles": [shingles[a:b] if 0 < b - a <= MOST_SMALL else None
                                                 for a, b in zip(cuts[:-1], cuts[1:])]}
                                   ).assign(node=lambda f: f["node"].where(f["n_shingles"] > 0), **no_table)
        for table in table_rows(common):
            yield table.assign(n_shingles=-1, **no_document)

    kind = f"doc_id long, row_key long, n_shingles long, node long, shingles array<long>, {TABLE_ROWS}"
    found = saved(spark, docs.select("doc_id", row_key(), "text").mapInPandas(measure, kind), "document-sets")
    tables = found.where("n_shingles = -1").select(*(c.split()[0] for c in TABLE_ROWS.split(", ")))
    return found.where("n_shingles >= 0").drop("at", "lot", "width", "data"), summed_rows(tables, COMMON)


def small_links(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Links between sets of at most ``limit`` shingles, each to the smallest node with the same subset."""

    def enumerate_subsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for node, own in zip(batch["node"].tolist(), batch["shingles"]):
                n = len(own)
                for m, common, role in subset_sizes(n, limit, percent):
                    tag = max(n, m) * 100 + min(n, m)
                    out += [(hash((tag, *s)), role, node) for s in combinations(own.tolist(), common)]
            yield pd.DataFrame(out, columns=["subset", "role", "node"])

    few = sets.where(F.col("n_shingles").between(1, limit)).groupBy("node").agg(F.any_value("shingles").alias("shingles"))
    found = few.mapInPandas(enumerate_subsets, "subset long, role int, node long").distinct()
    leads = found.groupBy("subset").agg(F.min("node").alias("lead"), F.min("role").alias("low"), F.max("role").alias("high"))
    both = leads.where((F.col("low") == 2) | (F.col("low") != F.col("high")))
    return found.join(both, "subset").where(F.col("node") != F.col("lead")).select(
        F.col("node").alias("a"), F.col("lead").alias("b")).distinct()


def listed_sets(docs: DataFrame, counts: np.ndarray, words: int, limit: int, percent: int) -> DataFrame:
    """For every inverted list with two sets or more: each set but the leader, beside the leader.

    Sets that may link with one of more than ``limit`` shingles are listed under their rarest shingles.
    The leader is the set in which the list's shingle has the fewest rarer ones before it: among edited
    copies that is the one with the fewest edits.
    """
    common = docs.sparkSession.sparkContext.broadcast(counts.astype(np.uint32))

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch):
                rows, shingles = shingle_sets(part["text"], words)
                size, node = _nodes(rows, shingles, len(part))
                starts = np.searchsorted(rows, np.arange(len(part)))
                place = np.arange(len(rows)) - starts[rows]
                rarity = np.minimum(common.value[shingles % COMMON], (1 << 22) - 1).astype(np.int64)
                order = np.lexsort((rarity, rows)) if size.max(initial=0) >= 1 << 22 else np.argsort(
                    (rows << 44) | (rarity << 22) | place)  # equally rare ones stay in ascending order
                listed = (place <= size[rows] - -(-percent * size[rows] // 100)) & (100 * size[rows] >= percent * (limit + 1))
                own = rows[listed]
                yield pd.DataFrame({"shingle": shingles[order][listed], "node": node[own], "n": size[own].astype(np.int32),
                                    "place": place[listed].astype(np.int32)})

    def lead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            shingle = rows["shingle"].to_numpy()
            first = np.maximum.accumulate(np.where(np.append(True, shingle[1:] != shingle[:-1]), np.arange(len(rows)), 0))
            node = rows["node"].to_numpy()
            rest = np.flatnonzero(node != node[first])
            led = rows.iloc[first[rest]]
            last = rows.iloc[first[-1:]]
            yield rows.iloc[rest].assign(lead=led["node"].array, lead_n=led["n"].array, lead_place=led["place"].array)

    kind = "shingle long, node long, n int, place int"
    ordered = docs.select("text").mapInPandas(entries, kind).repartition("shingle").sortWithinPartitions("shingle", "place", "node")
    return ordered.mapInPandas(lead, kind + ", lead long, lead_n int, lead_place int")


def may_link(n: Column, place: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether two sets could share enough if the shingle at these places is the first that they share.

    Linked sets pass where it is, so one list at least brings them together.
    """
    most = F.least(n - place, m - other)
    return (most * (100 + percent) >= percent * (n + m)) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link; ``texts`` has a text for each node."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch, "text_b", 1_000_000):
                nodes, at = np.unique(np.append(part["a"], part["b"]), return_index=True)
                both = np.append(part["text_a"], part["text_b"])[at]
                rows, shingles = shingle_sets(both, words)
                cuts = np.searchsorted(rows, np.arange(len(nodes) + 1))
                own = [shingles[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                a, b = np.searchsorted(nodes, part["a"]), np.searchsorted(nodes, part["b"])
                keep = np.zeros(len(part), bool)
                for k, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
                    common = len(np.intersect1d(own[i], own[j], assume_unique=True))
                    keep[k] = 100 * common >= percent * (len(own[i]) + len(own[j]) - common)
                yield part.loc[keep, ["a", "b"]]

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def similar_components(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents whose sets of ``words``-word shingles link, directly or through others.

    Two documents link when their sets share at least ``percent`` per cent of their union.  One row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id that links reach.  Texts without a
    word (null and empty ones too) have no shingles and link with nothing.  Repeated rows link like copies;
    rows without a doc_id link too, but never name a component with others.
    """
    spark = docs.sparkSession
    sets, counts = document_sets(docs, words)
    small = sets.where(F.col("n_shingles").between(1, MOST_SMALL * 2)).groupBy("n_shingles").count()
    limit = small_limit({r["n_shingles"]: r["count"] for r in small.collect()}, percent)
    lists = saved(spark, listed_sets(docs, counts, words, limit, percent), "inverted-lists")

    listed = lists.select("node").union(lists.select("lead")).distinct()
    chosen = sets.groupBy("node").agg(F.min("row_key").alias("row_key")).join(listed, "node")
    texts = saved(spark, docs.select(row_key(), "text").join(chosen, "row_key").dropDuplicates(["node"])
                  .select("node", "text"), "listed-texts")

    near = may_link(F.col("n"), F.col("place"), F.col("lead_n"), F.col("lead_place"), percent)
    led = saved(spark, lists.where(near).select(*_pair("node", "lead")).distinct(), "led-pairs")
    links = saved(spark, verified(led, texts, words, percent).union(small_links(sets, limit, percent)), "first-links")
    roots = connected_components(links)

    entries = lists.select("shingle", "node", "n", "place").union(lists.select("shingle", "lead", "lead_n", "lead_place").distinct())
    placed = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_lists = placed.groupBy("shingle").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s").select("shingle")
    left = saved(spark, placed.join(open_lists, "shingle"), "open-lists")
    other = left.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("node", "n", "place", "root")))
    rest = (left.join(other, "shingle").where((F.col("root") < F.col("root_2")) & may_link(
        F.col("n"), F.col("place"), F.col("n_2"), F.col("place_2"), percent))
        .select(*_pair("node", "node_2")).distinct().join(led, ["a", "b"], "left_anti"))
    more = saved(spark, verified(rest, texts, words, percent), "more-links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    known = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = known.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("name"))
    return known.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"))
