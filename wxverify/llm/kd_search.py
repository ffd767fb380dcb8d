"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.llm.shared import saved

LEAF = 256
TREE = "shard int, ids binary, points binary, ends binary"
QUERIES = "block int, query_ids binary, queries binary"
FOUND = "query_id long, vec_id long, score long"
#: Stands for "no k-th score yet".
NONE = -(1 << 62)


@dataclass
class KdTree:
    """Points in leaves of at most LEAF, by median splits of the widest side, with each leaf's tight box."""

    ids: np.ndarray
    points: np.ndarray
    ends: np.ndarray

    def __post_init__(self):
        starts = np.append(0, self.ends[:-1])
        self.leaves = list(zip(starts.tolist(), self.ends.tolist()))
        self.low = np.minimum.reduceat(self.points, starts, axis=0)
        self.high = np.maximum.reduceat(self.points, starts, axis=0)
        largest = float(np.abs(self.points).max(initial=1))
        self.exact_to = 2.0 ** 53 / (largest * self.points.shape[1])

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "KdTree":
        order, ends, open_parts = [], [], [np.arange(len(ids))]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF:
                order.append(part)
                ends.append((ends[-1] if ends else 0) + len(part))
                continue
            own = points[part]
            side = np.argmax(own.max(axis=0) - own.min(axis=0))
            halves = part[np.argpartition(own[:, side], len(part) // 2)]
            open_parts += [halves[len(part) // 2:], halves[:len(part) // 2]]
        order = np.concatenate(order)
        return cls(ids[order], points[order], np.array(ends, np.int64))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best k points (ties: smaller id), none below its ``floor``.

        A box bounds the inner product of every point in it.  Each query visits the leaves by falling
        bound and stops at the first whose bound is below its k-th score so far or its floor; queries
        that visit the same leaf at the same step share one matrix product.
        """
        kind = np.float64 if np.abs(queries).max(initial=1) < self.exact_to else np.int64  # both are exact
        wanted, points = queries.astype(kind), self.points.astype(kind)
        bounds = np.maximum(wanted, 0) @ self.high.astype(kind).T + np.minimum(wanted, 0) @ self.low.astype(kind).T
        order = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), NONE, np.int64)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        kth = floor.copy()
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            going = bounds[active, leaf] >= kth[active]
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            for one in np.unique(leaf).tolist():
                own, (a, b) = active[leaf == one], self.leaves[one]
                found = (wanted[own] @ points[a:b].T).astype(np.int64)
                found[query_ids[own, None] == self.ids[None, a:b]] = NONE
                better = found.max(axis=1) >= np.maximum(kth[own], NONE + 1)
                own, found = own[better], found[better]
                if len(own):
                    both = np.hstack([scores[own], found])
                    names = np.hstack([ids[own], np.broadcast_to(self.ids[a:b], found.shape)])
                    best = np.lexsort((names, -both), axis=1)[:, :k]
                    scores[own], ids[own] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
                    kth[own] = np.maximum(floor[own], scores[own, -1])
        return scores, ids


def _packed(frame: pd.DataFrame) -> tuple[bytes, bytes]:
    return frame["vec_id"].to_numpy(np.int64).tobytes(), np.stack(frame["vector"]).astype(np.int64).tobytes()


def top_k(vectors: DataFrame, is_query: Column, k: int, rows_per_shard: int = 16384,
          queries_per_block: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and vector (array of long; sums of products must fit 63 bits); ``is_query``
    picks the queries among its rows.  A query's own vec_id is no candidate; ties go to the smaller vec_id.
    Rows without vec_id or with a null, empty or incomplete vector take no part, and neither do those of another
    length than most.  Each row of a repeated vec_id is a candidate; a repeated query is answered once.

    Queries travel in blocks.  Each block first searches one shard; the k-th scores found there then
    let the other shards skip most leaves that cannot do better.
    """
    spark = vectors.sparkSession
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", F.isnotnull))
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = usual["n"]
    rows = whole.where(F.size("vector") == width).select("vec_id", "vector")
    shards = -(-usual["count"] // rows_per_shard)

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            ids, points = _packed(pd.concat(frames))
            tree = KdTree.build(np.frombuffer(ids, np.int64), np.frombuffer(points, np.int64).reshape(-1, width))
            yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "ids": [tree.ids.tobytes()],
                                "points": [tree.points.astype(np.int64).tobytes()], "ends": [tree.ends.tobytes()]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            ids, points = _packed(pd.concat(frames))
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "query_ids": [ids], "queries": [points]})

    trees = saved(spark, rows.repartition(shards).mapInPandas(plant, TREE), "kd-trees")
    asked = rows.where(is_query).dropDuplicates(["vec_id"])
    blocks = saved(spark, asked.repartition(-(-asked.count() // queries_per_block) or 1).mapInPandas(gather, QUERIES),
                   "query-blocks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                read = lambda data: np.frombuffer(data, np.int64)
                tree = KdTree(read(row.ids), read(row.points).reshape(-1, width), read(row.ends))
                query_ids, queries = read(row.query_ids), read(row.queries).reshape(-1, width)
                floor = read(row.floor) if row.floor else np.full(len(query_ids), NONE)
                scores, ids = tree.search(query_ids, queries, k, floor)
                yield pd.DataFrame({"block": [row.block], "floor": [np.maximum(floor, scores[:, -1]).tobytes()],
                                    "scores": [scores.tobytes()], "ids": [ids.tobytes()]})

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                scores, ids = np.frombuffer(row.scores, np.int64), np.frombuffer(row.ids, np.int64)
                found = pd.DataFrame({"query_id": np.repeat(np.frombuffer(row.query_ids, np.int64), k),
                                      "vec_id": ids, "score": scores})
                yield found[scores > NONE]

    def visit(pairs: DataFrame) -> DataFrame:
        return pairs.join(trees, "shard").repartition(pairs.sparkSession.sparkContext.defaultParallelism, "block", "shard"
                                                      ).mapInPandas(search, "block int, floor binary, scores binary, ids binary")

    home = F.col("block") % shards
    first = saved(spark, visit(blocks.withColumn("floor", F.lit(None).cast("binary")).withColumn("shard", home)), "home-search")
    rest = blocks.join(first.select("block", "floor"), "block").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    found = first.unionByName(visit(rest)).join(blocks.select("block", "query_ids"), "block")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.mapInPandas(unpack, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
