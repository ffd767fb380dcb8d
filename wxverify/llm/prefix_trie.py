"""Prefix trie of conversations: which ones begin alike, and what sharing their beginnings saves.

Every distinct beginning is a node under the beginning that is one turn shorter.  Sums over subtrees are rolled
up by centroid decomposition.  Each component of the tree is cut at its centroid, the deepest node that has half
of the component or more below it; the total of what hangs there is added along the path from the centroid to the
component's top; then its parts are treated alike.  So a sum takes a number of rounds that grows with the logarithm
of the tree's size and not with its depth.  Components that fit a task are finished there, all others by joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.llm.shared import ordered_digests, saved

ROOT = bytes(16)
PATHS = "conv_id long, depth long, node binary, parent binary, bytes long, last boolean"


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row of ``PATHS`` for each turn of conversations that come together and in order."""
    names = [c.split()[0] for c in PATHS.split(", ")]
    held: tuple | None = None
    for batch in batches:
        rows = []
        for conv, finger, size in zip(batch["conv_id"].tolist(), batch["finger"], batch["bytes"].tolist()):
            goes_on = held is not None and held[0] == conv
            if held is not None:
                rows.append((*held, not goes_on))
            depth, parent = (held[1], held[2]) if goes_on else (0, ROOT)
            held = conv, depth + 1, hashlib.blake2b(parent + finger, digest_size=16).digest(), parent, size
        yield pd.DataFrame(rows, columns=names)
    if held is not None:
        yield pd.DataFrame([(*held, True)], columns=names)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """A row for every conversation and beginning of it: the node, its parent and the bytes of the node's last text.

    Turns are taken by number, those without one first; equal numbers by role and then by a fingerprint of the text.
    Texts stay where they are read; only fingerprints are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select("conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("bytes"),
                        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("finger"))
    return (slim.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "finger")
            .select("conv_id", "finger", "bytes").mapInPandas(_paths, PATHS))


def subtree_sums(above: list[int], values: list[list[int]]) -> None:
    """Turns each node's values into the sums over its subtree, by centroid decomposition.

    ``above`` holds each node's parent, which comes before it; the first node is the top.
    """
    own = [list(v) for v in values]
    parts = [list(range(len(above)))]
    while parts:
        part = parts.pop()
        if len(part) == 1:
            continue
        size = dict.fromkeys(part, 1)
        for v in part[:0:-1]:
            size[above[v]] += size[v]
        centroid = next(v for v in reversed(part) if 2 * size[v] >= len(part))
        home, below, rest = {}, {}, []
        for v in part:
            if v != centroid:
                top = v if above[v] == centroid else home.get(above[v]) if v != part[0] else None
                if top is None:
                    rest.append(v)
                else:
                    home[v] = top
                    below.setdefault(top, []).append(v)
        for sums, single in zip(values, own):
            total = sum(single[v] for v in home)
            sums[centroid] += total
            total += single[centroid]
            v = centroid
            while v != part[0]:
                v = above[v]
                sums[v] += total
        parts += below.values()
        if rest:
            parts.append(rest)


def _finish(names: list[str]):
    """Rolls up whole components, whose nodes come together and from the top down."""
    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        place = {node: i for i, node in enumerate(frame["node"])}
        starts = frame.index[frame["part"] != frame["part"].shift()].tolist() + [len(frame)]
        above = [place.get(p, -1) for p in frame["parent"]]
        own = [frame[n].tolist() for n in names]
        for low, high in zip(starts, starts[1:]):
            if high - low > 1:
                values = [v[low:high] for v in own]
                subtree_sums([a - low for a in above[low:high]], values)
                for v, sums in zip(own, values):
                    v[low:high] = sums
        done = frame[["node"]].copy()
        for n, v in zip(names, own):
            done[n] = frame[f"{n}_below"] + v
        return done

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                last = batch["part"].iloc[-1]
                if held and held[-1]["part"].iloc[-1] == last and batch["part"].iloc[0] == last:
                    held.append(batch)
                    continue
                open_rows = (batch["part"] == last).to_numpy()
                yield finish(pd.concat([*held, batch[~open_rows]], ignore_index=True))
                held = [batch[open_rows]]
        if held:
            yield finish(pd.concat(held, ignore_index=True))
    return run


def roll_up(tree: DataFrame, paths: DataFrame, names: list[str], most: int = 50_000) -> DataFrame:
    """node and, for each column of ``names``, its sum over the node's subtree.

    ``tree`` has node, parent, conv_id and depth (a place where ``paths`` meets the node), size (nodes of its subtree)
    and the columns to sum.  A task takes components of ``most`` nodes, or of a hundred-thousandth of the tree if that
    is more; so at most 100,000 components are ever cut by joins, and what is broadcast for them stays small.
    """
    spark = tree.sparkSession
    total = tree.count()
    most = max(most, total // 100_000)
    nothing = {f"{n}_below": F.lit(0).cast("long") for n in names}
    large = tree.withColumns({"part": F.lit(ROOT), "part_size": F.lit(total).cast("long"), **nothing})
    ready = [large] if total <= most else []
    steps = paths.select("conv_id", F.col("depth").alias("at"), F.col("node").alias("step"), F.col("parent").alias("from"))
    while total > most:
        half = F.when(2 * F.col("size") >= F.col("part_size"), F.col("size"))
        own = [F.col(n).alias(f"{n}_cut") for n in names]
        cuts = saved(spark, large.groupBy("part").agg(
            F.min("depth").alias("top"),
            F.min_by(F.struct(F.col("node").alias("cut"), F.col("conv_id").alias("cut_conv"), F.col("depth").alias("cut_depth"),
                              F.col("size").alias("cut_size"), *own), half).alias("c")).select("part", "top", "c.*"), "centroids")
        placed = large.join(F.broadcast(cuts.select("part", "cut", "cut_depth")), "part")
        lower = placed.where("depth > cut_depth").withColumn("at", F.col("cut_depth") + 1).join(steps, ["conv_id", "at"])
        home = F.when(F.col("from") == F.col("cut"), F.col("step"))
        upper = placed.where("depth <= cut_depth").withColumn("home", F.when(F.col("node") == F.col("cut"), F.col("cut")))
        split = saved(spark, lower.withColumn("home", home).select(upper.columns).unionByName(upper), "components")
        sums = split.where("home is not null").groupBy("part").agg(*[F.sum(n).alias(f"{n}_sum") for n in names])
        cuts = cuts.join(sums, "part")
        up = cuts.join(paths.select(F.col("conv_id").alias("cut_conv"), F.col("depth"), F.col("node")), "cut_conv").where(
            "depth >= top and depth < cut_depth").select("node", "cut_size", *[f"{n}_sum" for n in names])
        at_cut = cuts.select(F.col("cut").alias("node"), F.lit(0).cast("long").alias("cut_size"),
                             *[(F.col(f"{n}_sum") - F.col(f"{n}_cut")).alias(f"{n}_sum") for n in names])
        at_top = cuts.where("top = 0 and cut_depth > 0").select(F.lit(ROOT).alias("node"), "cut_size", *[f"{n}_sum" for n in names])
        add = up.unionByName(at_cut).unionByName(at_top)
        grown = split.join(add, "node", "left").select(
            "node", "parent", "conv_id", "depth", (F.col("size") - F.coalesce("cut_size", F.lit(0))).alias("size"), *names,
            *[(F.col(f"{n}_below") + F.coalesce(f"{n}_sum", F.lit(0))).alias(f"{n}_below") for n in names],
            F.coalesce("home", "part").alias("part"), F.col("node") == F.col("cut"))
        grown = saved(spark, grown.toDF(*grown.columns[:-1], "cut"), "components")
        tops = grown.where(F.col("size") > most).where("not cut").groupBy("part").agg(F.max("size").alias("part_size"))
        parts = grown.join(F.broadcast(tops), "part", "left").drop("cut")
        large, small = parts.where("part_size is not null"), parts.where("part_size is null")
        ready.append(small)
        total = tops.agg(F.max("part_size")).first()[0] or 0
    whole = ready[0]
    for part in ready[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    kind = "node binary, " + ", ".join(f"{n} long" for n in names)
    return (whole.select("part", "node", "parent", "depth", *names, *nothing).repartition("part")
            .sortWithinPartitions("part", "depth").mapInPandas(_finish(names), kind))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 50_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    - ``conv_id`` (the smallest member) and ``depth`` (turns) name the node; depth 0 is the empty beginning of all.
    - ``parent_conv_id``: the smallest member of the node one turn above; null for depth 0.
    - ``n_convs``: conversations that begin so; ``n_children``: different next turns; ``n_leaves``: nodes without
      children in its subtree, itself included.
    - ``saved_tokens``: UTF-8 bytes that a cache of beginnings saves in the subtree: for each node, those of its last
      text for every conversation but the first.
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending and joined by commas.

    ``conversations`` (conv_id) may name conversations without a turn as well; they end at depth 0.  A null role or
    text counts as ''.  Repeated rows are turns of their own.  Other columns are left out.  Without a conversation
    there is no row.
    """
    spark = turns.sparkSession
    paths = saved(spark, conversation_paths(turns), "conversation-paths")
    ids = paths.where("last").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long"))).distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("bytes"))
    nodes = saved(spark, root.unionByName(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
        F.min("parent").alias("parent"), F.min("bytes").alias("bytes"))), "trie-nodes")

    # A conversation owns the nodes whose smallest member it is: one stretch of its path.  The subtree of a node holds
    # what its members own, but for the stretch of its smallest member above it.
    owned = nodes.groupBy("conv_id").agg(F.count("*").alias("owned"), F.min("depth").alias("from_depth"))
    within = paths.join(owned, "conv_id").groupBy("node").agg(F.sum("owned").alias("within"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    count = F.coalesce("n_children", F.lit(0))
    everything = nodes.count()
    tree = saved(spark, nodes.join(children, "node", "left").join(within, "node", "left").join(owned, "conv_id").select(
        "node", "parent", "conv_id", "depth", "n_convs", count.alias("n_children"),
        F.when(F.col("depth") == 0, everything).otherwise(F.col("within") - F.col("depth") + F.col("from_depth")).alias("size"),
        (count == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie")
    sums = roll_up(tree.drop("n_convs", "n_children"), paths, ["n_leaves", "saved_tokens"], most)

    # Nodes with more than a ten-thousandth of all as children are 10,000 at most; their id is broadcast, so that
    # no task has to take all children of one node.
    named = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = named.where(F.col("n_children") > everything / 10_000).drop("n_children")
    near = tree.join(F.broadcast(wide), "parent", "left")
    rest = near.where("parent_conv_id is null and parent is not null").drop("parent_conv_id").join(
        named.drop("n_children"), "parent")
    above = near.where("parent_conv_id is not null or parent is null").unionByName(rest)

    ends = paths.where("last").select("node", "conv_id")
    if conversations is not None:
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id"))
    lots = ends.groupBy("node", F.shiftright("conv_id", 10).alias("lot")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("line"))
    digests = ordered_digests(lots.repartition("node").sortWithinPartitions("node", "lot"), "node", "line", ",")
    return above.drop("n_leaves", "saved_tokens").join(sums, "node").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
