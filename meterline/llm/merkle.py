"""A dataset manifest as a hash tree, with a proof for every row.

Each row is a leaf: the hash of its columns.  The leaves of one source, in order of
their keys, are hashed together in runs of 16 until one node is left, and the nodes
of all sources in the same way, which gives the root.  Whoever holds the root can
check a single row with the hashes beside its path, without the other rows.

The tree is built in superblocks of 256 leaves, so that a source of any size is spread
over many tasks.  Each superblock is first reduced to its top; the tops are the leaves
of the next tier, and so on.  On the way back each superblock meets the nodes outside
it that its proofs need: both are cogrouped, and one function reduces the block again,
joins its proofs to the outer nodes, and folds the row that was received with its proof.

Odd rows: null columns have a mark of their own, so null and empty differ.  A null
source is a source, the first one.  Null keys come first; rows with the same key are
ordered by their hashes, and repeated rows are leaves each.  Columns other than those
named play no part.  An empty table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import stored

#: Nodes hashed together, and leaves in a superblock (two levels).
RUN, BLOCK = 16, 256
NODES = "tree long, position long, size long, node string"
PATH = "path array<struct<before:string,after:string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of columns in hex: for each the size in bytes, a colon and the value as text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_hash(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def numbered(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """Stored rows with their ``position`` in ascending order among those of the same
    ``group``, and the group's ``size``.  Rows are sorted in ranges, and each range
    counts on from those before it, so no task sees a whole group."""
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "sorted")
    ranges = ranges.withColumns({"range": F.shiftright("at", 33), "own": F.col(group) if group else F.lit(0)})
    counts = ranges.groupBy("own", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    within = Window.partitionBy("own")
    counts = counts.select(
        F.col("own").alias("g"), F.col("range").alias("r"), F.sum("n").over(within).alias("size"),
        (F.sum("n").over(within.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return (ranges.join(counts, F.col("own").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
            .select(*rows.columns, (F.col("at") + F.col("shift")).alias("position"), "size"))


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock level by level, up to its top.  ``size`` is that of the
    whole tree's lowest level: a single node of a larger tree still goes up."""
    found = [nodes]
    for _ in range(2):
        if size > 1:
            nodes, size = [joined_hash(nodes[k:k + RUN]) for k in range(0, len(nodes), RUN)], -(-size // RUN)
            found.append(nodes)
    return found


def paths(nodes: list[str], size: int) -> tuple[list[list[dict[str, str]]], str]:
    """For each node the hashes before and after it in its run, level by level, and the top."""
    *lower, top = levels(nodes, size)
    found = []
    for place in range(len(nodes)):
        path = []
        for level in lower:
            first = place - place % RUN
            path.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1:first + RUN])})
            place //= RUN
        found.append(path)
    return found, top[0]


def fold(leaf: str, path) -> str:
    """The root that a leaf and its path lead to."""
    for step in path:
        leaf = joined_hash([step["before"], leaf, step["after"]])
    return leaf


def reduce_blocks(nodes: DataFrame) -> DataFrame:
    """The top of each superblock, as a node of the next tier."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        tree, position, size = (int(rows[c].iloc[0]) for c in ("tree", "position", "size"))
        node = levels(rows["node"].tolist(), size)[-1][0]
        return pd.DataFrame([(tree, position // BLOCK, -(-size // BLOCK), node)], columns=["tree", "position", "size", "node"])

    return stored(nodes.select("tree", "position", "size", "node", _block()).groupBy("tree", "block").applyInPandas(top, NODES), "nodes")


def _block() -> Column:
    return F.expr(f"position div {BLOCK}").alias("block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The tiers above ``nodes``, until each tree is a single node."""
    tiers = [reduce_blocks(nodes)]
    while not tiers[-1].where("size > 1").isEmpty():
        tiers.append(reduce_blocks(tiers[-1]))
    return tiers


def _descend(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The whole path of each node, given those of the superblocks' tops (``tree``, ``position``, ``path``)."""
    def joined(key: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        inner, _ = paths(rows["node"].tolist(), int(rows["size"].iloc[0]))
        rest = [dict(step) for step in above["path"].iloc[0]]
        return pd.DataFrame({"tree": rows["tree"], "position": rows["position"], "path": [p + rest for p in inner]})

    blocks = nodes.select("tree", "position", "size", "node", _block()).groupBy("tree", "block")
    return stored(blocks.cogroup(outer.groupBy("tree", "position")).applyInPandas(joined, f"tree long, position long, {PATH}"), "paths")


def prove(leaves: DataFrame, id: str, source: str, leaf: str = "leaf", received: str = "received") -> DataFrame:
    """A proof for every leaf of a table with the row's hash (``leaf``) and the hash of
    the row as it was received.

    Returns ``id``, ``leaf``, the ``subroot`` of its source, the ``root``, ``proof``
    (the hash of all hashes beside its path, upwards), and ``folded``, the root that the
    received row leads to, which is ``root`` only if the row is unchanged."""
    rows = leaves.select(F.col(source).alias("source"), F.col(id).alias("id"), F.col(leaf).alias("node"), F.col(received).alias("received"))
    kind = leaves.schema[id].dataType
    rows = numbered(rows, ["source", "id", "node", "received"], "source")
    sources = numbered(rows.select("source").distinct(), ["source"]).select(
        F.col("source").alias("named"), F.col("position").alias("tree"), F.col("size").alias("sources"))
    rows = stored(rows.join(sources, F.col("source").eqNullSafe(F.col("named"))).drop("named", "source"), "leaves")

    tiers = _climb(rows)  # one tree for each source
    tops = tiers[-1].join(sources.select("tree", "sources"), "tree").select(
        F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("sources").alias("size"), "node")
    upper = _climb(tops)  # and one over all sources
    root = next((row["node"] for row in upper[-1].collect()), None)
    outer = upper[-1].select("tree", "position", F.expr(f"CAST(array() AS {PATH[5:]})").alias("path"))
    for tier in [*upper[-2::-1], tops]:
        outer = _descend(tier, outer)
    outer = outer.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "path")
    for tier in tiers[-2::-1]:
        outer = _descend(tier, outer)
    ends = tops.select(F.col("position").alias("of"), F.col("node").alias("subroot"))
    outer = outer.join(ends, F.col("tree") == F.col("of")).drop("of")

    def proved(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        inner, top = paths(rows["node"].tolist(), int(rows["size"].iloc[0]))
        rest, subroot = above[["path", "subroot"]].iloc[0]
        beside = "".join(step["before"] + step["after"] for step in rest)
        outside = fold(top, rest)
        out = []
        for node, received, path in zip(rows["node"], rows["received"], inner):
            reached = fold(received, path)
            out.append((joined_hash([*(step["before"] + step["after"] for step in path), beside]),
                        outside if reached == top else fold(reached, rest)))
        proofs = pd.DataFrame(out, columns=["proof", "folded"], index=rows.index)
        return rows[["id", "node"]].rename(columns={"node": "leaf"}).assign(subroot=subroot, root=root).join(proofs)

    # as text, because pandas turns whole numbers next to a null into doubles
    blocks = rows.select("tree", _block(), F.col("id").cast("string"), "position", "size", "node", "received").groupBy("tree", "block")
    proofs = blocks.cogroup(outer.groupBy("tree", "position")).applyInPandas(
        proved, "id string, leaf string, subroot string, root string, proof string, folded string")
    return proofs.withColumn("id", F.col("id").cast(kind))
