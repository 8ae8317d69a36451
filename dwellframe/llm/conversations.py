"""Prefix trie of conversations, with totals for every subtree.

Conversations that begin with the same turns share the nodes of a trie. Every node
is named by its least conversation and its depth, which no other node has.

Totals of subtrees come from a centroid decomposition of the parent edges. In every
component of the forest, the centroid is the deepest node that still has more than
half of the component's weight beneath it. The total beneath it is added to each
node from there up to the component's top; then the centroid is taken out, and what
hangs below it and what is left above it are components of their own. A component
loses half of its weight each time, so a chain of a million turns takes as few
rounds as a bush. Spark splits large components, all in the same pass; a component
that has become small is finished within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellframe.llm.groups import changes, whole_groups

#: Nodes of a component that a single task finishes.
TASK_NODES = 10_000
#: Conversation ids of a node that are written into one string before hashing.
_RUN = 4096
_EMPTY = hashlib.sha256(b"").hexdigest()
_NODE = ["depth", "a", "b"]
_SUMS = ["n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes that every conversation passes, from the root at depth 0.

    A node is known by a 128-bit fingerprint ``a``, ``b`` of all turns up to it,
    which is built up turn by turn, so a long conversation needs no more memory.
    """
    content = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), F.lit(1).alias("said"), "turn", F.octet_length(content[1]).cast("long").alias("size"),
        F.xxhash64(*content).alias("x"), F.xxhash64(F.lit(1), *content).alias("y"),
    )
    known = [said.select("conv")]
    if conversations is not None:
        known.append(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")))
    begun = reduce(DataFrame.unionAll, known).distinct().withColumns({"said": F.lit(0), "size": F.lit(0).cast("long"), "x": F.lit(0).cast("long"), "y": F.lit(0).cast("long")})
    order = Window.partitionBy("conv").orderBy("said", F.asc_nulls_first("turn"), "x", "y")
    placed = said.unionByName(begun, allowMissingColumns=True).withColumn("depth", F.row_number().over(order).cast("long") - 1)

    def so_far(*parts: str) -> Column:
        return F.bit_xor(F.when(F.col("said") == 1, F.xxhash64(*parts)).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))

    placed = placed.withColumns({"a": so_far("depth", "x", "y"), "b": so_far("y", "depth", "x")})
    return placed.select(
        "conv", "depth", "a", "b", "size", F.lag("a").over(order).alias("up_a"), F.lag("b").over(order).alias("up_b"), F.lead("depth").over(order).isNull().alias("ends")
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node from its runs of conversation ids, read one after another."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([v]) for v in (*node, digest.hexdigest())], [*_NODE, "ends_sha256"])

    for batch in batches:
        for *own, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield done()


def _end_hashes(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, in ascending order."""
    run = F.floor(F.col("conv") / _RUN).alias("run")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    runs = paths.where("ends").groupBy(*_NODE, run).agg(ids.alias("ids"))
    ordered = runs.repartition(*_NODE).sortWithinPartitions(*_NODE, "run").select(*_NODE, "ids")
    return ordered.mapInArrow(_hash_runs, "depth long, a long, b long, ends_sha256 string")


def subtree_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Sums over the subtree of each node by centroid decomposition.

    ``parents`` has the index of every node's parent, or -1; parents come first.
    ``values`` has a row for each node.
    """
    children: list[list[int]] = [[] for _ in parents]
    tops = []
    for node, parent in enumerate(parents):
        (children[parent] if parent >= 0 else tops).append(node)
    totals = np.zeros_like(values)
    taken = [False] * len(parents)
    size = [0] * len(parents)
    while tops:
        top = tops.pop()
        component = [top]
        for node in component:
            component += [c for c in children[node] if not taken[c]]
        for node in reversed(component):
            size[node] = 1 + sum(size[c] for c in children[node] if not taken[c])
        path, half = [top], size[top] / 2
        while heavy := [c for c in children[path[-1]] if not taken[c] and size[c] > half]:
            path.append(heavy[0])
        below = [path[-1]]
        for node in below:
            below += [c for c in children[node] if not taken[c]]
        totals[path] += values[below].sum(0)
        tops += [c for c in children[path[-1]] if not taken[c]]
        taken[path[-1]] = True
        if len(path) > 1:
            tops.append(top)
    return totals


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of small components, whose rows are sorted by component and depth."""
    for table in whole_groups(batches, ["top", "top_depth"]):
        starts = np.append(changes(table, ["top", "top_depth"]), table.num_rows)
        own, up = ([*zip(*(table.column(c).to_pylist() for c in names), strict=True)] for names in (("node", "depth"), ("up", "up_depth")))
        values = np.stack([np.asarray(table.column(c)) for c in _SUMS], 1)
        totals = np.empty_like(values)
        for a, b in zip(starts, starts[1:], strict=False):
            place = {node: i for i, node in enumerate(own[a:b])}
            totals[a:b] = subtree_totals([place.get(parent, -1) for parent in up[a:b]], values[a:b])
        yield pa.record_batch([table.column("node").combine_chunks(), table.column("depth").combine_chunks(), *map(pa.array, totals.T)], ["node", "depth", *_SUMS])


def roll_up(steps: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """``node``, ``depth`` and the totals of ``n_leaves`` and ``saved_tokens`` over its subtree.

    ``steps`` has the nodes ``node``, ``depth`` that each ``conv`` passes and their
    parents ``up``, ``up_depth``. A node's values stand where ``conv`` is ``node``,
    the conversation that names it; elsewhere they are 0.
    """
    # Components are named by their top; the first one, of all nodes, by a depth that no node has.
    left = steps.withColumns({"top": F.lit(0).cast("long"), "top_depth": F.lit(-1).cast("long")}).checkpoint()
    parts: list[DataFrame] = []
    component = ["top", "top_depth"]
    own = F.col("conv") == F.col("node")
    while True:
        sizes = left.groupBy(*component).agg(F.count_if(own).alias("nodes"))
        small = sizes.where(F.col("nodes") <= task_nodes).select(*component)
        last = left.where(own).join(small, component, "left_semi").select(*component, "node", "depth", "up", "up_depth", *_SUMS)
        last = last.repartition(*component).sortWithinPartitions(*component, "depth")
        parts.append(last.mapInArrow(_finish, "node long, depth long, n_leaves long, saved_tokens long"))
        left = left.join(small, component, "left_anti").checkpoint()
        if left.isEmpty():
            break
        chain = Window.partitionBy("conv", *component)
        # A node weighs as much as conversations pass it, so a subtree weighs what they pass from here on.
        beneath = left.withColumn("beneath", F.max("depth").over(chain) - F.col("depth") + 1)
        weights = beneath.groupBy(*component, "node", "depth").agg(F.sum("beneath").alias("weight"))
        whole = weights.groupBy(*component).agg(F.max("weight").alias("whole"))
        heavy = weights.join(whole, component).where("2 * weight > whole")
        centroids = heavy.groupBy(*component).agg(F.max(F.struct("depth", "node")).alias("centroid"))
        marked = left.join(centroids, component).withColumn("is_centroid", (F.col("depth") == F.col("centroid.depth")) & (F.col("node") == F.col("centroid.node")))
        marked = marked.withColumn("passes", F.max("is_centroid").over(chain))
        child = F.max(F.when(F.col("depth") == F.col("centroid.depth") + 1, F.col("node"))).over(chain)
        marked = marked.withColumn("child", child).checkpoint()
        below = marked.where("passes AND depth >= centroid.depth").groupBy(*component).agg(*[F.sum(c).alias(c) for c in _SUMS])
        # The conversation that names the centroid passes every node above it.
        path = marked.where("conv = centroid.node AND depth <= centroid.depth").drop(*_SUMS)
        parts.append(path.join(below, component).select("node", "depth", *_SUMS).checkpoint())
        split = F.col("passes") & (F.col("depth") > F.col("centroid.depth"))
        left = marked.where("NOT is_centroid").select(
            *[c for c in left.columns if c not in component],
            F.when(split, F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(split, F.col("centroid.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
        # Where a conversation names no node of a component, others stand for it.
        left = left.withColumn("names", F.max(own).over(chain)).where("names").drop("names")
    return reduce(DataFrame.unionAll, parts).groupBy("node", "depth").agg(*[F.sum(c).alias(c) for c in _SUMS])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_nodes: int = TASK_NODES) -> DataFrame:
    """A row for each different beginning of a conversation, the empty one included.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name further ``conv_id`` that have no turns. Turns are
    ordered by ``turn``, null first; turns of the same number, repeated rows too,
    all count, in an order that depends on their content alone. Null role or text
    is empty, and rows without ``conv_id`` are left out. Texts and conversations may
    be of any length. Without any conversation the result is empty.

    ``conv_id`` is the least conversation that begins so and ``depth`` the number of
    turns; ``n_convs`` counts these conversations, ``n_children`` the different next
    turns, and ``n_leaves`` the different whole conversations beneath.
    ``saved_tokens`` is the number of UTF-8 bytes that needn't be encoded again if
    conversations share what they have in common, over the whole subtree.
    ``ends_sha256`` is a hash of the ids of the conversations that end here.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    nodes = paths.groupBy(*_NODE).agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), *[F.any_value(c).alias(c) for c in ("size", "up_a", "up_b")]
    ).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("up"))
    known = nodes.join(above, ["depth", "up_a", "up_b"], "left").withColumn("up_depth", F.when(F.col("up").isNotNull(), F.col("depth") - 1))
    below = known.where("up IS NOT NULL").groupBy(F.col("up").alias("node"), F.col("up_depth").alias("depth")).agg(F.count("*").alias("n_children"))
    known = known.join(below, ["node", "depth"], "left").fillna(0, "n_children").join(_end_hashes(paths), _NODE, "left").checkpoint()

    # Only conversations that name a node are needed to know all paths.
    naming = known.select(F.col("node").alias("conv")).distinct()
    own = F.col("conv") == F.col("node")
    steps = paths.select("conv", *_NODE).join(naming, "conv", "left_semi").join(known, _NODE).select(
        "conv", "node", "depth", "up", "up_depth",
        F.when(own & (F.col("n_children") == 0), 1).otherwise(0).cast("long").alias("n_leaves"),
        F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0).alias("saved_tokens"),
    )
    return known.drop(*_SUMS).join(roll_up(steps, task_nodes), ["node", "depth"]).select(
        F.col("node").alias("conv_id"), "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children", *_SUMS, F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    )
