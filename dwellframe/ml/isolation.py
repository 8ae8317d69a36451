"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

* Sampling: every row draws one hash per tree and joins the tree's sample
  when the hash falls under a rate sized to give each tree a little more
  than ``sample_size`` rows; each tree then keeps its ``sample_size``
  smallest hashes. Only sampled rows are emitted, so the shuffle carries
  about ``trees × sample_size`` rows whatever the table size.
* Growing: ``groupBy(tree).applyInPandas`` grows each tree from its own
  small sample (at most ``sample_size`` rows per group).
* Scoring: the trees (a few thousand nodes) are shipped to the tasks and
  every row's mean path length is computed in Arrow batches.
* Cut: the anomaly score's exact (1 − contamination) quantile.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellframe.operators.quantiles import quantile_values
from dwellframe.sources.tables import stored

_EULER = 0.5772156649015329


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a BST of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + _EULER) - 2.0 * (n - 1) / n


def _grow(columns: list[str], seed: int, limit: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree"].iloc[0])
        x = pdf[columns].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree_id])
        nodes = []  # (node, feature, split, left, right, size)

        def build(idx, depth):
            node = len(nodes)
            nodes.append([node, -1, 0.0, -1, -1, len(idx)])
            if depth >= limit or len(idx) <= 1:
                return node
            sub = x[idx]
            spread = sub.max(axis=0) - sub.min(axis=0)
            usable = np.flatnonzero(spread > 0)
            if usable.size == 0:
                return node
            f = int(rng.choice(usable))
            lo, hi = sub[:, f].min(), sub[:, f].max()
            s = float(rng.uniform(lo, hi))
            left = idx[sub[:, f] < s]
            right = idx[sub[:, f] >= s]
            nodes[node][1], nodes[node][2] = f, s
            nodes[node][3] = build(left, depth + 1)
            nodes[node][4] = build(right, depth + 1)
            return node

        build(np.arange(len(x)), 0)
        out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
        out.insert(0, "tree", tree_id)
        out["sample"] = len(x)
        return out

    return grow


def isolation_scores(
    df: DataFrame, columns: list[str], n_trees: int = 100, sample_size: int = 256, seed: int = 42,
    out: str = "anomaly_score",
) -> DataFrame:
    """Add the isolation-forest anomaly score 2^(−E[h(x)] / c(ψ)) (higher = more anomalous)."""
    # Written once, so that the draws of all trees hash plain columns and not what each was derived from.
    df = stored(df, "anomaly_rows")
    n = df.count()
    psi = min(sample_size, n)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    rate = min(1.0, 1.5 * psi / max(n, 1) + 1e-9)
    hashable = [F.col(f"`{c}`") for c in df.columns]

    def draw(t) -> F.Column:
        return F.xxhash64(F.lit(seed), t, *hashable).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)

    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    picked = F.filter(F.transform(trees, lambda t: F.struct(t.alias("tree"), draw(t).alias("u"))), lambda d: d["u"] < F.lit(rate))
    # Few rows are in any sample. The smallest of a row's draws is found by compiled code, the array only for rows that it lets through.
    smallest = F.least(*[draw(F.lit(t)) for t in range(n_trees)]) if n_trees > 1 else draw(F.lit(0))
    samples = df.where((smallest < rate) & (F.size(picked) > 0)).select(*columns, F.explode(picked).alias("d")).select(*columns, "d.tree", "d.u")
    w = Window.partitionBy("tree").orderBy("u")
    samples = samples.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= psi).drop("rk", "u")
    schema = "tree int, node long, feature long, split double, left long, right long, size long, sample long"
    forest = samples.groupBy("tree").applyInPandas(_grow(columns, seed, limit), schema).collect()

    by_tree: dict[int, list] = {}
    for r in forest:
        by_tree.setdefault(r["tree"], []).append(r)
    packed = [_paths(sorted(rows, key=lambda r: r["node"])) for rows in by_tree.values()]
    norm = _c(psi)

    # Only the features travel to Python; the other columns of a row stay where they are.
    @F.pandas_udf("double")
    def score(features: pd.DataFrame) -> pd.Series:
        x = features.to_numpy(dtype=float)
        if norm <= 0:
            return pd.Series(np.full(len(x), 0.5))
        total = np.zeros(len(x))
        first = np.arange(len(x)) * len(columns)
        values = x.ravel()
        for feature, split, children, length, levels in packed:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(levels):
                node = children[2 * node + ~(values[first + feature[node]] < split[node])]
            total += length[node]
        return pd.Series(np.power(2.0, -(total / max(len(packed), 1)) / norm))

    return df.withColumn(out, score(F.struct(*[F.col(f"`{c}`").cast("double").alias(f"f{i}") for i, c in enumerate(columns)])))


def _paths(nodes: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """A tree as arrays: feature, split, both children (a leaf is its own child), path length and number of levels."""
    children = np.array([[r["left"], r["right"]] if r["feature"] >= 0 else [r["node"]] * 2 for r in nodes])
    depth = np.zeros(len(nodes))
    # Parents stand before their children.
    for r in nodes:
        if r["feature"] >= 0:
            depth[[r["left"], r["right"]]] = depth[r["node"]] + 1
    length = depth + np.array([_c(float(r["size"])) for r in nodes])
    feature = np.array([max(r["feature"], 0) for r in nodes])
    return feature, np.array([r["split"] for r in nodes]), children.ravel(), length, int(depth.max())


def remove_anomalies(df: DataFrame, columns: list[str], contamination: float = 0.05, **kw) -> DataFrame:
    """Drop the ``contamination`` share of rows with the highest scores."""
    scored = stored(isolation_scores(df, columns, **kw), "anomaly_scores")
    cut = quantile_values(scored, "anomaly_score", [1.0 - contamination])[0]
    return scored.where(F.col("anomaly_score") <= cut)
