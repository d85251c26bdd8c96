"""Hard negatives for training on vectors: rows of another label that score nearly as high as true matches.

Candidates are dealt into blocks, and each block is kept as a cover tree. Every
vector gets one more component that brings it to a common length, so that inner
products depend on angles alone. Each level of the tree covers its rows within a
smaller angle; an angle to a node's centre therefore bounds the scores of all
rows below it. A search takes the most promising node first, skips nodes whose
scores lie outside all windows asked for, and scores the rows of a leaf exactly.

Scores are whole numbers: components are scaled and rounded down first.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.session import run_dir

#: Candidates of one tree, and anchors that search a tree in one task.
BLOCK, ANCHORS = 20_000, 20_000
#: Rows that a leaf holds at least before it is split, and the angle of a level as a share of that above.
LEAF, STEP = 128, 0.8
#: Largest scaled component; products of up to 8,192 such components add up exactly.
LARGEST = 2**20
#: Angles and bounds are rounded; this share of the largest possible score makes up for it.
SLACK = 1e-6


def matrix(vectors: pa.Array, scale: float) -> np.ndarray:
    """The scaled vectors as rows. Shorter ones end in zeros, which changes no inner product."""
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size.max() if len(size) else 0))
    place = np.arange(out.shape[1]) < size[:, None]
    out[place] = vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale
    return out


@dataclass
class CoverTree:
    """Rows in the order of the tree's leaves, and its nodes: each holds the rows from ``start`` to ``end``."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    length: float
    start: np.ndarray
    end: np.ndarray
    angle: np.ndarray
    #: Number of the first child and of the one after the last; equal for leaves.
    children: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> CoverTree:
        length = float(np.sqrt((rows**2).sum(axis=1).max(initial=0)))
        last = np.sqrt(np.maximum(length**2 - (rows**2).sum(axis=1), 0))
        points = np.c_[rows, last] / (length or 1)
        order, nodes, at = np.arange(len(ids)), [[0, len(ids), 0.0, 0, 0]], 0
        while at < len(nodes):
            start, end = nodes[at][:2]
            mine = order[start:end]
            angles = _angles(points[mine], points[mine[0]])
            nodes[at][2] = widest = float(angles.max(initial=0))
            groups = _cover(points, mine, widest) if len(mine) > LEAF and widest > 1e-6 else []
            nodes[at][3:] = len(nodes), len(nodes) + len(groups)
            for group in groups:
                order[start : start + len(group)] = group
                nodes.append([start, start + len(group), 0.0, 0, 0])
                start += len(group)
            at += 1
        start, end, angle, first, after = (np.array(c) for c in zip(*nodes))
        labels = labels[order]
        # Exact in single precision as long as no sum of products can exceed its 24 bits.
        rows = rows[order].astype(np.float32 if length**2 < 2**24 else np.float64)
        low, high = (np.array([f(labels[a:b], initial=i) for a, b in zip(start, end)]) for f, i in ((np.min, 2**62), (np.max, -(2**62))))
        return cls(ids[order], labels, rows, length, start, end, angle, np.c_[first, after], low, high)

    def search(self, row: np.ndarray, own_id: int, own_label: int, same: bool, low: np.ndarray, high: np.ndarray, most: int) -> list[list[tuple[int, int]]]:
        """For each window of scores from ``low`` to ``high``: the first ``most`` rows, by higher score, then smaller id, as (-score, id).

        Only rows of the same label, without the anchor itself, or only rows of other labels take part.
        """
        found, least = [[] for _ in low], low.astype(float)
        reach = float(np.sqrt((row.astype(float) ** 2).sum())) * self.length
        row, slack = row.astype(np.float32 if reach < 2**24 else np.float64), SLACK * reach + 1e-6
        queue = [(-np.inf, 0)] if len(self.ids) else []
        while queue:
            bound, node = heappop(queue)
            if -bound < least.min():
                break
            first, after = self.children[node]
            if first < after:
                below = np.arange(first, after)
                if same:
                    below = below[(self.low_label[below] <= own_label) & (self.high_label[below] >= own_label)]
                else:
                    below = below[(self.low_label[below] != own_label) | (self.high_label[below] != own_label)]
                angle = np.arccos(np.clip((self.rows[self.start[below]] @ row) / (reach or 1), -1, 1))
                upper = reach * np.cos(np.maximum(angle - self.angle[below], 0)) + slack
                lower = reach * np.cos(np.minimum(angle + self.angle[below], np.pi)) - slack
                inside = ((upper[:, None] >= least) & (lower[:, None] <= high)).any(axis=1)
                for bound, child in zip(upper[inside].tolist(), below[inside].tolist()):
                    heappush(queue, (-bound, child))
                continue
            part = slice(self.start[node], self.end[node])
            scores, ids = self.rows[part] @ row, self.ids[part]
            fits = ((self.labels[part] == own_label) == same) & (ids != own_id) & (scores >= least.min())
            if not fits.any():
                continue
            scores, ids = scores[fits], ids[fits]
            for i, last in enumerate(high):
                new = np.flatnonzero((scores >= least[i]) & (scores <= last))
                if len(new):
                    found[i] = sorted(found[i] + [(-int(s), int(n)) for s, n in zip(scores[new], ids[new])])[:most]
                    if len(found[i]) == most:
                        least[i] = max(least[i], -found[i][-1][0])
        return found


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ centre, -1, 1))


def _cover(points: np.ndarray, mine: np.ndarray, widest: float) -> list[np.ndarray]:
    """Groups of rows within the next level's angle of their first row. Centres are further apart than that.

    No groups if they would be too small to be worth their centres: such a node stays a leaf.
    """
    # The levels have the same angles in all branches.
    level = np.pi * STEP ** (np.floor(np.log(widest / np.pi) / np.log(STEP)) + 1)
    groups, covered = [], 0
    while len(mine):
        near = _angles(points[mine], points[mine[0]]) <= level
        near[0] = True
        groups.append(mine[near])
        mine = mine[~near]
        covered += len(groups[-1])
        if len(groups) % 64 == 0 and covered < 8 * len(groups):
            return []
    return groups


def _build(scale: float):
    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        rows = matrix(table.column("vector").chunk(0), scale)
        # Of rows that share an id, the first by label, then vector counts.
        order = np.lexsort((*rows.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        tree = CoverTree.of(ids[order], labels[order], np.floor(rows[order]))
        return pa.table({"block": table.column("block")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    return build


def _search(scale: float, same: bool, most: int):
    def search(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(trees) and len(anchors):
            tree, anchors = pickle.loads(trees.column("tree")[0].as_py()), anchors.combine_chunks()
            rows = np.floor(matrix(anchors.column("vector").chunk(0), scale))
            size = max(tree.rows.shape[1], rows.shape[1])
            rows = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
            tree.rows = np.pad(tree.rows, ((0, 0), (0, size - tree.rows.shape[1])))
            for row, anchor, label, low, high in zip(rows, *(anchors.column(c).to_pylist() for c in ("id", "label", "low", "high"))):
                windows = tree.search(row, anchor, label, same, np.array(low, float), np.array(high, float), most)
                out += [(anchor, last, -score, found) for last, window in zip(high, windows) for score, found in window]
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.int64(), pa.int64()))], ["anchor", "window", "score", "found"])

    return search


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    scale: float = 256, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a window of scores.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. Higher scores come first, then smaller ids.
    ``anchors`` is a condition on the rows of ``vectors``. An anchor's positives
    are its first ``positives`` other rows of the same label. A negative scores
    from ``least_percent`` to ``most_percent`` percent of the positive's score;
    the first ``negatives`` are returned, or all if there are fewer. A negative
    positive score has no such window.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. All anchors are compared with all
    rows. Rows with a null id, label or vector, or with a component that is null,
    not finite or 2^20 or more after scaling, take no part. Of rows that share an
    id, the first by label, then vector counts. Of vectors of different length,
    the shorter one ends in zeros.
    """
    spark = vectors.sparkSession
    home = run_dir(spark, "hard-negatives")
    valid = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor"))
    # Nulls fail the test, and so does NaN, which is above all numbers.
    valid = valid.where("id IS NOT NULL AND label IS NOT NULL").where(F.forall("vector", lambda x: F.abs(x.cast("double") * scale) < LARGEST))
    blocks = max(1, -(-vectors.count() // BLOCK))
    candidates = valid.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    trees = _stored(candidates.groupBy("block").applyInArrow(_build(scale), "block long, tree binary"), f"{home}/trees")
    chosen = _stored(valid.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), f"{home}/anchors")
    parts = max(1, -(-chosen.count() // ANCHORS))

    def everywhere(df: DataFrame, column: str, values: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(values - 1)).cast("array<long>")))

    def best(of: DataFrame, same: bool, most: int) -> DataFrame:
        """The first rows of each anchor and window, over all trees."""
        asked = everywhere(of.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))), "block", blocks)
        found = everywhere(trees, "part", parts).groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
        found = found.applyInArrow(_search(scale, same, most), "anchor long, window double, score long, found long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anywhere = chosen.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    matched = _stored(best(anywhere, True, positives).select("anchor", F.col("found").alias("positive"), F.col("score").alias("positive_score")), f"{home}/positives")
    low, high = F.expr(f"({least_percent} * positive_score + 99) DIV 100"), F.expr(f"({most_percent} * positive_score) DIV 100")
    matched = matched.where("positive_score >= 0").withColumn("window", high.cast("double"))
    windows = matched.select("anchor", low.cast("double").alias("low"), F.col("window").alias("high")).distinct()
    windows = windows.groupBy("anchor").agg(F.collect_list(F.struct("high", "low")).alias("windows"))
    asked = chosen.join(windows, chosen.id == windows.anchor).select("id", "label", "vector", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"))
    return best(asked, False, negatives).join(matched, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
