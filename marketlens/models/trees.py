"""Regression trees grown over binned features, one distributed pass per level.

Boosting fits many trees to the same features.  So the features are binned
once and kept as arrays, one block per partition; a tree level then takes one
pass that adds up weights and targets per node, feature and bin.  Only these
sums, whose size does not depend on the number of rows, come to the driver,
which picks the splits.

Trees are complete: a node that is not split sends all its rows to the left, so
every row ends at one of the ``2 ** depth`` places of the last level.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
#: Rows from which the borders of the bins are taken.
BORDER_ROWS = 100_000
#: Most rows in one block, and fewest that are worth a task of their own: a pass
#: over fewer costs less than starting the task, and takes cores from other fits.
BLOCK_ROWS, TASK_ROWS = 1_000_000, 100_000
#: Most rows in one array where a block keeps numbers of many models beside its rows.
PIECE_ROWS = 65_536
#: Bytes of sums that the driver adds up itself; more are added up by the executors.
DRIVER_BYTES = 32_000_000
#: Values per leaf and block from which a median is first estimated.
MEDIAN_GRID = 256
NO_SPLIT = MAX_BINS  # no bin lies above it


@dataclass
class Tree:
    features: np.ndarray  # per inner node, level by level: the feature it splits by
    bins: np.ndarray      # and the last bin that goes left
    gains: np.ndarray     # decrease of the weighted squared error per feature
    values: np.ndarray    # per place of the last level


@dataclass(frozen=True)
class TreeSetting:
    depth: int
    per_split: str
    min_rows: int
    seed: int


def feature_matrix(arrays: pa.Array) -> np.ndarray:
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def bin_borders(sample: np.ndarray) -> list[np.ndarray]:
    """Up to ``MAX_BINS - 1`` borders per feature, midway between neighbouring values, at even shares of the rows."""
    borders = []
    for column in sample.T:
        values, counts = np.unique(column[~np.isnan(column)], return_counts=True)
        between = (values[:-1] + values[1:]) / 2
        if len(between) >= MAX_BINS:
            below = counts.cumsum()[:-1]
            wanted = np.arange(1, MAX_BINS) * counts.sum() / MAX_BINS
            after = np.searchsorted(below, wanted).clip(1, len(below) - 1)
            between = between[np.unique(after - (wanted - below[after - 1] < below[after] - wanted))]
        borders.append(between)
    return borders


def binned(features: np.ndarray, borders: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(b, column) for b, column in zip(borders, features.T)], axis=1).astype(np.uint8)


def places(bins: np.ndarray, features: np.ndarray, last_left: np.ndarray, levels: int) -> np.ndarray:
    """Each row's place in the given level of a tree."""
    flat, first = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
    node, last_left = np.zeros(len(bins), np.int64), last_left.astype(np.uint8)
    for _ in range(levels):
        at = features[node]
        at += first
        right = flat[at] > last_left[node]
        node *= 2
        node += 1
        node += right
    return node - (2 ** levels - 1)


def binned_blocks(rows: DataFrame, numbers: list[str], count: int, seed: int,
                  models: int | None = None) -> tuple[RDD, list[np.ndarray]]:
    """``(bins, *numbers)`` arrays of all rows, and the borders of the bins.

    A partition has one block, or pieces of it where ``models`` are to be fitted together.
    """
    rows = rows.select(vector_to_array("features").alias("x"), F.array(*[F.col(c).cast("double") for c in numbers]).alias("y"))
    some = rows if count <= BORDER_ROWS else rows.sample(BORDER_ROWS / count, seed)
    borders = bin_borders(feature_matrix(some.select("x").toArrow().column(0)))

    def pack(batches):
        for batch in batches:
            if len(batch):
                found = feature_matrix(batch.column(1)).astype(float)
                if np.isnan(found).any():
                    raise ValueError(f"{' and '.join(numbers)} must not be null or NaN")
                yield pa.record_batch({"bins": [binned(feature_matrix(batch.column(0)), borders).tobytes()],
                                       "numbers": [found.tobytes()]})

    def join(packed):
        packed = list(packed)
        if packed:
            bins = np.frombuffer(b"".join(p.bins for p in packed), np.uint8).reshape(-1, len(borders))
            found = np.frombuffer(b"".join(p.numbers for p in packed)).reshape(len(bins), -1).T.copy()
            size = len(bins) if models is None else PIECE_ROWS
            for start in range(0, len(bins), size):
                yield bins[start:start + size], *found[:, start:start + size]

    cores = rows.sparkSession.sparkContext.defaultParallelism
    full = cores * -(-count // (cores * BLOCK_ROWS))  # all cores have equally many blocks
    tasks = max(1, min(full, count * (models or 1) // TASK_ROWS))
    return rows.mapInArrow(pack, "bins binary, numbers binary").repartition(tasks).rdd.mapPartitions(join), borders


def added_up(parts: RDD) -> np.ndarray:
    return parts.treeReduce(np.add, depth=1 if parts.getNumPartitions() <= 64 else 2)


def _best_splits(sums: np.ndarray, allowed: np.ndarray, min_rows: int) -> tuple[np.ndarray, ...]:
    """Feature, last left bin and gain per node from (rows, weights, targets) by feature, node and bin."""
    left = sums.cumsum(axis=3)
    whole = left[..., -1:]
    right = whole - left
    fits = allowed.T[:, :, None] & (left[0] >= min_rows) & (right[0] >= min_rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = left[2] ** 2 / left[1] + right[2] ** 2 / right[1]
        gain = apart - whole[2] ** 2 / whole[1]
    gain = np.where(fits & (gain > 1e-12 * apart), gain, 0.0).transpose(1, 0, 2).reshape(len(allowed), -1)
    best = gain.argmax(axis=1)
    return best // MAX_BINS, best % MAX_BINS, gain[np.arange(len(best)), best]


def grow(blocks: RDD, targets: Callable, width: int, depth: int, min_rows: int, per_split: str, seed: int) -> Tree:
    """One tree that lowers the squared error of ``targets(block)``: the weights (``None``: all 1) and targets of its rows.

    Every node chooses among ``per_split`` random features (or 'all').  Leaf
    values are the weighted means of their rows' targets.
    """
    draw = np.random.default_rng(seed)
    wanted = width if per_split == "all" else min(int(per_split), width)
    features, bins, gains = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(width)
    open_nodes, means = np.ones(1, bool), np.zeros(1)
    for level in range(depth):
        nodes = 2 ** level
        feature, last_left, gain = np.zeros(nodes, np.int64), np.full(nodes, NO_SPLIT), np.zeros(nodes)
        below = np.repeat(means, 2)
        if open_nodes.any():
            allowed = (draw.random((nodes, width)).argsort(axis=1) < wanted) & open_nodes[:, None]
            used = np.flatnonzero(allowed.any(axis=0))

            def level_sums(block, features=features, bins=bins, level=level, nodes=nodes, used=used):
                weights, target = targets(block)
                first = places(block[0], features, bins, level) * MAX_BINS
                added = [target] if weights is None else [weights, weights * target]
                sums = np.empty((1 + len(added), len(used), nodes * MAX_BINS))
                for i, column in enumerate(used):
                    key = first + block[0][:, column]
                    sums[0, i] = np.bincount(key, minlength=nodes * MAX_BINS)
                    for j, numbers in enumerate(added, start=1):
                        sums[j, i] = np.bincount(key, numbers, nodes * MAX_BINS)
                return sums

            sums = added_up(blocks.map(level_sums)).reshape(-1, len(used), nodes, MAX_BINS)
            sums = sums[[0, 0, 1]] if len(sums) == 2 else sums  # without weights, rows weigh 1
            drawn, last_left, gain = _best_splits(sums, allowed[:, used], min_rows)
            feature, chosen = used[drawn], sums[:, drawn, np.arange(nodes)]
            left = np.where(np.arange(MAX_BINS) <= last_left[:, None], chosen, 0.0).sum(axis=2)
            whole = chosen.sum(axis=2)
            split = gain > 0
            feature, last_left = np.where(split, feature, 0), np.where(split, last_left, NO_SPLIT)
            sides = np.stack([np.where(split, left, whole), np.where(split, whole - left, 0.0)], axis=2).reshape(3, -1)
            below = np.divide(sides[2], sides[1], out=below, where=(sides[1] > 0) & np.repeat(open_nodes, 2))
            np.add.at(gains, feature, gain)
        open_nodes, means = np.repeat(gain > 0, 2), below
        features, bins = np.concatenate([features, feature]), np.concatenate([bins, last_left])
    return Tree(features, bins, gains, means)


def grow_together(blocks: RDD, learned: Callable, width: int, settings: dict[int, TreeSetting], turn: int) -> dict[int, list[Tree]]:
    """One tree per setting, all grown in the same passes, one pass per level.

    ``learned(block, i)`` gives the bins and targets of the rows from which tree
    ``i`` learns.  Returned are each tree's versions of depth 1, 2 and so on:
    a tree of less depth is the start of a deeper one.
    """
    grown = {i: [Tree(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(width), np.zeros(1))] for i in settings}
    open_nodes = {i: np.zeros(1, np.int64) for i in settings}
    for level in range(max(s.depth for s in settings.values())):
        nodes, work = 2 ** level, {}
        for i, s in settings.items():
            if level < s.depth and len(open_nodes[i]):
                wanted = width if s.per_split == "all" else min(int(s.per_split), width)
                order = np.random.default_rng([s.seed, turn, level]).random((nodes, width))[open_nodes[i]].argsort(axis=1)
                number = np.full(nodes, -1)
                number[open_nodes[i]] = np.arange(len(open_nodes[i]))
                work[i] = grown[i][-1].features, grown[i][-1].bins, number, np.sort(order[:, :wanted], axis=1).T, s.min_rows
        best = _level_splits(blocks, learned, level, work) if work else {}
        for i, s in settings.items():
            if level >= s.depth:
                continue
            tree, at = grown[i][-1], open_nodes[i]
            feature, last_left, gains = np.zeros(nodes, np.int64), np.full(nodes, NO_SPLIT), tree.gains.copy()
            below, open_nodes[i] = np.repeat(tree.values, 2).reshape(-1, 2), at[:0]
            if i in best:
                chosen, last, gain, rows, means = best[i]
                split = gain > 0
                feature[at[split]], last_left[at[split]] = chosen[split], last[split]
                below[at] = np.where(rows > 0, means, below[at])
                np.add.at(gains, chosen, gain)
                open_nodes[i] = (2 * at[:, None] + np.arange(2))[split[:, None] & (rows >= 2 * s.min_rows)]
            grown[i].append(Tree(np.concatenate([tree.features, feature]), np.concatenate([tree.bins, last_left]), gains, below.ravel()))
    return {i: trees[1:] for i, trees in grown.items()}


def _level_splits(blocks: RDD, learned: Callable, level: int, work: dict[int, tuple]) -> dict[int, tuple]:
    """Per tree, for its open nodes: feature, last left bin, gain, and the rows and means of both sides."""
    def level_sums(part):
        total = {}
        for block in part:
            for i, (features, bins, number, columns, _) in work.items():
                rows, target = learned(block, i)
                node = number.take(places(rows, features, bins, level))
                inside = node >= 0
                if not inside.all():
                    rows, target, node = rows[inside], target[inside], node[inside]
                flat, first, start = rows.ravel(), np.arange(len(rows)) * rows.shape[1], node * MAX_BINS
                size = columns.shape[1] * MAX_BINS
                sums = total.setdefault(i, np.zeros((2, len(columns), size)))
                for j, column in enumerate(columns):
                    key = start + flat.take(first + column.take(node))
                    sums[0, j] += np.bincount(key, minlength=size)
                    sums[1, j] += np.bincount(key, target, size)
        return total.items()

    def best(found):
        i, sums = found
        columns, min_rows = work[i][3:]
        wanted, nodes = columns.shape
        sums = sums.reshape(2, wanted, nodes, MAX_BINS)
        drawn, last, gain = _best_splits(sums[[0, 0, 1]], np.ones((nodes, wanted), bool), min_rows)
        chosen = sums[:, drawn, np.arange(nodes)]
        whole = chosen.sum(axis=2)
        left = np.where((np.arange(MAX_BINS) <= last[:, None]) | (gain <= 0)[:, None], chosen, 0.0).sum(axis=2)
        rows, targets = np.stack([left, whole - left], axis=2)
        rows = np.where(gain[:, None] > 0, rows, np.stack([whole[0], np.zeros(nodes)], axis=1))
        return i, (columns[drawn, np.arange(nodes)], last, gain, rows, targets / np.maximum(rows, 1))

    parts = blocks.mapPartitions(level_sums)
    if blocks.getNumPartitions() * sum(16 * MAX_BINS * w[3].size for w in work.values()) > DRIVER_BYTES:
        tasks = min(len(work), blocks.context.defaultParallelism)
        return dict(parts.reduceByKey(np.add, tasks).map(best).collect())
    total = {}
    for i, sums in parts.collect():
        total[i] = total[i] + sums if i in total else sums
    return dict(map(best, total.items()))


def _grouped(place: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, place = values.argsort(), place.astype(np.min_scalar_type(place.max(initial=0)))
    order = order[place[order].argsort(kind="stable")]
    return place[order], values[order]


def leaf_medians(blocks: RDD, tree: Tree, residuals: Callable, depth: int) -> np.ndarray:
    """Exact lower median of ``residuals(block)`` per place of the tree's last level (0 for places without rows).

    Evenly spaced values of each block bound every median; a second pass
    fetches the values between the bounds, unless the first had them all.
    """
    leaves, features, bins = 2 ** depth, tree.features, tree.bins

    def spaced(block):
        place, values = _grouped(places(block[0], features, bins, depth), residuals(block))
        counts = np.bincount(place, minlength=leaves)
        steps = np.minimum(counts, MEDIAN_GRID)
        leaf = np.repeat(np.arange(leaves), steps)
        step = np.arange(len(leaf)) - np.repeat(steps.cumsum() - steps, steps)
        first, last = step * counts[leaf] // steps[leaf], (step + 1) * counts[leaf] // steps[leaf]
        return counts, leaf, values[(counts.cumsum() - counts)[leaf] + (first + last - 1) // 2], last - first

    found = blocks.map(spaced).collect()
    counts = sum(f[0] for f in found)
    filled = counts > 0
    middle = (counts - 1) // 2

    def at_rank(leaf, values, times, ranks):
        """The value at each leaf's rank, counted from 0, among values that stand for ``times`` rows."""
        order = np.lexsort((values, leaf))
        totals = times[order].cumsum()
        before = np.concatenate([[0], np.bincount(leaf, times, leaves).cumsum()[:-1]])
        at = np.searchsorted(totals, before + ranks, side="right").clip(0, len(order) - 1)
        return np.where(filled, values[order][at], 0.0)

    leaf, values, times = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
    if times.max() == 1:
        return at_rank(leaf, values, times, middle)
    slack = sum(-(-f[0] // MEDIAN_GRID) for f in found)
    low = np.where(middle < slack, -np.inf, at_rank(leaf, values, times, np.maximum(middle - slack, 0)))
    high = np.where(middle + slack >= counts, np.inf, at_rank(leaf, values, times, np.minimum(middle + slack, counts - 1)))

    def between(block):
        place, values = places(block[0], features, bins, depth), residuals(block)
        below = np.bincount(place[values < low[place]], minlength=leaves)
        near = (values >= low[place]) & (values <= high[place])
        place, values = _grouped(place[near], values[near])
        starts = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (values[1:] != values[:-1])])[:len(place)])
        return below, place[starts], values[starts], np.diff(np.append(starts, len(place)))

    found = blocks.map(between).collect()
    leaf, values, times = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
    return at_rank(leaf, values, times, middle - sum(f[0] for f in found))
