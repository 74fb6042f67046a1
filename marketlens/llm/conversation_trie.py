"""The trie of all conversation prefixes, with what sharing them would save.

The trie is peeled from its leaves.  At the greatest depth every conversation
is a node.  Stripping the last turn regroups the nodes under their parents;
the conversations that end at that depth join them, and counts, leaves and
savings are summed on the way, so that one descent finds and measures all
nodes.

Conversations are sorted by their turns first, which puts every subtree in one
stretch of rows.  Each task peels its own stretch.  Only the prefixes of its
first and last conversation may go on in a neighbouring stretch; they are
handed on as two *open paths*, which further rounds peel in the same way.  A
prefix that very many conversations share is thus spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import text_or_empty

#: Stretches whose open paths one task of the next round peels.
STRETCHES_TOGETHER = 256
#: Conversation ids joined to one text before they are hashed, as a power of two.
IDS_TOGETHER_BITS = 16

#: What is summed (or, for ids, the least taken) over the subtree of a node.
MEASURES = ("n_convs", "conv_id", "ends_with", "n_children", "n_leaves", "saved_tokens")
N_CONVS, CONV_ID, ENDS_WITH, N_CHILDREN, N_LEAVES, SAVED = range(len(MEASURES))
NO_ID = np.iinfo(np.int64).max

NUMBERS = ("depth", *MEASURES, "parent_conv_id")
NAMES = ("node", "parent")
PATH = ("turns", "lengths", "held")
PEELED = pa.schema([(name, pa.int64()) for name in NUMBERS] + [(name, pa.list_(pa.int64())) for name in NAMES + PATH])
PEELED_TYPE = ", ".join([f"{name} long" for name in NUMBERS] + [f"{name} array<long>" for name in NAMES + PATH])


def _nothing(n: int) -> np.ndarray:
    measures = np.zeros((len(MEASURES), n), np.int64)
    measures[[CONV_ID, ENDS_WITH]] = NO_ID
    return measures


def _combined(measures: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """``measures`` of neighbouring entries, taken together from each of ``firsts`` on."""
    return np.array([(np.minimum if row in (CONV_ID, ENDS_WITH) else np.add).reduceat(measures[row], firsts)
                     for row in range(len(MEASURES))])


@dataclass
class Paths:
    """Sorted conversations: their depths, two hashes and a length for every
    turn, and the measures of every node on the way (``depth + 1`` of them)."""

    depths: np.ndarray
    turns: np.ndarray
    lengths: np.ndarray
    held: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Paths:
        """``held`` of a row has the measures of all its nodes, or of the last one only."""
        depths = batch["lengths"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = batch["held"].value_lengths().to_numpy(zero_copy_only=False) // len(MEASURES)
        held, flat = _nothing(int((depths + 1).sum())), batch["held"].flatten().to_numpy().reshape(-1, len(MEASURES))
        into = np.repeat(np.cumsum(depths + 1) - np.cumsum(sizes), sizes) + np.arange(len(flat))
        held[:, into] = flat.T
        return cls(depths, batch["turns"].flatten().to_numpy().reshape(-1, 2), batch["lengths"].flatten().to_numpy(), held)

    def write(self) -> pa.RecordBatch:
        turns = np.split(self.turns, np.cumsum(self.depths)[:-1])
        columns = [[t.ravel() for t in turns], np.split(self.lengths, np.cumsum(self.depths)[:-1]),
                   [h.T.ravel() for h in np.split(self.held, np.cumsum(self.depths + 1)[:-1], axis=1)]]
        rest = [pa.nulls(len(turns), field.type) for field in list(PEELED)[:-len(PATH)]]
        return pa.RecordBatch.from_arrays(rest + [pa.array(c, pa.list_(pa.int64())) for c in columns], schema=PEELED)

    def __add__(self, more: Paths) -> Paths:
        return Paths(np.append(self.depths, more.depths), np.concatenate([self.turns, more.turns]),
                     np.append(self.lengths, more.lengths), np.hstack([self.held, more.held]))

    def path(self, row: int, held: np.ndarray) -> Paths:
        """One path of these, holding other measures."""
        stop = int(self.depths[:row + 1].sum())
        turns = slice(stop - int(self.depths[row]), stop)
        return Paths(self.depths[row:row + 1], self.turns[turns], self.lengths[turns], held)

    def shared_depths(self) -> np.ndarray:
        """For each path, how many first turns it shares with the one before it; -1 for the first."""
        shared = np.minimum(self.depths, np.append(0, self.depths[:-1]))
        starts = np.cumsum(self.depths) - self.depths
        rows = np.repeat(np.arange(len(shared)), shared)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(shared) - shared, shared)
        before = np.append(0, starts[:-1])
        unlike = np.flatnonzero((self.turns[starts[rows] + place] != self.turns[before[rows] + place]).any(axis=1))
        changed, first = np.unique(rows[unlike], return_index=True)
        shared[changed] = place[unlike[first]]
        shared[0] = -1
        return shared


def peel(paths: Paths, last_round: bool) -> tuple[list[pa.RecordBatch], Paths | None]:
    """The finished nodes of sorted ``paths`` and, unless this is the last round, the open paths at both ends."""
    n_paths, depths, shared = len(paths.depths), paths.depths, paths.shared_depths()
    turn_starts, held_starts = np.cumsum(depths) - depths, np.cumsum(depths + 1) - depths - 1
    sums = np.vstack([np.zeros((1, 2), np.uint64), np.cumsum(paths.turns.view(np.uint64), axis=0)])
    name = lambda rows, depth: (sums[turn_starts[rows] + depth] - sums[turn_starts[rows]]).view(np.int64)  # of a prefix
    ends = [_nothing(int(depths[row]) + 1) for row in (0, n_paths - 1)]
    from_below, children, finished = _nothing(n_paths), None, []

    for depth in range(int(depths.max()), -2, -1):
        rows = np.flatnonzero(depths >= depth)
        firsts = np.flatnonzero(shared[rows] < depth) if depth >= 0 else np.zeros(0, np.int64)
        tops, is_open = rows[firsts], np.zeros(len(firsts), bool)
        if depth >= 0:
            entries = np.stack([paths.held[:, held_starts[rows] + depth], from_below[:, rows]])
            nodes = np.add(*entries)
            nodes[[CONV_ID, ENDS_WITH]] = np.minimum(*entries)[[CONV_ID, ENDS_WITH]]
            nodes = _combined(nodes, firsts)
            if not last_round:
                for end, row, node in ((0, 0, 0), (1, n_paths - 1, -1)):
                    if depths[row] >= depth and not is_open[node]:
                        ends[end][:, depth], is_open[node] = nodes[:, node], True
        if children is not None:  # their parents are known now
            child_tops, child_measures = children
            above = np.searchsorted(tops, child_tops, "right") - 1
            has_parent = np.zeros(len(child_tops), bool) if depth < 0 else ~is_open[above]
            parent_ids = nodes[CONV_ID][above] if depth >= 0 else np.zeros(len(child_tops), np.int64)
            ids = lambda values, missing: pa.array(values, pa.int64(), mask=missing)
            named = lambda at, missing=None: pa.ListArray.from_arrays(
                pa.array(np.arange(0, 2 * len(child_tops) + 1, 2), pa.int32()), pa.array(name(child_tops, at).ravel()),
                mask=None if missing is None else pa.array(missing))
            columns = [pa.array(np.full(len(child_tops), depth + 1)), *map(pa.array, child_measures), ids(parent_ids, ~has_parent),
                       named(depth + 1), named(max(depth, 0), has_parent | (depth < 0))]
            columns[1 + ENDS_WITH] = ids(child_measures[ENDS_WITH], child_measures[ENDS_WITH] == NO_ID)
            nulls = [pa.nulls(len(child_tops), kind) for kind in [pa.list_(pa.int64())] * len(PATH)]
            finished.append(pa.RecordBatch.from_arrays(columns + nulls, schema=PEELED))
        if depth < 0:
            break
        tops, nodes = tops[~is_open], nodes[:, ~is_open]
        nodes[N_LEAVES] += nodes[N_CHILDREN] == 0
        if depth:
            nodes[SAVED] += (nodes[N_CONVS] - 1) * paths.lengths[turn_starts[tops] + depth - 1]
        children = tops, nodes
        from_below[:, rows] = _nothing(len(rows))
        from_below[:, tops] = nodes
        from_below[ENDS_WITH, tops], from_below[N_CHILDREN, tops] = NO_ID, 1
    if last_round:
        return finished, None
    first = paths.path(0, ends[0])
    return finished, first if n_paths == 1 else first + paths.path(n_paths - 1, ends[1])


def _peel_stretch(last_round: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = None
        for batch in (b for b in batches if len(b)):
            finished, paths = peel(Paths.read(batch) if paths is None else paths + Paths.read(batch), False)
            yield from finished
        if paths is not None:
            yield from peel(paths, True)[0] if last_round else [paths.write()]
    return run


def _endings(conversations: DataFrame) -> DataFrame:
    """Per distinct sequence of turns its least ``conv_id`` and the digest of all its ids.

    Stretches of ids are joined first, all over the cluster; one task then
    only has to pass the finished texts of a sequence to the hash in order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed, rows = None, None, []
        for batch in batches:
            for first, second, least, ids in zip(*(batch[name].to_pylist() for name in ("first", "second", "least", "ids"))):
                if (first, second) == current:
                    hashed.update(b"," + ids.encode())
                    continue
                if current is not None:
                    rows.append((ends_with, hashed.hexdigest()))
                current, hashed, ends_with = (first, second), sha256(ids.encode()), least
            yield pa.RecordBatch.from_pylist([dict(zip(("ends_with", "ends_sha256"), row)) for row in rows], RESULT)
            rows = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"ends_with": ends_with, "ends_sha256": hashed.hexdigest()}], RESULT)

    RESULT = pa.schema([("ends_with", pa.int64()), ("ends_sha256", pa.string())])
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (conversations.groupBy("first", "second", F.shiftright("conv_id", IDS_TOGETHER_BITS).alias("stretch"))
            .agg(F.min("conv_id").alias("least"), ids.alias("ids"))
            .repartition("first", "second").sortWithinPartitions("first", "second", "stretch")
            .mapInArrow(digest, "ends_with long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Every distinct sequence of first turns is a node; the root, of depth 0, has
    none.  Returns per node: ``conv_id``, the least conversation that starts
    with it; ``depth``; ``parent_conv_id``; ``n_convs``, how many start with
    it; ``n_children``; ``n_leaves``; ``saved_tokens``, the characters that
    storing it and all nodes below once would save; and ``ends_sha256`` over
    the ids of the conversations that end there, joined by commas.

    ``conversations`` may name further ``conv_id`` without turns; they end at
    the root.  Turns are ordered by ``turn``, null first; turns with equal
    numbers by a hash of what they say.  Null roles and texts count as empty,
    rows without ``conv_id`` are left out, repeated rows are turns of their own,
    other columns are ignored, long texts count whole, and an empty table gives
    an empty result.  A conversation takes a few dozen bytes a turn in a task.
    """
    said = F.struct(text_or_empty("role"), text_or_empty("text"))
    turn = F.struct(F.col("turn").isNotNull(), "turn", F.xxhash64(F.lit(1), said).alias("a"), F.xxhash64(F.lit(2), said).alias("b"),
                    F.char_length(text_or_empty("text")).cast("long").alias("length"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    # Hashes depend on the place, so that the sum over a prefix names it.
    placed = F.flatten(F.transform("said", lambda t, i: F.array(F.xxhash64(i, t["a"]), F.xxhash64(i, t["b"]))))
    whole = (ordered.select(F.col("conv_id").cast("long"), placed.alias("turns"), F.col("said.length").alias("lengths"))
             .withColumns({"first": F.xxhash64(F.lit(1), "turns"), "second": F.xxhash64(F.lit(2), "turns")}).checkpoint())

    ends = F.struct(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    zero = F.lit(0).cast("long")
    paths = (whole.groupBy("first", "second").agg(F.first("turns").alias("turns"), F.first("lengths").alias("lengths"), ends.alias("e"))
             .select("turns", "lengths", F.array("e.n", "e.least", "e.least", zero, zero, zero).alias("held")))
    stretches, nodes = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), []
    while True:
        stretched = paths.repartitionByRange(stretches, "turns") if stretches > 1 else paths.coalesce(1)
        peeled = (stretched.sortWithinPartitions("turns")
                  .mapInArrow(_peel_stretch(stretches == 1), PEELED_TYPE).checkpoint())
        nodes.append(peeled.where("depth is not null").drop(*PATH))
        if stretches == 1:
            break
        paths, stretches = peeled.where("depth is null").select(*PATH), -(-stretches // STRETCHES_TOGETHER)

    every = nodes[0]
    for later in nodes[1:]:
        every = every.union(later)
    opened = nodes[-1]
    for later in nodes[1:-1]:
        opened = opened.union(later)
    opened = opened.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_with"]
    linked = (every.where("parent is null").select(*columns)
              .union(every.where("parent is not null").join(opened, "parent").withColumn("parent_conv_id", F.col("found")).select(*columns)))
    return (linked.where("ends_with is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256)).drop("ends_with")
            .union(linked.where("ends_with is not null").join(_endings(whole), "ends_with").drop("ends_with")))
