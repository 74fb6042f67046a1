"""Nearest neighbours by cosine, found through random projections.

Gaussian projections are stable: the squared distance of two projected
vectors is their true squared distance times a chi-square variable.  A few
projections therefore say how near a vector is likely to be.  They are indexed
by kd-trees, and each query takes leaves in the order of their projected
distance and verifies the vectors in them.  It stops at the leaf where the
chi-square test says that a nearer vector would have been met before with
probability ``confidence``.

The top of the tree, fitted on a bounded sample, cuts the table into cells,
and a cell is cut into blocks that fit a task.  The sample also gives every
query a first distance to beat, so that it is only sent to cells that pass the
same test.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projections; an even number, for which chi-square has a closed form.
PROJECTIONS = 8
#: Vectors in the sample that the cells are fitted on, about.
SAMPLE_ROWS = 20_000
#: The table is halved this many times.
CELL_LEVELS = 5
#: Numbers that the vectors of one block may hold, and vectors in a leaf.
BLOCK_VALUES = 4_000_000
LEAF_ROWS = 256

FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        term, above = exp(-middle / 2), 0.0
        for i in range(degrees // 2):
            above += term
            term *= middle / 2 / (i + 1)
        low, high = (middle, high) if 1 - above < share else (low, middle)
    return high


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column of equal lengths, in double precision and of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def halves(points: np.ndarray, done) -> Iterator[tuple[np.ndarray, list]]:
    """Halve ``points`` along their widest side until ``done(rows, cuts)``: row numbers and cuts of every part."""
    open_parts = [(np.arange(len(points)), [])]
    while open_parts:
        rows, cuts = open_parts.pop()
        if done(rows, cuts):
            yield rows, cuts
            continue
        part = points[rows]
        side = int(np.argmax(np.ptp(part, axis=0))) if len(rows) else 0
        order = np.argsort(part[:, side], kind="stable")
        middle = len(rows) // 2
        cut = float(part[order[middle], side]) if len(rows) else 0.0
        open_parts.append((rows[order[middle:]], cuts + [(side, cut, True)]))
        open_parts.append((rows[order[:middle]], cuts + [(side, cut, False)]))


@dataclass
class Cells:
    """Projections, the boxes that the sample gave, and the sample itself."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ids: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, sample: np.ndarray, seed: int) -> Cells:
        directions = np.random.default_rng(seed).standard_normal((sample.shape[1], PROJECTIONS))
        boxes = [cuts for _, cuts in halves(sample @ directions, lambda rows, cuts: len(cuts) == CELL_LEVELS)]
        low, high = np.full((2, len(boxes), PROJECTIONS), np.inf)
        low = -low
        for box, cuts in enumerate(boxes):
            for side, cut, above in cuts:
                if above:
                    low[box, side] = max(low[box, side], cut)
                else:
                    high[box, side] = min(high[box, side], cut)
        once = np.unique(ids, return_index=True)[1]
        return cls(directions, low, high, ids[once], sample[once])

    def nearest_in_sample(self, query_id: int, query: np.ndarray, k: int) -> Nearest:
        nearest, scores = Nearest(query_id, query, k), self.sample @ query
        best = np.argpartition(-scores, k)[:k + 1] if len(scores) > k + 1 else slice(None)  # one may be the query itself
        nearest.see(self.ids[best], self.sample[best])
        return nearest

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """The first box around each vector; boxes share no more than their edges."""
        points, cells = vectors @ self.directions, np.zeros(len(vectors), np.int32)
        for box in reversed(range(len(self.low))):
            cells[((points >= self.low[box]) & (points <= self.high[box])).all(axis=1)] = box
        return cells


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a projected point to boxes; a little less, so that rounding loses none."""
    gap = np.maximum(np.maximum(low - point, point - high), 0.0)
    return (gap * gap).sum(axis=1) - 1e-9


class Nearest:
    """The ``k`` best of the candidates seen, ties to the smaller id, each id once."""

    def __init__(self, query_id: int, query: np.ndarray, k: int, least: float = -np.inf):
        self.query_id, self.query, self.k, self.least = query_id, query, k, least
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        close = np.flatnonzero((vectors @ self.query >= self.least - 1e-9) & (ids != self.query_id))
        if not len(close):
            return
        exact = (vectors[close] * self.query).sum(axis=1)  # equal vectors score alike, wherever they stand
        ids, scores = np.append(self.ids, ids[close]), np.append(self.scores, exact)
        order = np.lexsort((ids, -scores))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.k]
        self.ids, self.scores = ids[order[first]], scores[order[first]]
        if len(first) == self.k:
            self.least = max(self.least, self.scores[-1])

    @property
    def reach(self) -> float:
        """Squared distance of the worst candidate that still counts."""
        return max(2 - 2 * self.least, 0.0)


def search_block(ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray, wanted: list[Nearest], limit: float) -> None:
    """Show every query the vectors of the block that may be near it."""
    points = vectors @ directions
    leaves = [rows for rows, _ in halves(points, lambda rows, cuts: len(rows) <= LEAF_ROWS)]
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    order, bounds = np.concatenate(leaves), np.cumsum([0] + [len(rows) for rows in leaves])
    ids, vectors = ids[order], vectors[order]
    for nearest in wanted:
        distance = box_distance(nearest.query @ directions, low, high)
        ahead, step = np.argsort(distance, kind="stable"), 2
        while len(ahead) and distance[ahead[0]] <= limit * nearest.reach:
            now, ahead, step = ahead[:step], ahead[step:], step * 2
            for leaf in now[distance[now] <= limit * nearest.reach]:
                nearest.see(ids[bounds[leaf]:bounds[leaf + 1]], vectors[bounds[leaf]:bounds[leaf + 1]])


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite number, and not all zero."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", confidence: float = 0.98, seed: int = 42) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; equal scores rank by id.  All rows are indexed; a true
    neighbour is missed with a probability of at most ``1 - confidence``.  Rows
    with the query's own id are no candidates, and an id that occurs more than
    once counts once, by its best row.  Rows with a null id, and vectors that
    are null, empty, zero, not finite or of another length than most take no
    part.  Other columns are ignored.  Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("v"))
    table = pick(vectors).where(F.col("id").isNotNull() & _usable(F.col("v")))
    lengths = table.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n_rows = lengths
    table = table.where(F.size("v") == width)
    asked = pick(queries).where(F.col("id").isNotNull() & _usable(F.col("v")) & (F.size("v") == width)).dropDuplicates(["id"])

    in_sample = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, 1_000_000 * SAMPLE_ROWS // n_rows)
    sample = table.where(in_sample).limit(2 * SAMPLE_ROWS).toArrow()
    if not len(sample):
        sample = table.limit(SAMPLE_ROWS).toArrow()
    model = spark.sparkContext.broadcast(Cells.fit(sample["id"].to_numpy(), unit_vectors(sample["v"]), seed))
    limit = chi_square_quantile(confidence, PROJECTIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("cell", pa.array(model.value.cell_of(unit_vectors(batch["v"]))))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every query the cells to search, the score to beat, and what the sample has."""
        cells = model.value
        for batch in batches:
            rows = []
            for query_id, query in zip(batch["id"].to_numpy(), unit_vectors(batch["v"]) if len(batch) else ()):
                nearest = cells.nearest_in_sample(query_id, query, k)
                near = box_distance(query @ cells.directions, cells.low, cells.high) <= limit * nearest.reach
                rows.append((np.flatnonzero(near).tolist(), float(nearest.least), nearest.ids.tolist(), nearest.scores.tolist()))
            columns = list(zip(*rows)) or [()] * 4
            types = pa.list_(pa.int32()), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64())
            for name, values, kind in zip(("cells", "least", "ids", "scores"), columns, types):
                batch = batch.append_column(name, pa.array(values, kind))
            yield batch

    vector_type = table.schema["v"].dataType.simpleString()
    placed = table.mapInArrow(place, f"id long, v {vector_type}, cell int")
    routed = asked.mapInArrow(route, f"id long, v {vector_type}, cells array<int>, least double, ids array<long>, "
                                     "scores array<double>").checkpoint()
    requests = routed.select("id", "v", "least", F.explode("cells").alias("cell"))

    def parts(df: DataFrame) -> Column:
        """How many parts of a bounded size the rows of each cell make."""
        counts = dict(df.groupBy("cell").count().collect())  # one row a cell
        size = max(1, BLOCK_VALUES // width)
        return F.array(*[F.lit(-(-counts.get(cell, 0) // size)) for cell in range(2 ** CELL_LEVELS)])[F.col("cell")]

    def blocks(df: DataFrame, own_name: str, own: Column, other_name: str, other: Column) -> DataFrame:
        """Rows with one part of their own side, once for every part of the other side."""
        every = F.explode(F.when(other > 0, F.sequence(F.lit(0), other - 1)))
        return df.withColumn(own_name, F.pmod(F.xxhash64("id"), own).cast("int")).withColumn(other_name, every)

    row_parts, request_parts = parts(placed), parts(requests)
    keys = ["cell", "row_part", "request_part"]

    def search(rows: pa.Table, requests: pa.Table) -> pa.Table:
        wanted = []
        if len(rows) and len(requests):
            wanted = [Nearest(query_id, query, k, least) for query_id, query, least in
                      zip(requests["id"].to_numpy(), unit_vectors(requests["v"]), requests["least"].to_numpy())]
            search_block(rows["id"].to_numpy(), unit_vectors(rows["v"]), model.value.directions, wanted, limit)
        found = [np.repeat([n.query_id for n in wanted], [len(n.ids) for n in wanted]).astype(np.int64) if wanted else [],
                 np.concatenate([n.ids for n in wanted]) if wanted else [],
                 np.concatenate([n.scores for n in wanted]) if wanted else []]
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = (blocks(placed, "row_part", row_parts, "request_part", request_parts).groupBy(*keys)
             .cogroup(blocks(requests, "request_part", request_parts, "row_part", row_parts).groupBy(*keys))
             .applyInArrow(search, FOUND))
    sampled = (routed.select(F.col("id").alias("query_id"), F.explode(F.arrays_zip("ids", "scores")).alias("s"))
               .select("query_id", F.col("s.ids").alias("vec_id"), F.col("s.scores").alias("score")))
    best = found.union(sampled).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
