"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes.  Fingerprints within ``max_bits`` differing bits are linked, and the
connected groups are the near-duplicates.

The links come from a Gray-order hierarchical index.  Its top nodes are
masked bit patterns: cut into ``max_bits + 2`` blocks, two close fingerprints
agree in at least two blocks, so they meet under the pattern of those blocks,
and Spark deals the patterns out over the cluster.  Under a pattern the
fingerprints are sorted by Gray rank, which puts similar ones side by side;
runs of neighbours share further bits, which their upper nodes hold once.
Comparing two nodes adds up the differences of all bits that they fix, and
beyond ``max_bits`` both groups are pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import spare_name, text_or_empty
from marketlens.llm.components import connected_components
from marketlens.sources.storage import fresh_dir

#: Fingerprints under one pattern that one comparison takes; larger patterns
#: are cut into chunks of this size and compared chunk by chunk.
CHUNK = 32_768
FANOUT = 8
_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str, width: int = 4) -> int:
    """The 64-bit SimHash of a text's ``width``-word shingles, as a signed integer.

    A-Z are lower-cased; shingles count as often as they occur; a text with
    fewer words is one shingle, and one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    votes, total = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, total, 1 << 16):
        until = min(at + (1 << 16), total)
        spans = zip(starts[at:until].tolist(), ends[at + width - 1:until + width - 1].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans), "<u8", until - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the order in which neighbours differ by one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, mask) of every node, leaves first; a node's mask has the bits
    on which all fingerprints below agree, its pattern their values."""
    levels = [(prints, np.full(len(prints), ~np.uint64(0)))]
    while len(prints := levels[-1][0]) > FANOUT:
        starts = np.arange(0, len(prints), FANOUT)
        some, every = np.bitwise_or.reduceat(prints, starts), np.bitwise_and.reduceat(prints, starts)
        mask = np.bitwise_and.reduceat(levels[-1][1], starts) & ~(some ^ every)
        levels.append((some & mask, mask))
    return levels


def close_pairs(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs (i <= j) of Gray-ordered fingerprints within ``max_bits``."""
    levels = index_levels(prints)
    top = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, np.repeat(top, len(top)), np.tile(top, len(top)))]
    steps = np.arange(FANOUT)
    while waiting:
        level, a, b = waiting.pop()
        pattern, mask = levels[level]
        near = (a <= b) & (np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= max_bits)
        a, b = a[near], b[near]
        if level == 0:
            yield a, b
            continue
        below = len(levels[level - 1][0])
        for at in range(0, len(a), _PAIRS_AT_ONCE // FANOUT**2):
            part = slice(at, at + _PAIRS_AT_ONCE // FANOUT**2)
            left = (a[part, None] * FANOUT + steps)[:, :, None]
            right = (b[part, None] * FANOUT + steps)[:, None, :]
            left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
            there = (left < below) & (right < below)
            waiting.append((level - 1, left[there], right[there]))


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``a[i]`` and ``b[i]``; ``parent`` stays flat, roots are the least members."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _linked(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """A tree of links per set of connected fingerprints; ``groups`` is sorted and numbers the patterns."""
    order = np.lexsort((gray_rank(prints), groups))
    prints, parent = prints[order], np.arange(len(prints))
    bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    sizes = np.diff(bounds)
    for start, size in zip(bounds[:-1][sizes > FANOUT].tolist(), sizes[sizes > FANOUT].tolist()):
        for a, b in close_pairs(prints[start:start + size], max_bits):
            unite(parent, a + start, b + start)
    small = np.repeat(sizes <= FANOUT, sizes)
    for step in range(1, FANOUT):  # groups of one leaf node each, all at once
        a = np.flatnonzero(small[:-step] & (groups[:-step] == groups[step:])) if len(prints) > step else np.array([], int)
        near = np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits
        unite(parent, a[near], a[near] + step)
    own = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.RecordBatch.from_arrays([prints[own].view(np.int64), prints[parent[own]].view(np.int64)], ["a", "b"])


def _search(max_bits: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last pattern may go on in the next batch

        def links(rows: pa.Table) -> pa.RecordBatch:
            keys = [rows[c].to_numpy() for c in ("mask", "pattern", "low", "high")]
            new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            return _linked(np.concatenate(([0], np.cumsum(new))), rows["print"].to_numpy().view(np.uint64), max_bits)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not len(rows):
                continue
            last = np.all([rows[c].to_numpy() == rows[c][-1].as_py() for c in ("mask", "pattern", "low", "high")], axis=0)
            whole = len(rows) - int(last.sum())
            held = rows.slice(whole)
            if whole:
                yield links(rows.slice(0, whole))
        if held is not None and len(held):
            yield links(held)

    return search


def pattern_masks(max_bits: int) -> list[int]:
    """Masks (signed) of every two out of ``max_bits + 2`` blocks of the 64 bits."""
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(block, 2)]


def close_links(prints: DataFrame, max_bits: int, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column without repeats.  Instead of all pairs, a
    tree of links comes back for each connected set under a pattern.  A
    pattern of any size is compared in tasks of at most two chunks each.
    """
    name = prints.columns[0]
    nodes = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col(name).bitwiseAND(F.lit(m)).alias("pattern"))
                                for i, m in enumerate(pattern_masks(max_bits))]))
    under = prints.select(F.col(name).alias("print"), nodes.alias("node")).select("print", "node.mask", "node.pattern")
    chunks = F.ceil(F.count(F.lit(1)) / chunk).cast("int")
    shared = under.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n"), chunks.alias("chunks")).where("n > 1")
    own, other = F.col("own"), F.col("other")
    dealt = (under.join(shared, ["mask", "pattern"])
             .withColumn("own", F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("mask", "pattern", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "print"))
    keys = ["mask", "pattern", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search(max_bits), "a long, b long")


def _fingerprints(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """doc_id, two row hashes and the fingerprint of every row, stored in the shared folder."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    folder = fresh_dir(docs.sparkSession, "simhash")
    ident = F.col(f"`{doc_id}`")
    (docs.select(ident.alias("id"), F.xxhash64(text_or_empty(text)).alias("text_hash"),
                 F.xxhash64(ident, text_or_empty(text)).alias("row_hash"), prints(text_or_empty(text)).alias("print"))
     .write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """print, and its group's least document as ``first`` (id, row_hash, text_hash)."""
    by_id = F.struct(F.col("id").isNull().alias("none"), "id", "row_hash", "text_hash")  # nulls last
    firsts = rows.groupBy("print").agg(F.min(by_id).alias("first")).checkpoint()
    roots = connected_components(close_links(firsts.select("print"), max_bits))
    members = (firsts.join(roots, firsts["print"] == roots["node"], "left")
               .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = members.groupBy("root").agg(F.min("first").alias("first"))
    return members.select("print", "root").join(least, "root").select("print", "first")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the least document id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.  Null and empty
    texts have fingerprint zero and are linked like any other; repeated rows
    come back as often as they occur; rows without an id are grouped too, and
    a group in which no row has one gets a null ``component_id``.
    """
    rows = _fingerprints(docs, doc_id, text, width)
    return (rows.join(_groups(rows, max_bits), "print", "left")
            .select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.col("first.id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         width: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates: that with the least id.

    Of several equal rows with that id one stays; nulls are treated as in
    :func:`near_duplicate_groups`.
    """
    kept = (_groups(_fingerprints(docs, doc_id, text, width), max_bits)
            .select("first.text_hash", "first.row_hash").distinct())
    a, b = spare_name("text_hash", docs), spare_name("row_hash", docs)
    ident = F.col(f"`{doc_id}`")
    hashed = docs.withColumns({a: F.xxhash64(text_or_empty(text)), b: F.xxhash64(ident, text_or_empty(text))})
    return (hashed.join(kept.select(F.col("text_hash").alias(a), F.col("row_hash").alias(b)), [a, b], "left_semi")
            .dropDuplicates([a, b]).drop(a, b))
