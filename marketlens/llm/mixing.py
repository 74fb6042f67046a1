"""Mixing document sources to target weights.

Every source is cut into blocks by a random hash of its documents.  A source
whose target exceeds its size is taken whole as often as it fits, and a
random set of its blocks covers the rest.  The resulting block copies are
dealt to the output shards by a splitting tree: each node draws its left
half's share of every source from the multivariate hypergeometric
distribution, so that all shards have equally many blocks, no block is lost
or drawn twice, and every shard is a fair sample of the mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WORD_PATTERN, quoted, spare_name, text_or_empty


def share_out(sizes: Sequence[float], weights: Sequence[float], max_epochs: float = 3.0) -> list[float]:
    """Targets that share ``sum(sizes)`` by weight, none above ``max_epochs`` times its size.

    What a capped source leaves is shared again among the others by weight.
    """
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > max_epochs * sizes[i]}
        for i in full or free:
            targets[i] = max_epochs * sizes[i] if full else weights[i] * unit
        rest -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def split_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets."""
    rng = np.random.default_rng(seed)

    def split(have: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [have]
        left = rng.multivariate_hypergeometric(have, int(have.sum()) * (n // 2) // n, method="marginals")
        return split(left, n // 2) + split(have - left, n - n // 2)

    return np.array(split(np.asarray(blocks, np.int64), shards))


def pick_blocks(words: np.ndarray, target: float) -> np.ndarray:
    """How often each block is taken so that the words come near ``target``."""
    total = words.sum()
    copies = np.full(len(words), int(target // total) if total else 0)
    rest = target - copies[0] * total if len(words) else 0
    for i, n in enumerate(words.tolist()):
        if 0 < n <= rest:
            copies[i] += 1
            rest -= n
    spare = np.flatnonzero((copies == copies.min()) & (words > 0)) if len(words) else []
    if rest > 0 and len(spare) and target % total:  # the least block left over, if that comes nearer
        i = spare[np.argmin(words[spare])]
        copies[i] += words[i] < 2 * rest
    return copies


def word_count(text: str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def plan_mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), doc_id: str = "doc_id",
                 text: str = "text", source: str = "source", max_epochs: int = 3, blocks: int = 1024,
                 shards: int = 16, seed: int = 42) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``shards``.

    ``shards`` lists the output shards that get a copy of the document: none,
    one or up to ``max_epochs``.  Sources are sorted by code point, null last
    as a source of its own, and ``weights`` repeat over them.  Input columns
    of these names are replaced.  Null and empty texts have size 0 and go
    where their block goes; equal rows share a block and hence their copies; an empty
    table gives an empty plan.  The choice depends on ``seed`` and the rows
    alone, so reruns agree.

    One row per source comes to the driver; blocks, at most ``blocks`` per
    source, and documents stay distributed, and a large source is spread over
    its blocks in every shuffle.
    """
    docs = docs.drop("size", "source_size", "target", "shards")
    block, key = spare_name("block", docs), spare_name("source_key", docs)
    sized = docs.withColumns({
        "size": word_count(text), key: F.col(f"`{source}`").cast("string"),
        block: F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), text_or_empty(text)), F.lit(blocks)).cast("int")})
    words = sized.groupBy(F.col(key).alias("source"), F.col(block).alias("block")).agg(F.sum("size").alias("words"))
    words = words.checkpoint()
    rows = words.groupBy("source").agg(F.sum("words").alias("words")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in rows]
    place = {r["source"]: i for i, r in enumerate(rows)}
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(rows))], max_epochs)

    def picked(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        name = group["source"].iloc[0]
        at = place[None if pd.isna(name) else name]
        return group.assign(copies=pick_blocks(group["words"].to_numpy(), targets[at]), place=at)[["place", "block", "copies"]]

    picks = words.groupBy("source").applyInPandas(picked, "place int, block int, copies int").checkpoint()
    counts = {r["place"]: r["n"] for r in picks.groupBy("place").agg(F.sum("copies").alias("n")).collect()}
    quotas = split_quotas([counts.get(i, 0) for i in range(len(rows))], shards, seed) if rows else None

    def dealt(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        at = int(group["place"].iloc[0])
        slots = np.repeat(np.arange(shards), quotas[:, at])
        np.random.default_rng([seed, at]).shuffle(slots)
        ends = np.cumsum(group["copies"].to_numpy())
        lists = [sorted(part.tolist()) for part in np.split(slots, ends[:-1])]
        return pd.DataFrame({"source": [rows[at]["source"]] * len(group), "block": group["block"], "shards": lists,
                             "source_size": sizes[at], "target": targets[at]})

    deal = picks.groupBy("place").applyInPandas(
        dealt, "source string, block int, shards array<int>, source_size long, target double")
    plan = sized.join(deal, sized[key].eqNullSafe(deal["source"]) & (sized[block] == deal["block"]), "left")
    return plan.select(*[sized[f"`{c}`"] for c in docs.columns], "size", "source_size", "target", "shards")


def deal_mixture(plan: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42,
                 parts: int = 8) -> DataFrame:
    """The mixture itself: one row per copy with its ``shard``, shuffled inside.

    ``plan`` comes from :func:`plan_mixture`; an input column ``shard`` is
    replaced.  Each shard's rows are spread over ``parts`` hash parts, and
    each part is in random order.
    """
    plan = plan.drop("shard")
    copy, order, part = (spare_name(name, plan) for name in ("copy", "order", "part"))
    copies = plan.select(*quoted([c for c in plan.columns if c != "shards"]), F.posexplode("shards").alias(copy, "shard"))
    copies = copies.withColumn(order, F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), text_or_empty(text), F.col(copy)))
    copies = copies.withColumn(part, F.pmod(F.col(order), F.lit(parts)))
    return copies.repartition("shard", part).sortWithinPartitions("shard", part, order).drop(copy, order, part)
