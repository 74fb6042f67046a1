"""Finding benchmark passages, verbatim or paraphrased, in documents.

Latent semantic retrieval: the benchmark's passages become TF-IDF vectors,
and a randomised singular value decomposition, summed over Spark partitions,
finds the directions that tell them apart.  Every window of every document
is projected there and compared with all passages by cosine.  A passage much
shorter than a window drowns in the words around it, so places that share runs
of words with a passage are candidates too, whatever its length and however
large the benchmark.  Candidates are confirmed on the words themselves: most of
the passage, and of its answer if it has one, must appear in the document in
the passage's order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlens.llm.common import text_or_empty

#: Characters ignored at either end of a word.
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>-"
#: Words per passage; longer benchmark texts are cut into several.
PASSAGE = 64
HALF = PASSAGE // 2
#: Share of a passage's own length that a window must reach along it: one rare
#: word in common can point the same way, but not as far.
WEIGHT_HELD = 0.45
#: Words in a run, and runs in line that a document must share with a passage of ten words or more.
RUN, RUNS = 3, 2
#: Pairs of a run and a passage that has it that are compared together, whole documents at a time.
PAIRS = 1 << 20
#: TF-IDF columns that words are hashed into, and latent directions kept.
COLUMNS, RANK = 1 << 14, 256


def plain_words(text: str) -> list[str]:
    """Words without outer punctuation, A-Z lower-cased."""
    split = (word.strip(PUNCTUATION) for word in text.encode().lower().decode().split())
    return [word for word in split if word]


def word_column(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode()) % COLUMNS


#: Shorter benchmark items are ordinary phrases.
LEAST_WORDS = 3


@dataclass(frozen=True)
class Passage:
    item_id: object
    words: list[str]
    answer: list[str]
    vector: np.ndarray = field(repr=False)


def passages(text: str, answer: str | None) -> Iterator[tuple[list[str], list[str]]]:
    """(words, answer words) of each stretch of up to :data:`PASSAGE` words.

    Every stretch has the whole answer; without a given one there are no answer
    words.  A few words left over are no evidence alone, so the last stretch
    then reaches back for as many as the others have.  Texts under
    :data:`LEAST_WORDS` have no passages: such phrases stand in any document.
    """
    words = plain_words(text)
    for at in range(0, len(words) if len(words) >= LEAST_WORDS else 0, PASSAGE):
        part = words[at:at + PASSAGE]
        yield (words[-PASSAGE:] if len(part) < 5 and at else part), plain_words(answer or "")


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _weights(rows: DataFrame) -> np.ndarray:
    """Inverse passage frequency of every hashed column; 0 for words that very many passages have."""
    counts = rows.select(F.explode(F.array_distinct("columns")).alias("c")).groupBy("c").count().collect()
    total, idf = rows.count(), np.full(COLUMNS, 0.0)
    for r in counts:
        if r["count"] <= 5 + total / 10:
            idf[r["c"]] = np.log((1 + total) / (0.5 + r["count"]))
    return idf


def latent_words(rows: DataFrame, idf: np.ndarray, rank: int = RANK, rounds: int = 2, seed: int = 7) -> np.ndarray:
    """Weighted latent coordinates of every hashed word column (columns x rank).

    ``rows`` holds a passage's hashed word columns in ``columns``.  Random
    directions are multiplied ``rounds`` times by A'A, A being the TF-IDF
    matrix, and made orthogonal: they approach its leading right singular
    vectors.  Partitions add up their products in a tree, so that the driver
    and each task hold one matrix of at most ``COLUMNS`` rows, whatever the
    number of passages.
    """
    used = np.flatnonzero(idf)
    scale = idf[used].astype(np.float32)
    basis = np.random.default_rng(seed).standard_normal((len(used), min(rank, len(used))), np.float32)

    def counted(row: Row) -> tuple[np.ndarray, np.ndarray]:
        columns, counts = np.unique(np.array(row["columns"], int), return_counts=True)
        telling = idf[columns] > 0
        return np.searchsorted(used, columns[telling]), counts[telling].astype(np.float32)

    for _ in range(rounds):
        def product(part: Iterable[Row], scaled: np.ndarray = scale[:, None] * np.linalg.qr(basis)[0]) -> Iterator[np.ndarray]:
            total = np.zeros_like(scaled)
            for places, counts in map(counted, part):
                total[places] += np.outer(counts * scale[places], counts @ scaled[places])
            yield total

        basis = rows.select("columns").rdd.mapPartitions(product).treeReduce(np.add)
    words = np.zeros((COLUMNS, basis.shape[1]), np.float32)
    words[used] = scale[:, None] * np.linalg.qr(basis)[0]
    return words


class _Search:
    """Looks for one block of passages in Arrow batches of (id, text)."""

    def __init__(self, block: list[Passage], latent: np.ndarray, cosine: float, order: float, answer: float):
        self.block, self.cosine, self.order, self.answer = block, cosine, order, answer
        known = {w: bool(latent[word_column(w)].any()) for p in block for w in p.words}
        self.words = sorted(known, key=lambda w: (not known[w], w))
        self.telling = sum(known.values())  # the first words have a weight
        self.rows = latent[[word_column(w) for w in self.words[:self.telling]]]
        vectors = np.array([p.vector for p in block], np.float32)
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.vectors = vectors / self.lengths[:, None]
        self.sizes = np.array([len(p.words) for p in block])
        self.runs = self._index_runs()

    def _index_runs(self) -> dict[int, tuple[np.ndarray, ...]]:
        """Per run length, the keys of the passages' runs in order, with the passage and place of each."""
        number, found = {w: i for i, w in enumerate(self.words)}, {}
        for p, passage in enumerate(self.block):
            if passage.words:
                width = min(RUN, len(passage.words))
                keys = self._run_keys(np.array([number[w] for w in passage.words]), width)
                found.setdefault(width, []).append(np.stack([keys, np.full(len(keys), p), np.arange(len(keys))]))
        joined = {width: np.concatenate(parts, axis=1) for width, parts in found.items()}
        return {width: tuple(runs[:, np.argsort(runs[0], kind="stable")]) for width, runs in joined.items()}

    def _run_keys(self, ids: np.ndarray, width: int) -> np.ndarray:
        """One number for every ``width`` neighbouring words."""
        count = max(len(ids) - width + 1, 0)
        keys = np.zeros(count, np.int64)
        for i in range(width):
            keys = keys * (len(self.words) + 1) + ids[i:i + count]
        return keys

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(self.words, pa.large_string())
        for batch in batches:
            found = self._documents(batch, known)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*found) if found else ([],) * 4,
                                                (batch.schema[0].type, pa.int32(), pa.float64(), pa.float64()))],
                ["id", "passage", "cosine", "overlap"])

    def _documents(self, batch: pa.RecordBatch, known: pa.Array) -> list[tuple]:
        split = pc.utf8_split_whitespace(pc.ascii_lower(batch.column(1).cast(pa.large_string())))
        words = pc.ascii_trim(split.flatten(), PUNCTUATION)
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
        solid = pc.not_equal(words, "")
        words, ends = words.filter(solid), np.append(0, np.cumsum(solid.to_numpy(zero_copy_only=False)))[ends]
        ids = pc.fill_null(pc.index_in(words, known), len(self.words)).to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.concatenate(([0], ends[:-1]))
        # half windows that start anew with each document; two neighbours make a window
        starts = [np.arange(a, b, HALF) for a, b in zip(begins, ends)]
        owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
        starts = np.concatenate(starts) if len(ids) else np.array([], int)
        confirmed: dict[tuple[int, int], tuple[float, float]] = {}
        for at in range(0, len(starts), 2048):
            for w, p, cosine in self._near(ids, starts[at:at + 2049], owner[at:at + 2049], ends):
                doc, first = int(owner[at + w]), int(starts[at + w])
                first, last = max(first - HALF, begins[doc]), min(first + 3 * HALF, ends[doc])
                around = words[first:last]
                overlap = self._overlap(self.block[p], around, around)
                if overlap > confirmed.get((doc, p), (0, 0))[1]:
                    confirmed[doc, p] = cosine, overlap
        for doc, p, first, last in self._shared_runs(ids, ends):
            if confirmed.get((doc, p), (0, 0))[1] == 1:
                continue
            near = slice(max(first - PASSAGE, begins[doc]), min(last + PASSAGE, ends[doc]))
            overlap = self._overlap(self.block[p], words[first:last], words[near])
            if overlap > confirmed.get((doc, p), (0, 0))[1]:
                confirmed[doc, p] = self._cosine(p, ids[first:last]), overlap
        return [(batch.column(0)[doc].as_py(), p, *scores) for (doc, p), scores in confirmed.items()]

    def _near(self, ids: np.ndarray, starts: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        """(window, passage, cosine) of candidates; a last half window beyond 2048 only completes the one before."""
        telling = np.flatnonzero(ids[starts[0]:min(starts[-1] + HALF, ends[owner[-1]])] < self.telling) + starts[0]
        half = np.searchsorted(starts, telling, "right") - 1
        first = np.flatnonzero(np.diff(half, prepend=-1))
        halves = np.zeros((len(starts), self.rows.shape[1]), np.float32)
        if len(first):
            halves[half[first]] = np.add.reduceat(self.rows[ids[telling]], first, axis=0)
        windows = halves[:2048].copy()
        same = np.flatnonzero(owner[1:] == owner[:-1])
        windows[same] += halves[same + 1]
        along = windows @ self.vectors.T
        lengths = np.maximum(np.linalg.norm(windows, axis=1), 1e-9)
        near = (along >= self.cosine * lengths[:, None]) & (along >= WEIGHT_HELD * self.lengths)
        for w, p in zip(*np.nonzero(near)):
            yield int(w), int(p), float(along[w, p] / lengths[w])

    def _shared_runs(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, passage, first word, end) of places that share enough runs of words with a passage, in line."""
        known = ids < len(self.words)
        for width, (keys, passage, place) in self.runs.items():
            count = max(len(ids) - width + 1, 0)
            at = np.flatnonzero(np.logical_and.reduce([known[i:i + count] for i in range(width)]))
            here = self._run_keys(ids, width)[at]
            left = np.searchsorted(keys, here)
            hit = keys[np.minimum(left, len(keys) - 1)] == here
            at, left = at[hit], left[hit]
            doc = np.searchsorted(ends, at, "right")
            inside = at + width <= ends[doc]
            at, left, doc = at[inside], left[inside], doc[inside]
            times = np.searchsorted(keys, keys[left], "right") - left
            before = (np.cumsum(times) - times)[np.searchsorted(doc, doc)]
            cuts = np.flatnonzero(np.diff(before // PAIRS)) + 1
            for part in np.split(np.arange(len(at)), cuts):
                repeated = np.repeat(part, times[part])
                nth = np.arange(len(repeated)) - np.repeat(np.cumsum(times[part]) - times[part], times[part])
                run = left[repeated] + nth
                yield from self._in_line(doc[repeated], passage[run], at[repeated] - place[run], place[run], ends)

    def _in_line(self, doc: np.ndarray, p: np.ndarray, start: np.ndarray, place: np.ndarray,
                 ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Places where runs of one passage, at ``place`` in it, agree on about the same ``start`` in a document."""
        if not len(doc):
            return
        order = np.lexsort((start, p, doc))
        doc, p, start, place = doc[order], p[order], start[order], place[order]
        slack = 2 + self.sizes[p] // 8  # words put in or left out shift the start
        new = (np.diff(doc, prepend=-1) != 0) | (np.diff(p, prepend=-1) != 0) | (np.diff(start, prepend=0) > slack)
        runs = np.bincount(np.unique((np.cumsum(new) - 1) * PASSAGE + place) // PASSAGE)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(p)) - 1
        enough = runs >= np.where(self.sizes[p[first]] >= 10, RUNS, 1)
        for a, b in zip(first[enough], last[enough]):
            size, begin, end = int(self.sizes[p[a]]), int(ends[doc[a] - 1]) if doc[a] else 0, int(ends[doc[a]])
            for at in range(int(start[a]), int(start[b]) + 1, size):  # more than one only in repetitive text
                until = min(at + size, int(start[b])) + size + int(slack[a])
                yield int(doc[a]), int(p[a]), max(at - int(slack[a]), begin), min(until, end)

    def _cosine(self, p: int, ids: np.ndarray) -> float:
        vector = self.rows[ids[ids < self.telling]].sum(axis=0)
        return float(self.vectors[p] @ vector / max(np.linalg.norm(vector), 1e-9))

    def _overlap(self, passage: Passage, around: pa.Array, near: pa.Array) -> float:
        """Share of the passage found in order ``around``; 0 unless that and the answer's share ``near`` it suffice."""
        share = common_subsequence(passage.words, around.to_pylist()) / len(passage.words)
        size = len(passage.words)
        needed = self.order if size >= 10 else 1.0 if size < 8 else 1 - 1 / size
        if share < needed or passage.answer and (
                common_subsequence(passage.answer, near.to_pylist()) < self.answer * len(passage.answer)):
            return 0.0
        return share


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", answer: str | None = None,
                       cosine: float = 0.5, order: float = 0.6, answer_share: float = 0.6,
                       block: int = 4096) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns ``doc_id``, ``item_id``, ``cosine`` and ``overlap`` (the share of
    the passage's words found in order), one row per document row and item.
    ``answer`` may name a benchmark column that holds the answers; a share of
    ``answer_share`` of their words must then be near the passage.  Whole
    texts are searched, in windows of :data:`PASSAGE` words.  Passages under
    eight words must be there completely, those under ten but for one word, and
    items under :data:`LEAST_WORDS` words are never reported.  Null and empty texts, in either
    table, contain nothing; repeated rows and rows without an id are reported
    like others; without benchmark rows nothing is found.

    The benchmark is compared in blocks of ``block`` passages, so what a task
    is sent has a fixed bound and a large benchmark only takes more passes.
    """
    spark = docs.sparkSession

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, words, answers, [word_column(w) for w in words])
                    for i, t, a in zip(frame["id"], frame["text"], frame["answer"]) for words, answers in passages(t, a)]
            yield pd.DataFrame(rows, columns=["id", "words", "answers", "columns"])

    item_type = benchmark.schema[item_id].dataType.simpleString()
    given = F.col(f"`{answer}`").cast("string") if answer else F.lit(None).cast("string")
    numbered = (benchmark.select(F.col(f"`{item_id}`").alias("id"), text_or_empty(item_text).alias("text"),
                                 given.alias("answer"))
                .mapInPandas(cut, f"id {item_type}, words array<string>, answers array<string>, columns array<int>")
                .checkpoint())
    result = f"{doc_id} {docs.schema[doc_id].dataType.simpleString()}, {item_id} {item_type}, cosine double, overlap double"
    found = spark.createDataFrame([], result)
    if numbered.isEmpty():
        return found
    latent = latent_words(numbered, _weights(numbered))
    source = docs.select(F.col(f"`{doc_id}`").alias("id"), text_or_empty(text).alias("text"))
    rows, part = numbered.toLocalIterator(), []

    def searched(part: list[Passage]) -> DataFrame:
        hits = source.mapInArrow(_Search(part, latent, cosine, order, answer_share),
                                 f"id {docs.schema[doc_id].dataType.simpleString()}, passage int, cosine double, overlap double")
        names = spark.createDataFrame([(i, p.item_id) for i, p in enumerate(part)], f"passage int, item {item_type}")
        return hits.join(F.broadcast(names), "passage").select(
            F.col("id").alias(doc_id), F.col("item").alias(item_id), "cosine", "overlap")

    for row in rows:
        part.append(Passage(row["id"], row["words"], row["answers"], latent[row["columns"]].sum(axis=0)))
        if len(part) == block:
            found, part = found.union(searched(part)), []
    return found.union(searched(part)) if part else found
