"""Removal of passages that an earlier document already has.

A byte goes if a string of ``length`` bytes around it also starts in a
document with a smaller id.  Such strings are found by sorting suffixes, but
only where a match is possible:

1. Every window of ``length`` bytes has an anchor, its byte gram of the least
   hash, so equal windows have equal anchors.  Anchors are joined by hash, and
   only those that several documents have go on.
2. Around each of these the windows that it anchors form one segment, which
   is sent to the task of its hash.  There, repeats of a segment are settled
   at once, and the suffixes of different ones are sorted in two stages: those
   smaller than their successor directly, all others by scanning the buckets
   of the sorted ones.  Neighbours that share ``length`` bytes are matches.
   At the edges of a passage the segments run into each text's own words.  So
   that a passage of very many texts does not fill a task with different
   segments, each window of its anchors is sent by itself, by its own hash.
3. The matched spans go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import spare_name, text_or_empty

#: Bytes of an anchor, and bytes of different segments that are sorted together.
GRAM, SORTED_AT_ONCE = 20, 1 << 18
#: Texts that may share an anchor before its windows are sent one by one.
CROWD = 1 << 15


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's anchors, and the first and last window start that each has.

    Of equal grams in one window the first is the anchor.  Hashes are even; an
    odd one stands for the anchor below it where that has a crowd of texts.
    """
    if len(raw) < length:
        return np.array([], np.int64), np.array([], int), np.array([], int)
    data = np.frombuffer(raw, np.uint8)
    hashes = np.zeros(len(raw) - GRAM + 1, np.uint64)
    for at in range(0, GRAM - 7, 4):  # overlapping eight-byte words, each mixed in
        word = np.ascontiguousarray(sliding_window_view(data[at:at + len(hashes) + 7], 8)).view("<u8")[:, 0]
        hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    width = length - GRAM + 1
    least = _sliding(hashes, width, np.minimum)
    # the next place from each window start on at which a gram has that least hash
    peaks = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    bounds = np.concatenate((peaks, [len(least)]))
    firsts, lasts = bounds[:-1], bounds[1:] - 1
    return least[firsts].view(np.int64) & -2, firsts, lasts


def segments_to_send(raw: bytes, shared: list[int], length: int) -> Iterator[tuple[int, int, bytes]]:
    """(key, start, segment) of a text's ``shared`` anchors; those with a crowd send single windows."""
    hashes, firsts, lasts = anchors(raw, length)
    marks = np.array(shared, np.int64)
    crowded = np.isin(hashes, marks[marks & 1 == 1] - 1)
    keep = np.isin(hashes, marks & -2)
    for key, a, b, single in zip(*(x[keep].tolist() for x in (hashes, firsts, lasts, crowded))):
        if not single:
            yield key, a, raw[a:b + length]
            continue
        for at in range(a, b + 1):
            window = raw[at:at + length]
            yield xxhash.xxh64_intdigest(window) - (1 << 63), at, window


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Suffix starts of ``data`` in the order of their first ``length`` bytes.

    Suffixes smaller than their successor are sorted directly.  A larger one
    begins with a byte above its successor's first, so once the buckets of
    all smaller first bytes are in order, scanning them gives its place.
    """
    n = len(data)
    following = np.append(data[1:], 0).astype(np.int16)
    following[-1] = -1  # the end is smaller than any byte
    direct = np.flatnonzero(data <= following)
    padded = np.concatenate((data, np.zeros(length, np.uint8)))
    keys = np.ascontiguousarray(sliding_window_view(padded, length)[direct]).view(f"S{length}")[:, 0]
    direct = direct[np.argsort(keys, kind="stable")]
    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and data[-1] > following[-1]:
        waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = np.concatenate([*waiting[byte], direct[cuts[byte]:cuts[byte + 1]]]).astype(np.int64)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]  # larger than its successor: induced
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            starts = np.flatnonzero(np.diff(data[before], prepend=-1))
            for part in np.split(before, starts[1:]):
                waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def repeated_windows(segments: list[bytes], ids: list[int], length: int) -> list[np.ndarray]:
    """Per segment, the window starts that also occur in a segment with a smaller id."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(segments)), sizes)
    order = suffix_order(data, length)
    order = order[order + length <= ends[owner[order]]]  # windows do not cross segments
    windows = np.ascontiguousarray(sliding_window_view(data, length)[order]).view(f"V{length}")[:, 0]
    run = np.flatnonzero(np.concatenate(([True], windows[1:] != windows[:-1])))  # common prefix below length
    own = np.asarray(ids)[owner[order]]
    least = np.repeat(np.minimum.reduceat(own, run), np.diff(np.append(run, len(order))))
    found = np.sort(order[own > least])
    return np.split(found - (ends - sizes)[owner[found]], np.searchsorted(owner[found], np.arange(1, len(segments))))


def _runs(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Byte spans covered by windows at the sorted ``starts``."""
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > length) + 1
        for part in np.split(starts, cuts):
            yield int(part[0]), int(part[-1]) + length


def _matches(length: int):
    def matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []
        open_rows: list[tuple[int, int, int, bytes]] = []  # different segments of groups that wait for the sort
        group: dict[bytes, tuple[int, int, int]] = {}
        current, held = None, 0

        def settle() -> None:
            nonlocal held
            if len(group) > 1:
                open_rows.extend((*place, segment) for segment, place in group.items())
                held += sum(map(len, group))
            group.clear()

        def sort() -> None:
            nonlocal held
            if open_rows:
                found = repeated_windows([r[3] for r in open_rows], [r[0] for r in open_rows], length)
                spans.extend((row, start + a, start + b) for (_, row, start, _), windows in zip(open_rows, found)
                             for a, b in _runs(windows, length))
            open_rows.clear()
            held = 0

        def sent() -> pa.RecordBatch:
            columns = list(zip(*spans)) or [(), (), ()]
            spans.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "from", "to"])

        for batch in batches:  # sorted by anchor, then document
            for anchor, doc, row, start, segment in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    settle()
                    current = anchor
                    if held >= SORTED_AT_ONCE:
                        sort()
                first = group.setdefault(segment, (doc, row, start))
                if first[0] < doc:  # the whole segment is there already
                    spans.append((row, start, start + len(segment)))
                elif first[1:] != (row, start) and len(segment) > length:
                    # again in the same document: no match by itself, but a part of it may be one
                    open_rows.append((doc, row, start, segment))
                    held += len(segment)
                    open_rows.append((*first, segment))
            yield sent()
        settle()
        sort()
        yield sent()

    return matches


def cut_spans(text: str, starts: list[int] | None, ends: list[int] | None, gone: bool) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and remaining bytes of one text, all of which may be ``gone``."""
    raw = text.encode()
    if gone:
        return len(raw), len(raw), 1, b""
    if starts is None or not len(starts):
        return len(raw), 0, 0, raw
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    out = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[0])
    return len(raw), int(out.sum()), runs, np.frombuffer(raw, np.uint8)[~out].tobytes()


@F.pandas_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                            T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]))
def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series, gone: pd.Series) -> pd.DataFrame:
    rows = [cut_spans(*row) for row in zip(texts, starts, ends, gone)]
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50,
                           crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining UTF-8 bytes).

    Matches never cross documents, and all are judged on the input.  A cut
    may fall inside a character, hence bytes.  Input columns of the result's
    names are replaced.  Null texts are empty; texts under ``length`` bytes
    stay whole; rows with the same id are one document as far as matches go;
    rows without an id come after all others; an empty table stays empty.

    Equal texts are known by a 64-bit hash.  Only the first document of each
    is searched, and its copies go whole, so that a large group of copies
    costs no more than one text.  Anchors in more than ``crowd`` texts are
    compared window by window, with the same result.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    key, first, starts, ends, cut = (spare_name(n, docs) for n in ("text_hash", "first", "starts", "ends", "cut"))
    place = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit((1 << 63) - 1))
    keyed = docs.withColumn(key, F.xxhash64(text_or_empty(text)))

    def all_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(batch["doc"], batch["first"]))  # copies are settled without a search
            found = [np.unique(anchors(t.encode(), length)[0]) for t in batch["text"].to_pylist()]
            texts = np.repeat(batch["key"].to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.array([], np.int64)])), pa.array(texts)],
                                             ["anchor", "key"])

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            firsts = batch.filter(pc.equal(batch["doc"], batch["first"]))
            for row, doc, raw, shared in zip(*(firsts[c].to_pylist() for c in ("key", "doc", "text", "shared"))):
                for anchor, start, segment in segments_to_send(raw.encode(), shared, length):
                    out.append((anchor, doc, row, start, segment))
                    if len(out) > 50_000:
                        yield _segment_batch(out)
                        out = []
            yield _segment_batch(out)

    by_anchor = Window.partitionBy("anchor")
    firsts = keyed.groupBy(key).agg(F.min(place).alias(first))
    columns = [F.col(key).alias("key"), place.alias("doc"), F.col(first).alias("first"), text_or_empty(text).alias("text")]
    # every join is by the text's hash alone, so that one exchange of the texts serves them all
    shared = (keyed.join(firsts, key).select(*columns).mapInArrow(all_anchors, f"anchor long, `{key}` long")
              .withColumns({"least": F.min(key).over(by_anchor), "most": F.max(key).over(by_anchor),
                            "texts": F.count(F.lit(1)).over(by_anchor)})
              .where("least < most").withColumn("anchor", F.col("anchor") + (F.col("texts") > crowd).cast("long"))
              .groupBy(key).agg(F.collect_set("anchor").alias("shared_anchors_")))
    sent = (keyed.join(shared.join(firsts, key), key).select(*columns, F.col("shared_anchors_").alias("shared"))
            .mapInArrow(segments, "anchor long, doc long, row long, start long, segment binary"))
    spans = (sent.repartition("anchor").sortWithinPartitions("anchor", "doc")
             .mapInArrow(_matches(length), "row long, from long, to long")
             .groupBy(F.col("row").alias(key)).agg(F.collect_list("from").alias(starts), F.collect_list("to").alias(ends)))
    gone = (place > F.col(first)) & (F.octet_length(text_or_empty(text)) >= length)
    return (keyed.join(firsts.join(spans, key, "left"), key)
            .withColumn(cut, _cut(text_or_empty(text), F.col(starts), F.col(ends), gone))
            .select(*[f"`{c}`" for c in docs.columns], f"{cut}.n_bytes", f"{cut}.n_removed", f"{cut}.n_spans", f"{cut}.kept"))


def _segment_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                      ["anchor", "doc", "row", "start", "segment"])
