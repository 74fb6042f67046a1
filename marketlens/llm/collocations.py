"""Phrases whose words occur together more often than apart.

Counting every run of words in a large corpus repeats work wherever texts
repeat.  Texts are therefore parsed into chunks that end at *trigger* words,
chosen by their hash alone, so equal passages give equal chunks wherever they
stand.  Only the dictionary of distinct chunks is searched for phrases, each
weighted by how often its chunk was parsed.  A chunk also carries the first
words of the next one; a phrase belongs to the chunk that it starts in, so
the overlap is never counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import text_or_empty

#: Characters that no phrase crosses, and those between words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_GAPS = b" \t"
#: One word in so many ends a chunk, by the sum of its bytes.
TRIGGER_SHARE = 32
#: A word is common if at least one word in so many is it; so there are no more common words than this.
COMMON_SHARE = 2 ** 20
#: The start of every word that no character stands for.
SPELT = "\x01"
#: Bytes of text that are parsed at once, about.
BYTES_AT_ONCE = 4_000_000
#: Phrases that a task adds up before it sends them on.
PHRASES_AT_ONCE = 1_000_000
#: Tasks that may share the phrases that begin with the same two very common words.
SPREAD = 64
#: Parts in which the best phrases of one language are first sought.
RANKING_PARTS = 256

_IS_END, _IS_WORD = np.zeros(256, bool), np.ones(256, bool)
_IS_END[list(PIECE_ENDS)] = True
_IS_WORD[list(PIECE_ENDS + WORD_GAPS)] = False


class Words:
    """The words of a column of texts, in order.

    ``texts`` holds the text that each word is in, ``stops`` the index of the
    first word after its piece, and ``sums`` the sum of its bytes.
    """

    def __init__(self, column: pa.StringArray):
        column = pa.concat_arrays([column, pa.array([""])])  # a copy without offset, never without buffers
        bounds = np.frombuffer(column.buffers()[1], np.int32)[:len(column)]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[:bounds[-1]]
        is_word, opens = _IS_WORD[data], np.ones(len(data) + 1, bool)
        opens[1:-1] = ~is_word[:-1]
        opens[bounds] = True
        starts = np.flatnonzero(is_word & opens[:-1])
        closes = opens[1:].copy()
        closes[:-1] |= ~is_word[1:]
        lengths = np.flatnonzero(is_word & closes) - starts + 1
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        letters = data[is_word]
        self.column = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        self.texts = np.searchsorted(bounds, starts, "right") - 1
        self.sums = np.add.reduceat(letters, offsets[:-1], dtype=np.int64) if len(starts) else offsets[:0]
        pieces = np.searchsorted(np.flatnonzero(_IS_END[data]), starts)
        last = np.append((pieces[1:] != pieces[:-1]) | (self.texts[1:] != self.texts[:-1]), True)[:len(starts)]
        ends = np.flatnonzero(last) + 1
        self.stops = np.repeat(ends, np.diff(ends, prepend=0))

    def runs(self, first: np.ndarray, count: np.ndarray) -> pa.StringArray:
        """Runs of ``count`` words from each of ``first``, joined by spaces."""
        offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        places = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], count)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.column.take(pa.array(places))), " ")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BYTES_AT_ONCE``, in lower case; a longer text is a batch of its own."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // BYTES_AT_ONCE
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                portion = batch.slice(rows[0], len(rows))
                yield portion.set_column(1, "text", pc.ascii_lower(portion["text"]))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every word of a language occurs: ``lang``, ``word`` and ``f``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            words = Words(batch["text"])
            table = pa.table([batch["lang"].take(pa.array(words.texts)), words.column], ["lang", "word"])
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).to_batches()

    return (texts.mapInArrow(count, "lang string, word string, count_all long")
            .groupBy("lang", "word").agg(F.sum("count_all").alias("f")))


class ShortForms:
    """One character for each of the given words, most frequent first, and the way back."""

    def __init__(self, words: list[str]):
        free = (chr(c) for c in range(ord(SPELT) + 1, 0x110000)
                if not 0xD800 <= c < 0xE000 and chr(c).encode() not in {bytes([b]) for b in PIECE_ENDS + WORD_GAPS})
        self.words, self.short = pa.array(words, pa.string()), pa.array([next(free) for _ in words], pa.string())

    def shorten(self, words: pa.StringArray) -> pa.StringArray:
        spelt = pc.binary_join_element_wise(SPELT, words, "")
        return pc.coalesce(self.short.take(pc.index_in(words, self.words)), spelt)

    def spell(self, phrases: pa.StringArray) -> pa.StringArray:
        words = pc.split_pattern(phrases, " ")
        flat = words.flatten()
        spelt = pc.coalesce(self.words.take(pc.index_in(flat, self.short)), pc.utf8_slice_codeunits(flat, len(SPELT)))
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, spelt), " ")


def chunk_dictionary(texts: DataFrame, forms: Broadcast, overlap: int) -> DataFrame:
    """The distinct chunks of every language: ``lang``, ``chunk``, ``own`` and ``times``.

    ``chunk`` has its words in short form, joined by spaces; the first ``own``
    of them are its own and up to ``overlap`` more belong to the chunks that
    follow.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            words = Words(batch["text"])
            words.column = forms.value.shorten(words.column)
            place = np.arange(1, len(words.stops) + 1)
            ends = place[(words.sums % TRIGGER_SHARE == 0) | (place == words.stops)]
            first = np.concatenate([[0], ends])[:len(ends)]
            count = np.minimum(ends + overlap, words.stops[first]) - first
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(words.texts[first])), words.runs(first, count),
                                              pa.array(ends - first, pa.int32())], ["lang", "chunk", "own"])

    chunks = texts.mapInArrow(parse, "lang string, chunk string, own int")
    return chunks.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))


def _words_from(n: Column) -> Column:
    """The first ``n`` words of ``phrase``, or its last ones if ``n`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)


def _run_totals(beginnings: list[str]):
    """Sum ``times`` over rows sorted by the first of ``beginnings``, ``lang`` and the others, for every distinct value of each.

    A run of equal values may end in a later batch; only its total so far is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in (b for b in batches if len(b)):
            times, longer, shorter = batch["times"].to_numpy(), np.ones(len(batch), bool), None
            for name in beginnings:
                rows = np.flatnonzero(longer)  # the others ended with a shorter beginning
                shorter, column = batch[name], batch[name].take(pa.array(rows))
                lang = batch["lang"].take(pa.array(rows))
                if len(rows):
                    new = np.ones(len(rows), bool)
                    new[1:] = pc.or_(pc.not_equal(column[1:], column[:-1]), pc.not_equal(lang[1:], lang[:-1])).to_numpy(zero_copy_only=False)
                    firsts = np.flatnonzero(new)
                    totals = np.add.reduceat(times[rows], firsts)
                    ended, before = [], held.get(name)
                    if before and before[:2] == (lang[0].as_py(), column[0].as_py()):
                        totals[0] += before[2]
                    elif before:
                        ended = [before]
                    held[name] = (lang[int(firsts[-1])].as_py(), column[int(firsts[-1])].as_py(), int(totals[-1]))
                    done = pa.array(firsts[:-1])
                    yield pa.RecordBatch.from_arrays([lang.take(done), column.take(done), pa.array(totals[:-1])], FOUND)
                    if ended:
                        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in ended[0]], FOUND)
                if name != beginnings[-1]:
                    following = batch[beginnings[beginnings.index(name) + 1]]
                    longer = pc.not_equal(following, shorter).to_numpy(zero_copy_only=False)
        for before in held.values():
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in before], FOUND)

    FOUND = ["lang", "phrase", "f"]
    return run


def phrase_counts(docs: DataFrame, text: str, lang: str, max_words: int, min_count: int) -> DataFrame:
    """Phrases of up to ``max_words`` words with ``min_count`` occurrences or
    more: ``lang``, ``phrase``, ``size`` and ``f``; size 0 counts all words.

    Each place in a chunk gives one row, the longest phrase that starts there;
    shorter phrases are its beginnings and are summed from the counts.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
                        text_or_empty(text).alias("text"))
    words = word_counts(texts).checkpoint()
    n_words = words.agg(F.sum("f")).first()[0] or 0
    common = words.where(F.col("f") * COMMON_SHARE >= n_words).collect()  # COMMON_SHARE rows at most
    by_count = dict.fromkeys(row.word for row in sorted(common, key=lambda row: (-row.f, row.word)))
    forms = docs.sparkSession.sparkContext.broadcast(ShortForms(list(by_count)))

    def longest_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["chunk"])
            place, own = np.arange(len(words.stops)), batch["own"].to_numpy()
            chunk_starts = np.searchsorted(words.texts, np.arange(len(own)))
            first = place[(place - chunk_starts[words.texts] < own[words.texts]) & (place + 1 < words.stops)]
            chunk = pa.array(words.texts[first])
            yield pa.RecordBatch.from_arrays([batch["lang"].take(chunk), words.runs(first, np.minimum(words.stops[first] - first, max_words)),
                                              batch["times"].take(chunk)], ["lang", "phrase", "times"])

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for equal phrases in each ``PHRASES_AT_ONCE``; short ones first, as rows of one length compress better."""
        def add_up() -> Iterator[pa.RecordBatch]:
            summed = pa.Table.from_batches(held).group_by(["lang", "phrase"]).aggregate([("times", "sum")])
            by_length = np.argsort(pc.binary_length(summed["phrase"]).to_numpy(), kind="stable")
            return iter(summed.rename_columns(["lang", "phrase", "times"]).take(pa.array(by_length)).to_batches())

        held = []
        for batch in longest_phrases(batches):
            held.append(batch)
            if sum(map(len, held)) >= PHRASES_AT_ONCE:
                yield from add_up()
                held = []
        if held:
            yield from add_up()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "phrase", forms.value.spell(batch["phrase"]))

    # All phrases with the same first two words meet in one task, where they are counted without another shuffle.  Only
    # pairs of the most common words, which one byte stands for, are spread by their third word: of any other word there
    # is less than one in a hundred, and so of its pairs.
    beginnings = {f"first_{n}": _words_from(F.lit(n)) for n in range(2, max_words)} | {f"first_{max_words}": F.col("phrase")}
    third = F.call_function("substring_index", _words_from(F.lit(3)), F.lit(" "), F.lit(-1))
    often = F.octet_length(beginnings["first_2"]) == 3
    spread = F.when(often, F.pmod(F.xxhash64(third), F.lit(SPREAD))).otherwise(0)
    places = (chunk_dictionary(texts, forms, max_words - 1).mapInArrow(added_up, "lang string, phrase string, times long")
              .repartition("lang", beginnings["first_2"], spread).select("lang", "times", *[c.alias(n) for n, c in beginnings.items()])
              .sortWithinPartitions("first_2", "lang", *list(beginnings)[1:]))  # a language's rows of a beginning stay together
    phrases = (places.mapInArrow(_run_totals(list(beginnings)), "lang string, phrase string, f long")
               .where((F.col("f") >= min_count) | (F.octet_length("phrase") == 3))
               .groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
               .mapInArrow(spell, "lang string, phrase string, f long")
               .select("lang", F.size(F.split("phrase", " ")).alias("size"), "phrase", "f"))
    single = words.where(F.col("f") >= min_count).select("lang", F.lit(1).alias("size"), F.col("word").alias("phrase"), "f")
    total = words.groupBy("lang").agg(F.sum("f").alias("f")).select("lang", F.lit(0).alias("size"), F.lit("").alias("phrase"), "f")
    return phrases.union(single).union(total)


def _weakest_cut(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``candidates`` with the counts and score of their lowest-scoring cut."""
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("first", _words_from(F.col("k"))).withColumn("rest", _words_from(F.col("k") - F.col("size"))))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.expr("(1000000 * exact_a * exact_a) div (exact_l * exact_r)")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .withColumns({"exact_a": exact("a"), "exact_l": exact("l"), "exact_r": exact("r")})
              .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    return scored.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def _longest_cover(candidates: DataFrame) -> DataFrame:
    """For every phrase inside a longer candidate, the count of the most frequent one."""
    inner = (candidates.where("size > 2").withColumn("words", F.split("phrase", " "))
             .withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1))))
    return (inner.select("lang", "a", F.array_join(F.slice("words", F.col("start"), F.col("part")), " ").alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("covering")))


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10,
                      covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of every language.

    A phrase with ``a`` occurrences scores ``1000000 * a * a / (l * r)``,
    rounded down, where ``l`` and ``r`` count the two parts of the cut that
    scores lowest.  Phrases under ``min_count`` occurrences are left out, and
    so are those that lie inside a longer phrase with ``covered_percent`` of
    their occurrences.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``; equal scores rank
    by ``a``, then by phrase.

    A-Z count as a-z.  Null and empty texts have no words, null languages are
    ``und``, repeated rows count every time, long texts are read whole, other
    columns are ignored, and an empty table gives an empty result.
    """
    counts = phrase_counts(docs, text, lang, max_words, min_count).checkpoint()
    candidates = counts.where("size >= 2").withColumnRenamed("f", "a")
    kept = (_weakest_cut(candidates, counts).join(_longest_cover(candidates), ["lang", "phrase"], "left")
            .where(F.col("covering").isNull() | (100 * F.col("covering") < covered_percent * F.col("a"))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    ranked = (kept.withColumn("part", part)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
