"""Removal of lines that recur across many documents.

Line hashes live in *runs*: Parquet tables sorted by hash, one per batch of
documents, in levels.  When a level is full its runs are merged into one run
of the next level, and hashes that have by then been counted in enough
documents move to the settled runs.  A new batch is merge-anti-joined with
the settled runs, so a line known to be boilerplate is never counted again,
and only the rest of the batch's hashes are added as a run of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import WHITESPACE, ascii_lower, spare_name, text_or_empty
from marketlens.sources.storage import fresh_dir


def text_lines(text: str) -> Column:
    """The lines of a text column, split at line feeds; null has one empty line."""
    return F.split(text_or_empty(text), "\n", -1)


def line_hashes(lines: Column, min_chars: int = 1) -> Column:
    """One hash per line, equal for lines that differ only in outer white
    space and the case of A-Z; null for lines under ``min_chars``."""
    stripped = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITESPACE)))
    return F.transform(stripped, lambda line: F.when(F.char_length(line) >= min_chars, F.xxhash64(ascii_lower(line))))


class LineRuns:
    """Levelled sorted runs of line hashes below one folder.

    ``min_docs`` is the number of documents that makes a line frequent and
    ``fanout`` the number of runs that a level holds before it is compacted.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self.settled: list[str] = []
        self._written = 0

    def _write(self, rows: DataFrame, kind: str) -> str:
        self._written += 1
        path = f"{self.folder}/{kind}-{self._written:05d}"
        rows.sortWithinPartitions("hash").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("hash long, docs long").parquet(*paths)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("hash").agg(F.sum("docs").alias("docs"))

    def add(self, hashes: DataFrame) -> None:
        """Count one batch: a column ``hash`` with one row per document and distinct line."""
        counts = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("docs"))
        if self.settled:
            counts = counts.join(self._read(self.settled), "hash", "left_anti")
        self.levels[0].append(self._write(counts, "run"))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                self._compact(level)

    def _compact(self, level: int) -> None:
        merged = self.spark.read.parquet(self._write(self._merged(self.levels[level]), "merged"))
        self.settled.append(self._write(merged.where(F.col("docs") >= self.min_docs), "settled"))
        run = self._write(merged.where(F.col("docs") < self.min_docs), "run")
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(run)

    def frequent(self) -> DataFrame:
        """The hashes found in at least ``min_docs`` documents so far, once each."""
        runs = [path for level in self.levels for path in level]
        parts = [self._merged(runs).where(F.col("docs") >= self.min_docs)] if runs else []
        parts += [self._read(self.settled)] if self.settled else []
        return reduce(DataFrame.union, parts).select("hash").distinct()


def drop_frequent_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                        batches: int = 4, fanout: int = 2) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines are compared without outer white space and the case of A-Z; the
    remaining lines keep their order and spelling.  Two columns follow:
    ``n_lines`` (before dropping) and ``n_dropped``; input columns of these
    names are replaced.  Every row is a document, repeated rows and rows with
    null ids too.  A null or empty text has one empty line and comes out
    empty; lines under ``min_chars`` characters always stay; an empty table
    gives an empty result.

    A line is known by its 64-bit hash.  What a text loses depends on the
    text alone, so the frequent hashes travel back to the documents by a hash
    of the text: only they and never whole line lists are joined.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "line_dedup")
    docs = docs.drop("n_lines", "n_dropped")
    key, frequent_here = spare_name("text_hash", docs), spare_name("frequent_here", docs)

    staged = docs.select(F.xxhash64(text_or_empty(text)).alias("text_hash"),
                         F.array_distinct(line_hashes(text_lines(text), min_chars)).alias("hashes"))
    staged.withColumn("batch", F.pmod("text_hash", F.lit(batches)).cast("int")).write.parquet(f"{folder}/hashes")
    staged = spark.read.schema("text_hash long, hashes array<long>, batch int").parquet(f"{folder}/hashes")
    lines = staged.select("text_hash", "batch", F.explode("hashes").alias("hash")).where("hash is not null")

    runs = LineRuns(spark, f"{folder}/runs", min_docs, fanout)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("hash"))

    found = (lines.select("text_hash", "hash").join(runs.frequent(), "hash", "left_semi")
             .groupBy(F.col("text_hash").alias(key)).agg(F.collect_set("hash").alias(frequent_here)))
    lines_of = text_lines(text)
    marked = docs.withColumn(key, F.xxhash64(text_or_empty(text))).join(found, key, "left")
    hits = F.col(frequent_here)
    kept = F.when(hits.isNull(), lines_of).otherwise(F.transform(
        F.filter(F.arrays_zip(lines_of.alias("line"), line_hashes(lines_of, min_chars).alias("hash")),
                 lambda x: x["hash"].isNull() | ~F.array_contains(hits, x["hash"])),
        lambda x: x["line"]))
    kept_name = spare_name("kept_lines", marked)
    return (marked.withColumn(kept_name, kept)
            .withColumns({"n_lines": F.size(lines_of).cast("long"),
                          "n_dropped": (F.size(lines_of) - F.size(F.col(kept_name))).cast("long"),
                          text: F.array_join(F.col(kept_name), "\n")})
            .select(*[f"`{c}`" for c in docs.columns], "n_lines", "n_dropped"))
