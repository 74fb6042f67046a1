"""Judging urls by listed rules and by the path templates of their host.

Urls without a rule are judged by their neighbours.  Per host, paths form a
tree of segments.  Numbers and ids become wildcards, and branches below one
node whose labelled pages tell the same story are merged.  Where many branches
of a node have labels of their own, those without are taken for one of the
most common sort.  A template is rejected if the smoothed share
of bad pages among its labelled ones is over one half; without labels it is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ascii_lower, spare_name


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


#: Labelled pages, and bad ones among them, that every template is given in advance.
SMOOTHING, BAD_BEFORE = 4.0, 1.0
#: Levels of the tree (all deeper segments are one), and labelled branches from which a node's others are judged.
DEPTH, TELLING = 4, 10


def bad_share(bad: Column, labelled: Column) -> Column:
    """Smoothed share of bad pages; a quarter where nothing is labelled."""
    return (bad + BAD_BEFORE) / (labelled + SMOOTHING)


def url_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (length, rule, verdict), or null; of equally long ones the last by name."""
    fitting = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def path_segments(path: Column) -> Column:
    """Segments with ids and numbers as wildcards; what lies below :data:`DEPTH` is one segment."""
    typed = F.regexp_replace(F.regexp_replace(path, r"[0-9a-fA-F-]{16,}", "{id}"), r"[0-9]+", "{n}")
    return F.split(F.regexp_replace(typed, "^/", ""), "/", DEPTH)


def _merge_level(tree: DataFrame, level: int, sampled: bool) -> DataFrame:
    """Generalise the segments at one level of ``tree``.

    How many branches lack labels makes no difference: a few labelled sections
    say nothing of the others, on a large host as on a small one.
    """
    parent, child = F.slice("segments", 1, level), F.get("segments", F.lit(level))
    tree = tree.withColumns({"parent": parent, "child": child})
    branches = tree.groupBy("host", "parent", "child").agg(F.sum("bad").alias("b"), F.sum("labelled").alias("l"))
    share = bad_share(F.col("b"), F.col("l"))
    margin = 1 / F.sqrt(F.col("l") + SMOOTHING)  # two standard errors of a share, at most
    kind = (F.when(F.col("l") == 0, "{unlabelled}").when(share - margin > 0.5, "{bad}")
            .when(share + margin < 0.5, "{good}").otherwise("{mixed}"))
    branches = branches.withColumn("merged", kind)
    if sampled:
        of_kind = lambda name: F.count(F.when(F.col("merged") == name, 1))
        usual = (F.when(2 * of_kind("{bad}") > F.count("told"), "{bad}")
                 .when(2 * of_kind("{good}") > F.count("told"), "{good}").otherwise("{mixed}"))
        told = branches.withColumn("told", F.when(F.col("l") > 0, F.col("child")))
        nodes = told.groupBy("host", "parent").agg(F.count("told").alias("told"), usual.alias("usual")).where(F.col("told") >= TELLING)
        branches = branches.join(nodes, ["host", "parent"], "left").withColumn(
            "merged", F.when(F.col("l") == 0, F.coalesce("usual", "merged")).otherwise(F.col("merged")))
    merged = branches.where("child is not null").select("host", "parent", "child", "merged")
    place = lambda s, i: F.when(i == level, F.coalesce(F.col("merged"), s)).otherwise(s)
    return (tree.join(merged, ["host", "parent", "child"], "left").withColumn("segments", F.transform("segments", place))
            .select("host", "template", "segments", "bad", "labelled").checkpoint())


def template_verdicts(pages: DataFrame, sampled: bool = True) -> DataFrame:
    """(host, template, bad_share) for ``pages`` with host, template and a nullable boolean ``bad``.

    ``sampled`` labels may fall on any branch.  Others come from rules that
    name their branches, and do not carry over to branches without labels.
    Pages are counted per template first; the tree is built on those counts.
    """
    counts = pages.groupBy("host", "template").agg(
        F.count(F.when(F.col("bad"), 1)).alias("bad"), F.count("bad").alias("labelled")).checkpoint()
    tree = counts.select("host", "template", F.col("template").alias("segments"), "bad", "labelled")
    for level in range(DEPTH):
        tree = _merge_level(tree, level, sampled)
    pooled = tree.groupBy("host", "segments").agg(bad_share(F.sum("bad"), F.sum("labelled")).alias("bad_share"))
    return tree.join(pooled, ["host", "segments"]).select("host", "template", "bad_share")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", bad: str | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    ``verdict`` is that of the longest fitting rule, or else of the url's
    template.  ``bad`` may name a boolean column of labels, null where a page
    has none; without it, the pages that a rule judges are the labelled ones.
    Input columns of the result's names are replaced.  Null urls and those
    without ``://`` have an empty host and path and share a template; repeated
    rows are judged alike; an empty table stays empty.
    """
    label = F.col(f"`{bad}`") if bad else None
    found, share, template = (spare_name(n, pages) for n in ("found_rule", "share", "template"))
    given = spare_name("given_label", pages)
    pages = pages.withColumn(given, label if bad else F.lit(None).cast("boolean"))
    pages = pages.drop("rule", "verdict", "bad_share", *(c for c in ("host", "path") if c != url))
    judged = pages.withColumns({"host": url_host(F.col(f"`{url}`")), "path": url_path(F.col(f"`{url}`"))})
    judged = judged.withColumns({found: best_rule(F.col("host"), F.col("path"), rules), template: path_segments(F.col("path"))})
    labels = F.col(given) if bad else F.col(f"{found}.verdict") == "block"
    shares = template_verdicts(judged.select("host", F.col(template).alias("template"), labels.alias("bad")), bool(bad))
    shares = shares.select(F.col("host").alias("h"), F.col("template").alias("t"), F.col("bad_share").alias(share))
    verdict = F.coalesce(F.col(f"{found}.verdict"), F.when(F.col(share) > 0.5, "block").otherwise("allow"))
    return (judged.join(shares, (judged["host"] == shares["h"]) & (judged[template] == shares["t"]), "left")
            .withColumns({"rule": F.col(f"{found}.rule"), "verdict": verdict, "bad_share": F.col(share)})
            .drop(found, share, template, given, "h", "t"))
