"""Finding credentials in text, single ones and those spread over several parts.

Strong patterns count by themselves.  Weak ones - a user name, an unnamed
token, a service address - are harmless alone, so they are only candidates:
an interval join looks for their complements within a scope of characters
around them, and those that complete a credential are reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import spare_name, text_or_empty

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Strong kinds in report order: pattern, and least length of a value assigned to a name.
STRONG = {
    "assign": (ASSIGNED, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
#: Weak kinds: the part of a credential that a match may be, and its pattern.
WEAK = {
    "user": ("identifier", r"""(?i)\b(?:user(?:_?name)?|login|client_?id|account|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}"""),
    "value": ("secret", r"""(?i)\b(?:pwd|pass|auth|credentials?|private_?key)["']?\x20*[:=]\x20*["']?[^\s"']{6,}"""),
    "base64": ("secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"),
    "endpoint": ("endpoint", r"""(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""),
}
#: The part of a credential that a strong match is.
STRONG_PART = {"assign": "secret", "access": "identifier", "hex": "secret"}
#: What must be near a weak part before it is reported.
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
_KINDS = [*STRONG, *WEAK]


def _spans(hits: Column, gaps: Column, kind: str, value_chars: int) -> Column:
    """(start, kind number, end) of every hit, from the lengths of hits and of the text between them."""
    pairs = F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + pair["gap"]
        end = start + F.char_length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(_KINDS.index(kind)).alias("kind"), end.alias("end"))
        counts = F.char_length(F.regexp_extract(pair["hit"], ASSIGNED, 2)) >= value_chars if value_chars else F.lit(True)
        return F.struct(end.alias("at"), F.when(counts, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(F.slice(pairs, 1, F.size(hits)), start, add, lambda done: done["spans"])
    return F.when(F.size(hits) > 0, found).otherwise(none)


def _near(span: Column, others: Column, scope: int) -> Column:
    """Whether one of ``others`` lies within ``scope`` characters of ``span``."""
    return F.exists(others, lambda other: (other["start"] < span["end"] + scope) & (other["end"] > span["start"] - scope))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` and ``linked_spans``.

    Spans are structs of start, kind (its place among strong and weak kinds)
    and end, in characters, end exclusive; :func:`span_list` prints them.
    Matches of one kind never overlap; a weak candidate that overlaps a strong
    match is left to it.  Input columns of the result's names are replaced.
    Null and empty texts have no spans, repeated rows are searched alike, and
    an empty table stays empty.  Rows are never moved: everything happens
    where the text is read.
    """
    docs = docs.drop("n_assign", "n_access", "n_hex", "base_spans", "linked_spans")
    patterns = {k: v[0] for k, v in STRONG.items()} | {k: v[1] for k, v in WEAK.items()}
    hits = {kind: spare_name(f"{kind}_hits", docs) for kind in _KINDS}
    gaps = {kind: spare_name(f"{kind}_gaps", docs) for kind in _KINDS}
    spans = {kind: spare_name(f"{kind}_spans", docs) for kind in _KINDS}
    whole = text_or_empty(text)
    found = docs.withColumns({hits[k]: F.regexp_extract_all(whole, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    found = found.withColumns({gaps[k]: F.when(F.size(hits[k]) > 0, F.transform(F.split(whole, p, -1), F.char_length))
                               for k, p in patterns.items()})
    found = found.withColumns({spans[k]: _spans(F.col(hits[k]), F.col(gaps[k]), k, STRONG.get(k, ("", 0))[1]) for k in _KINDS})
    found = found.withColumn("base_spans", F.concat(*[F.col(spans[k]) for k in STRONG]))

    found = found.withColumns({spans[k]: F.filter(spans[k], lambda s: ~_near(s, F.col("base_spans"), 0)) for k in WEAK})
    parts = {part: F.concat(*[F.col(spans[k]) for k in _KINDS if (STRONG_PART.get(k) or WEAK[k][0]) == part])
             for part in COMPLEMENTS}

    def complete(kind: str) -> Column:
        needed = [parts[part] for part in COMPLEMENTS[WEAK[kind][0]]]
        return F.filter(spans[kind], lambda s: reduce(Column.__and__, [_near(s, part, scope) for part in needed]))

    linked = [complete(kind) for kind in WEAK]
    return (found.withColumn("linked_spans", F.concat(*linked))
            .withColumns({f"n_{k}": F.size(spans[k]).cast("long") for k in STRONG})
            .select(*[f"`{c}`" for c in docs.columns], *[f"n_{k}" for k in STRONG], "base_spans", "linked_spans"))
