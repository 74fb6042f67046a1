"""Document quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule; policies are named, versioned sets of
rules, applied to stored ledgers with a bitwise AND, and ablations (what a
policy would keep without one of its rules) are counts over bit patterns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.common import WHITESPACE, text_or_empty

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper", "n_lower", "n_exclaims")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside ``width``-word windows that occur at least twice, the first included."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values named in :data:`MEASURES` of one whole text."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    word_chars = len(text or "") - without(WHITESPACE.encode())
    return (len(words), word_chars, without(SYMBOLS), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), without(_UPPER), without(_LOWER), without(b"!"))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=list(MEASURES))


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the measures; true means the document fails."""

    name: str
    fails: str


#: A rule's bit is its place in this list: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "2 * n_upper > n_upper + n_lower"),
    Rule("exclamations", "10 * n_exclaims > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the rules that a document must pass."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


def rule_mask(names: Iterable[str]) -> int:
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
PROSE = Policy("prose-1", tuple(rule.name for rule in RULES))


def fails(policy: Policy, bits: str = "fail_bits") -> Column:
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) != 0


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of :data:`MEASURES` and ``fail_bits``.

    Input columns of these names are replaced.  A null text counts as empty:
    it has no words and fails ``few_words``.  Each row is judged by itself,
    so repeated rows get equal ledgers, and an empty table an empty one.
    """
    docs = docs.drop(*MEASURES, "fail_bits", "measures_")
    ledger = docs.withColumn("measures_", measured(text_or_empty(text)))
    ledger = ledger.withColumns({name: F.col(f"measures_.{name}") for name in MEASURES}).drop("measures_")
    bits = sum((F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(RULES)),
               F.lit(0).cast("long"))
    return ledger.withColumn("fail_bits", bits)


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger's rows that pass ``policy``."""
    return ledger.where(~fails(policy))


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those only it rejects.

    The ledger is first counted by bit pattern, so that at most one row per
    pattern and task is shuffled, however large the corpus.
    """
    patterns = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).alias("bit"))
                                for name in policy.rules]))
    has_bit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(has_bit, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule")))
