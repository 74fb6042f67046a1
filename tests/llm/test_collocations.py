"""Phrase mining against a plain count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from marketlens.llm.collocations import mine_collocations

DOCS = "doc_id long, text string, lang string, phrase int, times string"


def plain_collocations(rows: list[tuple], max_words: int, min_count: int, covered_percent: int, top: int) -> set[tuple]:
    found = set()
    language = lambda row: "und" if row[2] is None else row[2]
    for lang in set(map(language, rows)):
        f, n = Counter(), 0
        for text in (r[1] or "" for r in rows if language(r) == lang):
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + m]) for m in range(1, max_words + 1) for i in range(len(words) - m + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in candidates.items():
            if any(inside(p, q) and 100 * b >= covered_percent * a for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


def rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["a", "b", "New", "york", "Café", "ÉTÉ", "times", "é", " ", "z" * 40, "x-y", "\U0001f600"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n", "\x0b"]) for _ in range(rng.randint(1, 90)))
             for _ in range(60)]
    texts += texts[:1] * 30 + [None, "", " \t ", ".,;", "a a a a a a a a a a a a a a", "New York times " * 5000]
    return [(i, t, rng.choice(["en", "en", "fr", "", None]), 1, "x") for i, t in enumerate(texts)] + [(None, texts[0], "en", None, None)]


def test_equals_a_plain_count(spark):
    for seed, settings in enumerate([(3, 10, 50, 2000), (4, 5, 80, 7), (2, 3, 50, 2000)]):
        docs = rows(seed)
        names = dict(zip(("max_words", "min_count", "covered_percent", "top"), settings))
        got = mine_collocations(spark.createDataFrame(docs, DOCS), **names).collect()
        assert len(got) > 10
        assert {tuple(r) for r in got} == plain_collocations(docs, *settings)


def test_languages_with_the_same_phrases_are_counted_apart(spark):
    rng = random.Random(1)
    pairs = [f"w{i} v{i}" for i in range(150)]  # more words than one byte has short forms for
    texts = [" ".join(f"{rng.choice(pairs)} x{rng.randrange(300)}" for _ in range(40)) for _ in range(600)]
    docs = [(i, t, ("en", "fr", "de")[i % 3], 1, "x") for i, t in enumerate(texts)]
    got = {tuple(r) for r in mine_collocations(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == plain_collocations(docs, 3, 10, 50, 2000)


def test_counts_beyond_64_bits_stay_exact(spark):
    from marketlens.llm.collocations import _weakest_cut
    a, l, r = 123_456_789_012, 234_567_890_123, 345_678_901_234
    counts = spark.createDataFrame([("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)], "lang string, size int, phrase string, f long")
    row = _weakest_cut(counts.where("size = 2").withColumnRenamed("f", "a"), counts).first()
    assert row.score == 10**6 * a * a // (l * r)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0
