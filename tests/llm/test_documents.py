"""Document operators against brute-force versions over the same small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import line_dedup, mixing, quality_rules, secret_scan, simhash, suffix_dedup
from tests.llm.rows import DOCUMENTS, documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return text.encode().lower().decode()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCUMENTS).repartition(5).checkpoint()


def counted(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("batches,fanout", [(1, 2), (5, 2)])
def test_line_dedup(docs, batches, fanout):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    split = [(i, (t or "").split("\n")) for i, t, *_ in documents()]
    seen = Counter(k for _, lines in split for k in {key(line) for line in lines})
    expected = Counter()
    for i, lines in split:
        kept = [line for line in lines if not key(line) or seen[key(line)] < 10]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_frequent_lines(docs, batches=batches, fanout=fanout)
    assert got.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    assert counted(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert any(r[3] for r in expected)


def test_simhash_groups(docs):
    def slow(text):
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, slow(t)) for i, t, *_ in documents()]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            group[a] = min(group[b] for b, (_, y) in enumerate(rows) if (x ^ y).bit_count() <= 4)
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, f"{x:016x}", least[g]) for (i, x), g in zip(rows, group))
    assert counted(simhash.near_duplicate_groups(docs).collect()) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values())) and kept.columns == docs.columns


@pytest.mark.parametrize("chunk", [7, 1000])
def test_fingerprint_links_match_all_pairs(spark, chunk):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(c) ^ sum({1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 6))}) for c in centres for _ in range(30)}
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    links = simhash.close_links(frame, 4, chunk).collect()
    assert all((a ^ b).bit_count() <= 4 * len(prints) for a, b in links)
    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    for a in prints:
        for b in prints:
            assert (a ^ b).bit_count() > 4 or root(a) == root(b)


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 5, 1])
def test_passage_dedup(docs, crowd):
    first, expected = {}, Counter()
    order = lambda i: float("inf") if i is None else i
    for i, t, *_ in sorted(documents(), key=lambda r: order(r[0])):
        raw = (t or "").encode()
        for at in range(len(raw) - 49):
            first.setdefault(raw[at:at + 50], order(i))
    for i, t, *_ in documents():
        raw, gone = (t or "").encode(), set()
        for at in range(len(raw) - 49):
            if first[raw[at:at + 50]] < order(i):
                gone.update(range(at, at + 50))
        expected[i, len(raw), len(gone), len([b for b in gone if b - 1 not in gone]),
                 bytes(b for at, b in enumerate(raw) if at not in gone)] += 1
    got = suffix_dedup.drop_repeated_passages(docs, crowd=crowd).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert Counter((*r[:4], bytes(r.kept)) for r in got.collect()) == expected


def test_a_passage_of_many_texts_never_gathers_different_segments():
    passage, groups = bytes(range(97, 123)) * 4, {}
    for i in range(300):
        raw = b"%040d" % i**9 + passage + b"%040d" % i**7
        crowded = [a + 1 for a in suffix_dedup.anchors(raw, 50)[0].tolist()]
        for key, _, segment in suffix_dedup.segments_to_send(raw, crowded, 50):
            groups.setdefault(key, set()).add(segment)
    assert max(map(len, groups.values())) == 1


@pytest.mark.parametrize("text", [b"banana" * 30, b"", b"a", b"aaaa" * 40, bytes(range(256)) * 3])
def test_suffix_order(text):
    order = suffix_dedup.suffix_order(np.frombuffer(text, np.uint8), 50)
    assert sorted(order.tolist()) == list(range(len(text)))
    keys = [text[i:i + 50] for i in order]
    assert all(a <= b or a.rstrip(b"\0") == b.rstrip(b"\0") for a, b in zip(keys, keys[1:]))


def test_quality_ledger(docs):
    ledger = quality_rules.rule_ledger(docs)
    for r in ledger.collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert bool(r.fail_bits & 1) == (len(words) < 50)
    report = {r.rule: r for r in quality_rules.ablation(ledger, quality_rules.PROSE).collect()}
    for rule in quality_rules.PROSE.rules:
        bit = quality_rules.rule_mask([rule])
        bits = [r.fail_bits for r in ledger.collect()]
        assert (report[rule].n_failed, report[rule].n_only_this_rule) == (sum(b & bit > 0 for b in bits), bits.count(bit))
    assert quality_rules.apply_policy(ledger, quality_rules.PROSE).count() == bits.count(0)


def test_secret_spans(spark):
    # credentials made up for this test
    texts = ["é password = hunter2hunter2 TOKEN:'ab' api_key=\"abcdef\"", "secret: token: abcdefgh", None, "",
             "AKIA" + "Z" * 16 + " AKIAZZ", "x" + "0123456789abcdef" * 2 + "G", "user=alice pwd=correcthorse https://db.example.com/x",
             "user=alice", "https://example.com only", "pwd=correcthorse", "token=abcdef " * 300]
    got = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"))
    spans = {r.id: r for r in got.withColumns({"base": secret_scan.span_list(F.col("base_spans")),
                                               "linked": secret_scan.span_list(F.col("linked_spans"))}).collect()}
    assert spans[0].base == "assign:2:27,assign:39:54"
    assert [spans[i].base for i in (1, 2, 3)] == ["", "", ""]
    assert (spans[4].base, spans[5].base) == ("access:0:20", "hex:1:33")
    assert spans[6].linked == "user:0:10,value:11:27,endpoint:28:52"
    assert [spans[i].linked for i in (7, 8, 9)] == ["", "", ""]
    assert spans[10].n_assign == 300


def test_mixture(docs):
    plan = mixing.plan_mixture(docs, shards=4)
    rows = plan.collect()
    again = mixing.plan_mixture(docs.repartition(2), shards=4)
    assert counted((r.doc_id, tuple(r.shards)) for r in rows) == counted((r.doc_id, tuple(r.shards)) for r in again.collect())
    total, by_source = sum(r["size"] for r in rows), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and len(r.shards) <= 3
        by_source.setdefault(r.source, []).append(r)
    assert sum(part[0].target for part in by_source.values()) == pytest.approx(total)
    for part in by_source.values():
        largest = max(r["size"] for r in part)
        assert abs(sum(r["size"] * len(r.shards) for r in part) - part[0].target) <= largest
    assert mixing.deal_mixture(plan).count() == sum(len(r.shards) for r in rows)


def test_targets_are_capped_and_shared_again():
    assert mixing.share_out([10, 100, 100], [1, 1, 1]) == [30, 90, 90]
    assert mixing.share_out([0, 0], [1, 2]) == [0, 0] and mixing.share_out([], []) == []
    quotas = mixing.split_quotas([100, 7, 0], 5, seed=1)
    assert quotas.sum(0).tolist() == [100, 7, 0] and np.ptp(quotas.sum(1)) <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    for made in (line_dedup.drop_frequent_lines(none), simhash.near_duplicate_groups(none), simhash.drop_near_duplicates(none),
                 suffix_dedup.drop_repeated_passages(none), quality_rules.rule_ledger(none), secret_scan.find_secrets(none),
                 mixing.plan_mixture(none), mixing.deal_mixture(mixing.plan_mixture(none))):
        assert made.count() == 0
