"""Benchmark, conversation, url and page operators over small rows made up for them."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from marketlens.llm import decontaminate, html_text, preferences, queries, url_filter
from tests.llm.rows import sentence

DOCS = "doc_id long, text string, cosine string"


def test_leaks_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randint(12, 60)) + ".") for i in range(30)]
    clean = [sentence(rng, 300) for _ in range(40)]
    half_changed = lambda t: " ".join(w if i % 5 else "other" for i, w in enumerate(t.split()))
    docs = [(i, t, "x") for i, t in enumerate(clean)]
    docs += [(100 + i, f"{clean[i]} {t} {clean[i + 1]}", "x") for i, t in items[:15]]
    docs += [(200 + i, f"{clean[i]} {half_changed(t)} {clean[i + 1]}", "x") for i, t in items[15:20]]
    docs += [(None, items[3][1], None), (900, None, None), (901, "", None), (902, sentence(rng, 30_000) + " " + items[4][1], None)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id int, text string")
    frame = spark.createDataFrame(docs, DOCS)
    expected = {(100 + i, i) for i in range(15)} | {(200 + i, i) for i in range(15, 20)} | {(None, 3), (902, 4)}
    for block in (7, 4096):
        found = decontaminate.find_contamination(frame, benchmark, block=block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontaminate.find_contamination(frame, benchmark.limit(0)).count() == 0
    assert decontaminate.find_contamination(frame.limit(0), benchmark).count() == 0


def test_short_items_of_a_large_benchmark_are_found(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.choice((2, 4, 7, 12, 17)))) for i in range(3000)]
    items = [(i, f"{t} unique{i}") for i, t in items]
    docs = [(i, f"{sentence(rng, 150)} {items[i][1]} ... {sentence(rng, 150)}", "x") for i in range(200)]
    found = decontaminate.find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(200)}


def test_copies_with_another_last_sentence_are_found(spark):
    rng = random.Random(9)
    body, end, clean = sentence(rng, 30), sentence(rng, 8), sentence(rng, 200)
    benchmark = spark.createDataFrame([(1, f"{body}. Paris.", "Paris"), (2, f"{body}. {end}.", None)], "item_id int, text string, answer string")
    docs = spark.createDataFrame([(1, f"{clean} {body}. Rome. {clean}", "x"), (2, f"{clean} {body}", "x"), (3, clean, "x"),
                                  (4, f"{body}. It is Paris. {clean}", "x")], DOCS)
    pairs = lambda **given: {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, benchmark, **given).collect()}
    assert pairs() == {(d, i) for d in (1, 2, 4) for i in (1, 2)}
    assert pairs(answer="answer") == {(1, 2), (2, 2), (4, 1), (4, 2)}


def test_common_subsequence():
    assert decontaminate.common_subsequence(list("abcbdab"), list("bdcaba")) == 4
    assert decontaminate.common_subsequence(["a"], []) == 0


def test_preferences_round_trip(spark):
    # chat turns made up for this test
    shared = [(0, "system", "be brief"), (1, "user", "hi")]
    pairs = {1: (shared + [(2, "assistant", "hello")], shared + [(2, "assistant", "go away"), (3, "user", None)]),
             2: (shared, shared), 3: (shared, []), 4: (shared[:1], shared), None: ([(None, None, "x")], [(None, None, "y")])}
    rows = [(p, side, *t, "extra") for p, both in pairs.items() for side, turns in zip(("chosen", "rejected"), both) for t in turns]
    frame = spark.createDataFrame(rows + rows[:4], "pair_id int, side string, turn int, role string, text string, prompt string")
    write = lambda turns: "".join(f"<|{r or 'unknown'}|>\n{t or ''}<|end|>\n" for _, r, t in turns)
    got = {r.pair_id: r for r in preferences.format_preferences(frame).collect()}
    assert set(got) == set(pairs)
    for pair, (chosen, rejected) in pairs.items():
        r = got[pair]
        common = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert r.n_prompt_turns == common
        assert r.prompt + "".join(s.text for s in r.chosen) == write(chosen)
        assert r.prompt + "".join(s.text for s in r.rejected) == write(rejected)
    assert [s.text for s in got[1].rejected if s.train] == ["go away<|end|>\n"]
    assert preferences.format_preferences(frame.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "bad.com", "/x/")]
    urls = ["https://A.com/1?q", "http://bad.com/x/1", "http://www.bad.com/x/", "http://notbad.com/x/1", "http://bad.com", None, "no scheme",
            "http://x.org/a#/b"]
    frame = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls[:1])], "id int, url string, host string")
    got = {r.id: r for r in url_filter.judge_urls(frame, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("a.com", "/1", "com/"), ("bad.com", "/x/1", "bad.com/x/"), ("www.bad.com", "/x/", "bad.com/x/"), ("notbad.com", "/x/1", "com/"),
        ("bad.com", "", None), ("", "", None), ("", "", None), ("x.org", "/a", None), ("a.com", "/1", "com/")]
    assert [got[i].verdict for i in range(9)] == ["allow", "block", "block"] + ["allow"] * 6
    assert url_filter.judge_urls(frame.limit(0), rules).count() == 0


def test_url_templates_learn_from_labels(spark):
    rows = [(f"http://s.org/{part}/{i}/p{i}.html", label) for part, label in (("spam", True), ("blog", False)) for i in range(40)]
    rows += [("http://s.org/spam/777/p9.html", None), ("http://s.org/blog/777/p9.html", None), ("http://s.org/new/1", None)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "url string, spam boolean"), [], bad="spam").where("spam is null")
    assert {r.url.split("/")[3]: r.verdict for r in got.collect()} == {"spam": "block", "blog": "allow", "new": "allow"}


def test_url_verdicts_do_not_depend_on_the_number_of_sections(spark):
    rules = [url_filter.Rule("block", "s.net", "/es/")]
    for sections in (50, 51):
        rows = [(f"http://s.net/es/{i}", True) for i in range(8)] + [(f"http://s.net/part{chr(97 + i // 26)}{chr(97 + i % 26)}/1", None)
                                                                     for i in range(sections - 1)]
        frame = spark.createDataFrame(rows, "url string, spam boolean")
        for judged in (url_filter.judge_urls(frame, rules), url_filter.judge_urls(frame, [], bad="spam")):
            assert {(r.spam, r.verdict) for r in judged.collect()} == {(True, "block"), (None, "allow")}


def test_unlabelled_names_are_judged_by_many_labelled_ones(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    for pages in (1, 20):
        rows = [(f"http://s.org/{name(i)}/{k}", True) for i in range(60) for k in range(pages)] + [("http://s.org/new/1", None)]
        got = url_filter.judge_urls(spark.createDataFrame(rows, "url string, spam boolean"), [], bad="spam")
        assert got.where("spam is null").first().verdict == "block"


def test_page_texts_decide_where_no_rule_fits(spark, tmp_path):
    rng = random.Random(2)
    rows = [(f"http://s.org/{part}/{i}", f"<article><p>{sentence(rng, words)}</article>") for i in range(20) for part, words in (("tags", 3), ("news", 200))]
    rows += [("http://s.org/tags/77", None), ("http://s.org/news/77", None), ("http://s.com/tags/1", "<p>short"), (None, None)]
    pages = [(i, *row) for i, row in enumerate(rows)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    expected = {i: (None, "block" if url and "/tags/" in url else "allow") for i, url, _ in pages}
    assert got == expected | {42: ("com/", "allow")}


def test_page_text(spark):
    page = lambda i: f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><script>var t="</p>";</script>
        <nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>Title {i} &amp; more</h1><p>One <b>bold</b>ly
        &lt;kept&gt;<br>line<p>Quoted everywhere<div class=box>Read our other stories</div></article>
        <section id="comments"><p>first!</p></section><footer>&copy; x</footer></body>"""
    rows = [(i, f"http://h.org/{i}", page(i)) for i in range(30)] + [(30, None, None), (31, "http://h.org/", ""), (32, "http://h.org/z", "a < b<p>c")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == "Title 3 & more\nOne boldly <kept> line\nQuoted everywhere"
    assert (got[30], got[31], got[32]) == ("", "", "a < b\nc")
    few = html_text.extract_main_text(spark.createDataFrame(rows[:5], "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in few} == {i: got[i] for i in range(5)}  # the size of the site makes no difference
    assert html_text.extract_main_text(spark.createDataFrame(rows[:1], "page_id int, url string, html string")).first().text.endswith("stories")
    assert html_text.extract_main_text(spark.createDataFrame([], "url string, html string, text string")).count() == 0


def test_recurring_words_of_an_article_stay(spark):
    page = lambda i: f"""<body><div>Site notice</div><article><h1>Dish {i}</h1><p><b>Serves four people.<br><p>Step {i}
        <ul><li>Salt<li><a href=/w>Water</a></ul><table><caption>Vegan</caption><tr><td>Yes<td>{i} g</table>
        <ul><li><a href=/a>Soups</a><li><a href=/b>Cakes</a><li><a href=/c>Drinks</a></ul></article></body>"""
    rows = [(f"http://h.org/{i}", page(i)) for i in range(20)]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).where("url like '%/7'").first()
    assert got.text == "Dish 7\nServes four people.\nStep 7\nSalt\nWater\nVegan\nYes\n7 g"


def test_pages_without_an_article(spark):
    page = lambda i: f"""<body><ul><li><a href=/a>Soups</a><li><a href=/b>Cakes</a><li><a href=/c>Drinks</a></ul><div>Cook with us!</div>
        <h1>Dish {i}</h1><p>Serves four people.<ul><li>Salt<li>{i} g of flour</ul><p>Step {i} <a href=/x>as ever</a></body>"""
    for pages in (4, 9, 12):
        rows = [(f"http://h.org/{i}", page(i)) for i in range(pages)]
        got = html_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).where("url like '%/3'").first()
        assert got.text == "Dish 3\nServes four people.\nSalt\n3 g of flour\nStep 3 as ever"


def test_broken_pages_take_time_in_proportion():
    broken = {"<a ": "", '<a ">" ': "", "<div>x": "x", "<b>": "", "<!--": "", "<script>": "", "<p><i></i></p>": "", "<ul><li></b>y": "y"}
    for markup, shown in broken.items():
        seconds = []
        for times in (10_000, 80_000):
            start = time.process_time()
            text = html_text.main_text("start<br>" + markup * times + "<p>", set())
            seconds.append(time.process_time() - start)
            assert text.startswith("start") and text.count(shown or "start") >= (times if shown else 1)
        assert seconds[1] < 30 * seconds[0] + 0.5  # eight times the length; 64 times the time if it were quadratic


def test_markup_as_browsers_read_it():
    read = lambda html: html_text.main_text(html, set())
    assert read("a <!-- b > c") == "a" and read("1 < 2 > 1") == "1 < 2 > 1" and read("a <b") == "a <b"
    assert read('<p title="a > b">x</p><p title="open>y</p>z') == "x\ny\nz"
    assert read("<style>p > a {}</style>a<script>if (a < b) '</p>'</script>b") == "ab"


def test_pipeline_keeps_columns_and_clean_documents(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = docs.union(docs.limit(3)).union(docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes]))
    for frame in (odd, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            made = stage(spark, frame, sf_small).checkpoint()
            assert name == "source mixture" or made.columns == docs.columns
            assert frame.isEmpty() or made.count() > 0


def test_short_items_and_last_words_of_long_ones(spark):
    rng = random.Random(9)
    nine, long = sentence(rng, 9), sentence(rng, 67)
    changed = " ".join("other" if i == 8 else w for i, w in enumerate(nine.split()))
    docs = [(1, f"{sentence(rng, 40)} Paris {sentence(rng, 40)}"), (2, f"{sentence(rng, 40)} {changed} {sentence(rng, 40)}"),
            (3, f"{sentence(rng, 90)} {' '.join(long.split()[-55:])} {sentence(rng, 40)}"), (4, sentence(rng, 200))]
    benchmark = spark.createDataFrame([(1, "Paris"), (2, nine), (3, long)], "item_id int, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 2), (3, 3)}
