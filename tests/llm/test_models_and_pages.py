"""Classifiers, page extraction, url rules and vector search."""

import itertools
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import jobs, language, page_text, quality, url_rules, vector_search


def test_quality_on_held_out_documents(spark, data_dir):
    found = jobs.document_quality(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = found.join(labels, "doc_id").select("quality", "predicted", "score").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.2
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_quality_without_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "word " * 100_000)], "doc_id long, text string")
    scorer = quality.quality_scorer(docs.withColumn("label", F.lit(None).cast("int")))
    scores = {r[0]: r[1] for r in docs.select("doc_id", scorer(F.col("text"))).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_language(spark, f"{data_dir}/sf0.01").filter("held_out").join(docs.filter("lang is not null"), "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows if r["lang_pred"] != "und"]) > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "123 !", "de"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language.language_predictor(docs)
    found = {r[0]: r[1]["lang"] for r in docs.select("doc_id", predict(F.col("text"))).collect()}
    assert found[1] in ("en", "de") and [found[i] for i in (3, 4, 5)] == ["und"] * 3
    nothing = language.language_predictor(docs.filter("doc_id > 5"))
    assert {r[0]["lang"] for r in docs.select(nothing(F.col("text"))).collect()} == {"und"}


PAGE = """<html class="has-sidebar"><head><title>T</title></head><body><header><h1>Site</h1><a href=/>Home</a></header>
<div class="cookie-notice">We use cookies to make this site work well for everyone who visits.</div>
<div id="content"><h2>A title</h2><p>This is the first long paragraph of the story, with <a href=x>one link</a> and A&amp;B &lt;tag&gt;.
<p>Short one.<div class="ad">Buy now, the best offers that you can get anywhere for little money today!</div>
<p>And a third paragraph of some length that ends the whole story here.</div>
<div class="sidebar"><ul><li><a>x</a><li><a>y</a></ul></div>
<section id="comments"><article><p>Great post, I really liked to read it, thanks a lot for sharing!</p></article></section>
<form><p>Subscribe to our letter with your mail address today</p></form><script>var a="<p>no</p>"</script><footer>&copy; me</footer>"""


def test_main_text_of_a_made_up_page(spark):
    expected = (
        "A title This is the first long paragraph of the story, with one link and A&B <tag>."
        " Short one. And a third paragraph of some length that ends the whole story here."
    )
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<<a '\"<p")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_text(pages).collect()}
    assert found[1] == (expected, len(expected)) and found[2] == found[3] == ("", 0)


def test_text_after_a_self_closed_drawing_stays():
    """A made-up page."""
    story = "This is a long paragraph of the story that follows a small drawing without any content."
    assert page_text.main_text(f'<article><svg class="icon" />\n<p>{story}</p></article>') == story
    assert page_text.main_text(f"<article><svg><path d='x' /><text>hidden</text></svg><p>{story}</p></article>") == story


def test_article_inside_a_layout_named_for_its_sidebar():
    """A made-up page."""
    story = " ".join(["The story goes on with many more words than the sidebar has."] * 4)
    aside = "<article><p>A teaser of another story that is not part of this one at all.</p></article>"
    page = f'<div class="layout has-sidebar"><article><p>{story}</p></article><div class="sidebar">{aside}</div></div>'
    assert page_text.main_text(page) == story
    thread = "<article><p>I liked this story a lot and will read it again with my friends.</p></article>" * 9
    assert page_text.main_text(f'<article><p>{story}</p></article><div id="comments">{thread}</div>') == story


STORY = ["The first paragraph tells at some length what happened in the town last night.", "The second one goes on and names the people who were there."]
MENU = '<nav><a href="/">Home</a> <a href="/n">News</a></nav>'


@pytest.mark.parametrize("page, expected", [
    # Made-up layouts that wrap the article in an element with a suspicious name.
    ('<form id="aspnetForm">{menu}<div id="main"><p>{0}</p><p>{1}</p></div><div class="footer">All rights reserved.</div></form>', "{0} {1}"),
    ('{menu}<div class="post share-enabled"><p>{0}</p><p>{1}</p></div><div class="share">Share this with your friends now.</div>', "{0} {1}"),
    ('{menu}<article class="x"><div class="post has-comments"><p>{0}</p><p>{1}</p></div></article>', "{0} {1}"),
    ('<div class="post has-comments"><p>{0}</p><p>{1}</p></div><div class="comments"><p>I liked this story a lot, thank you!</p></div>', "{0} {1}"),
    ('{menu}<article><p>{0}</p><ul><li><a href=a>Town hall</a><li><a href=b>Fire service</a></ul><p>{1}</p></article>', "{0} Town hall Fire service {1}"),
    ("{menu}<div>It rained today.</div><div>We stayed at home.</div><footer>© A</footer>", "It rained today. We stayed at home."),
    ("<table><tr><td>{menu}</td><td><font>{0}<br><br>{1}</font></td></tr></table>", "{0} {1}"),
])
def test_articles_in_other_layouts(page, expected):
    assert page_text.main_text(page.format(*STORY, menu=MENU)) == expected.format(*STORY)


def test_deep_nesting_takes_linear_time():
    """A made-up page; both orders of closing, and closing tags of no element."""
    deep = '<div class="ad"><section>x ' * 8000
    began = time.process_time()
    page_text.main_text(deep + "</section></div>" * 8000 + "</b></table>" * 8000)
    assert time.process_time() - began < 3


def test_minimum_cut_against_all_labellings():
    random.seed(2)
    for _ in range(200):
        n = random.randint(1, 7)
        leans = [random.uniform(-3, 3) for _ in range(n)]
        edges = defaultdict(dict)
        for i, j in itertools.combinations(range(n), 2):
            if random.random() < 0.5:
                edges[i][j] = edges[j][i] = random.uniform(0, 2)

        def cost(side):
            own = sum(abs(x) for x, s in zip(leans, side) if s != (x > 0))
            return own + sum(w for i in range(n) for j, w in edges[i].items() if i < j and side[i] != side[j])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(page_text.minimum_cut(leans, edges)) - best) < 1e-6


def test_url_rules_against_plain_search(spark):
    rules = [*jobs.URL_RULES, ("block", "a.org", "/x"), ("block", "org", "")]
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.com/en/1?q=/fr/", "http://x.example.com/en/", "http://example.com/EN/",
            "http://notexample.com/en/", "https://b.net/es/1#x", "http://net/fr/", "http://b.net?/es/", "x://a.org/xy", "http://q.a.org/y://z/", "http://é.com/ü"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for r in url_rules.judge_urls(pages, rules).collect():
        url = urls[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_keys_are_searched_in_the_mapped_file(tmp_path):
    rules = [("block", f"h{i}.org", "/a" if i % 2 else "") for i in range(1000)]
    table = url_rules.RuleTable(url_rules.write_rules(rules, str(tmp_path)))
    assert isinstance(table.keys, np.memmap) and not table.keys.flags.owndata
    assert (np.diff(table.keys) > 0).all() and table.path_lengths == [0, 2]
    assert list(table.match(["x.h7.org", "h8.org", "h7.org"], ["/ab", "", "/b"])) == [("h7.org/a", "block"), ("h8.org", "block"), (None, None)]
    empty = url_rules.RuleTable(url_rules.write_rules([], str(tmp_path)))
    assert list(empty.match(["a.org"], ["/"])) == [(None, None)]


def test_nearest_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL", 100)
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    rng = np.random.default_rng(4)
    good = rng.normal(size=(400, 16)).astype(np.float32)
    good[100:130] = good[0]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15), (1060, [None] + [1.0] * 15), (1080, [1.0]), (0, good[0].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    wide, hits = good.astype(np.float64), 0
    assert sorted(found) == list(range(0, 400, 20))
    for query, rows in found.items():
        rows.sort()
        score = (wide * wide[query]).sum(1)
        expected = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:20]
        assert [r[0] for r in rows] == list(range(1, 21))
        assert all(abs(s - score[i]) < 1e-12 for _, i, s in rows)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        hits += len({i for _, i, _ in rows} & set(expected))
    assert hits / 400 >= 0.95
    assert vector_search.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_visit_few_cells_where_vectors_form_groups(spark, monkeypatch):
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(20, 24)) * 3
    good = middles[np.arange(4000) % 20] + rng.normal(size=(4000, 24))
    good /= np.linalg.norm(good, axis=1)[:, None]
    centres = vector_search.fit_centres(good, 40)
    assert vector_search.cells_needed(good, centres, 20, 0.97) <= 12

    monkeypatch.setattr(vector_search, "CELL", 100)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(good)], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    expected = {}
    for query in range(0, 4000, 50):
        score = (good * good[query]).sum(1)
        expected[query] = [int(i) for i in np.lexsort((np.arange(4000), -score)) if i != query][:5]
    for settings, least in (({}, 0.9), ({"recall": 1.0, "surety": float("inf")}, 1.0)):
        found = defaultdict(list)
        for r in vector_search.nearest(vectors, asks, k=5, **settings).orderBy("query_id", "rank").collect():
            found[r["query_id"]].append(r["vec_id"])
        assert all(len(rows) == 5 for rows in found.values())
        assert np.mean([len({*found[q]} & {*expected[q]}) / 5 for q in expected]) >= least
