"""Page addresses, page text and vector search, against plain versions of the same rules."""

import os
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.main_text import PageModel, fit_pages, learn_pages, main_text
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.url_rules import judge_urls


@pytest.fixture(scope="session")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.translate({i: i + 32 for i in range(65, 91)})
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts_equal_the_plain_rules(spark, folder):
    pages = pd.read_parquet(os.path.join(folder, "pages.parquet"))
    got = {r[0]: tuple(r)[1:] for r in queries.page_url_verdicts(spark, folder).collect()}
    assert got == {i: plain_verdict(u, queries.URL_RULES) for i, u in zip(pages.page_id, pages.url)}


def test_nested_rules_and_odd_urls(spark):
    rules = (("block", "org/"), ("allow", "a.org/"), ("block", "b.a.org/x/"), ("allow", "b.a.org/x/y/"), ("block", "aa.org/"), ("block", "net/p"))
    urls = ["http://org", "http://org/", "HTTPS://A.org/", "http://c.b.a.org/x/1", "http://b.a.org/x/y/", "http://b.a.org/z", "http://aa.org/",
            "http://xaa.org/", "http://net/p?q", "http://net?p/", "http://net#/p", None, "", "no scheme", "a://b://c/d", "http://org./", "x://\u00c4.org/"]
    pages = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string, path string")
    got = judge_urls(pages, "page_id", "url", rules).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert tuple(r)[1:] == plain_verdict(urls[r[0]], rules), urls[r[0]]
    assert judge_urls(pages.limit(0), "page_id", "url", rules).count() == 0


def test_main_text_is_the_marked_article(spark, folder):
    """The pages mark their article; a scan that knows only general weights must find it too."""
    from html import unescape

    pages = pd.read_parquet(os.path.join(folder, "pages.parquet")).set_index("page_id")
    right = 0
    for r in queries.page_main_text(spark, folder).collect():
        article = re.search(r"<article>(.*)</article>", pages.html[r["page_id"]], re.S)[1]
        blocks = re.split(r"<[^>]*>", re.sub(r"</?b>", "", article))
        right += r["text"] == " ".join(" ".join(unescape(b).split()) for b in blocks if unescape(b).strip())
        assert r["n_chars"] == len(r["text"])
    assert right >= 0.99 * len(pages)


def test_main_text_leaves_out_what_surrounds_the_article():
    """A page made up for the test."""
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header class="menu"><a href="/">Home</a></header>
      <div class="cookie-notice">We use cookies</div><div id="content"><h2>Rain &amp; <i>sn</i>ow</h2><p>It rained for  three days
      and nobody minded at all.<p>Then came snow, which stayed.</p><aside>Read this too</aside><form><input><button>Go</button></form>
      <p>Roads were closed until the end of the week.</p></div><div class="comments"><p>First!</p></div><footer>&copy; us</footer>"""
    assert PageModel().main_text(page) == ("Rain & snow It rained for three days and nobody minded at all. Then came snow, which stayed. "
                                           "Roads were closed until the end of the week.")


def test_main_text_goes_on_around_long_asides_and_lists_of_links():
    """Pages made up for the test: in those to learn from, lists and links lie in the menu only."""
    menu = "<nav><ul>" + "<li><a href='/'>Home</a></li>" * 6 + "</ul></nav>"
    learned = fit_pages([f"<html><body>{menu}<div class='ad'>Buy this now</div><article><h1>Rain</h1><p>It rained for three days.</p></article>"
                         "<footer>By us</footer></body></html>"] * 20)
    links = "<ul><li><a href='/a'>Snow</a></li><li><a href='/b'>Hail</a></li></ul>"
    for part in ("<aside>{}</aside>", "<div class='ad'>{}</div>", "<form>{}</form>", "<div class='comments'>{}</div>"):
        aside = part.format("<p><a href='/x'>Read</a> this <img> other story too</p>" * 50)
        page = f"<html><body>{menu}<h1>Rain</h1><p>A short lead.</p>{aside}{links}<p>{'It rained. ' * 20}</p>{aside}<p>The end.</p>{links}</body></html>"
        for model in (learned, PageModel()):
            assert model.main_text(page) == f"Rain A short lead. Snow Hail {'It rained. ' * 20}The end. Snow Hail"
    assert learned.main_text(f"<body>{menu}{links}<p>Then it stopped.</p></body>") == "Snow Hail Then it stopped."


def test_main_text_of_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words only"), (4, "<p"), (5, "<div>" * 3000 + "deep"), (None, "<article><p>x y z</p></article>")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, html string, text string")
    got = {r[0]: r[1] for r in pages.select("page_id", main_text(learn_pages(pages, "page_id", "html"), "html")).collect()}
    assert got[1] == got[2] == "" and got[3] == "plain words only" and got[None] == "x y z"


def test_neighbours_are_those_of_a_full_search(spark, folder):
    table = pd.read_parquet(os.path.join(folder, "embeddings.parquet"))
    vectors = np.stack(table.embedding).astype(float)
    found = queries.similar_embeddings(spark, folder).toPandas()
    hits = total = 0
    for q, rows in found.groupby("query_id"):
        d = np.sqrt(((vectors - vectors[table.vec_id == q][0]) ** 2).sum(1))
        others = [(x, i) for x, i in zip(d, table.vec_id) if i != q]
        exact = sorted(others)[:10]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11)) and list(zip(rows.score, rows.vec_id)) == sorted(zip(rows.score, rows.vec_id))
        assert np.allclose(rows.score, [dict(map(reversed, others))[i] for i in rows.vec_id], rtol=1e-12)
        hits += len({i for _, i in exact} & set(rows.vec_id))
        total += 10
    assert len(found) == total == 10 * (table.vec_id % 100 == 0).sum() and hits >= 0.9 * total


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (4, [0.0, 1.0]), (5, None), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]),
            (9, [None, 1.0]), (10, [1.0]), (None, [1.0, 1.0]), (11, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = nearest_neighbours(table, "vec_id", "embedding", F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(0, 1, 2), (0, 2, 3), (0, 3, 4)]
    assert nearest_neighbours(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


LEARNED = fit_pages(["<html><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div><article><h1>Rain</h1><p>It rained for three days.</p>"
                     "</article><footer>By us</footer></body></html>"] * 20)


@pytest.mark.parametrize("model", [PageModel(), LEARNED])
@pytest.mark.parametrize("page", [
    "<body><p title=it's>{}</p></body>",
    "<body><a title='a > b' href=\"x>y\"></a><p data-class=\"ad\">{}</p></body>",
    '<body><article class="related-events"><p>{}</p></article></body>',
    "<body><header>Daily Paper Home News</header><article><p>{}</p></article></body>",
    '<body><div class="header">Daily Paper</div><div class="alert">Offices are closed</div><article><p>{}</p></article></body>',
])
def test_main_text_reads_attributes_and_weighs_names(model, page):
    """Pages made up for the test."""
    text = "It rained for three days and nobody minded at all."
    assert model.main_text(page.format(text)) == text


@pytest.mark.parametrize("page", ["<a " * 300_000, "<div>" * 200_000, "<div class='a b'>" * 60_000 + "</p>" * 60_000, "<a b=\"" * 150_000, "<!" * 400_000,
                                  "<i x='" * 150_000, "</div>" * 150_000, "<p" * 400_000])
def test_main_text_takes_time_in_proportion_to_the_page(page):
    begin = time.process_time()
    PageModel().main_text(page)
    fit_pages([page])
    assert time.process_time() - begin < 10
