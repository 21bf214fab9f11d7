"""URL rules and main text of pages, on made-up pages."""

import random
import time

from pyspark.sql import functions as F

from podium.llm.page_text import extract_pages, page_blocks
from podium.llm.url_rules import judge_urls, mine_rules, url_host, url_path, url_tokens


def test_listed_rules_and_odd_urls(spark):
    urls = {
        "http://a.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "x://b.example.com/de/#f": ("b.example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://c.org/fr/a://b": ("c.org", "/fr/a://b", "org/fr/", "allow"),
        "http://host?q=/": ("host", "", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, {}).collect()}
    assert found == dict(enumerate(urls.values()))


def test_mined_rules_block_their_token_sets(spark):
    rows = [(f"http://www.cheap-{w}.example.com/shop/{i}", w == "pills") for i in range(40) for w in ("pills", "shoes")]
    rows += [(f"http://pills.example.org/news/{i}", False) for i in range(60)] + [(None, True)]
    urls = spark.createDataFrame(rows, "url string, unwanted boolean")
    tokens = url_tokens(url_host(F.col("url")), url_path(F.col("url")))
    index = mine_rules(urls.select(tokens.alias("tokens"), "unwanted"))
    assert index
    pages = urls.select(F.monotonically_increasing_id().alias("page_id"), "url", "unwanted")
    judged = judge_urls(pages, index).join(pages, "page_id").where("url is not null")
    assert judged.where((F.col("verdict") == "block") != F.col("unwanted")).count() == 0
    assert mine_rules(urls.limit(0).select(tokens.alias("tokens"), "unwanted")) == {}


def test_article_without_side_parts():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> --><div class="ad big">Buy</div>
    <article><h1>Head&amp;line</h1><p>One <b>bo</b>ld&nbsp;word<p>1 < 2<br>next<script>var t="</p>";</script>
    <div class='comments'><p>First!</p></div><form>Name</form><p>End</article><footer>&copy;</footer>"""
    assert page_blocks(page) == [(True, t) for t in ("Head&line", "One bold word", "1 < 2", "next", "End")]
    assert page_blocks("") == [] and page_blocks("just text") == [(False, "just text")]


def test_small_side_parts_end_where_they_end():
    page = """<body class="has-sidebar"><!-- <script> --><article class="post notice"><p>A <span class="ad">Buy
    <span>now</span> this</span> b<!-- x -->c <a class="share" href="#">Share</a> d.</p><p class="notice">Cookies!
    <p>Next<ul><li class="promo"><p>Offer</p><li>Item</ul><p class="advert">Buy<br>it</p>End</article></body>"""
    assert page_blocks(page) == [(True, t) for t in ("A", "bc", "d.", "Next", "Item", "End")]


def test_layout_classes_hide_no_article():
    article = "<article><p>Text</p></article>"
    for page in [
        f'<div class="page no-sidebar">{article}</div>', f'<div class="with-sidebar">{article}</div>',
        f'<div class="sidebar-right">{article}<div class="ad">Buy</div><p>Aside</p></div>',
        f'<div class="promo"><article>Offer</article></div>{article}', f'<div class="menu"><nav>{article}</nav></div>{article}',
    ]:
        assert page_blocks(page) == [(True, "Text")], page
    assert page_blocks('<p>Text</p><div class="comments"><article>First!</article></div>') == [(False, "Text")]
    assert page_blocks('<div class="menu"><nav><article>Home</article></nav></div><p>Text') == [(False, "Text")]


def test_time_grows_with_page_length_only():
    parts = ["<a ", "<!", "<script", "<div>", "</x>", '<a "', "<a '", '<a x="<a x" y="', "class=", "<a class=ad id=", "<p>", "<"]
    for part in parts:
        for before in ("", "<div>" * 20_000, "<a "):
            began = time.process_time()
            page_blocks(before + part * (400_000 // len(part)))
            assert time.process_time() - began < 5, part


def test_repeated_runs_go_where_no_article_is(spark):
    notice = "we value your privacy so please read our terms"
    rows = [(i, "http://h.example/", f"<div>{notice}</div><p>story{i} is told on page {i} alone</p>") for i in range(4)]
    rows += [(10 + i, "http://h.example/", f"<article>{notice} {i}</article>") for i in range(2)]
    rows += [(20, "http://other.example/", f"<div>{notice}</div>"), (21, None, None), (22, "http://h.example/", "")]
    rows += [(30, "http://h.example/", "<p>a copied page with words of its own"), (30, "http://h.example/", "<p>a copied page with words of its own")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = extract_pages(pages).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in range(4)] == [f"story{i} is told on page {i} alone" for i in range(4)]
    assert [texts[10 + i] for i in range(2)] == [f"{notice} {i}" for i in range(2)]
    assert (texts[20], texts[21], texts[22]) == (notice, "", "")
    assert texts[30] == "a copied page with words of its own"
    assert extract_pages(pages.limit(0)).count() == 0


def test_near_copies_and_quotes_stay_where_no_article_is(spark):
    rng = random.Random(9)

    def words(count: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))

    notice, quote, story = words(12), words(60), words(300)
    texts = [words(40) for _ in range(40)] + [f"{words(20)} {quote} {words(20)}" for _ in range(6)]
    texts += [f"{story} {words(3)}" for _ in range(30)]
    rows = [(i, "http://h.example/", f"<p>{text}</p><div>{notice}</div>") for i, text in enumerate(texts)]
    rows += [(100 + i, "http://two.example/", f"<p>{story} {i}</p>") for i in range(2)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(texts)) | {100 + i: f"{story} {i}" for i in range(2)}
