"""Main text of web pages.

Markup is read as a stream of blocks. An ``article`` or ``main`` element is the page's text, and
menus, footers, adverts, forms and similar parts are never text. What lies in neither is decided by
the runs of words that pages of a host share, found by a hash of every window of a fixed number of
words. Runs on many of the host's pages are boilerplate, and the words outside them are kept.
Passages that some pages quote and the text of near copies stay. Articles are exempt.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import written
from podium.llm.url_rules import url_host
from podium.sources.inputs import read_table

RUN_WORDS = 8
MIN_PAGES = 4
MIN_SHARE = 0.2
COPIED_RUNS = 0.8
# Every "<" that opens markup matches, up to ">", the next "<" or the end, so time grows with length only.
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|(?=<)|\Z)|<[!?][^>]*+(?:>|\Z)"""
)
_RAW = "script style noscript template textarea svg iframe object title"
_RAW_ELEMENT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW.replace(' ', '|')})\b[^>]*+(?:\Z|>.*?(?:</\1\s*+>|\Z))", re.S | re.I
)
_SIDE = frozenset("nav footer aside form head menu dialog select button".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_SIDE_NAME = re.compile(  # "no-sidebar" or "with-sidebar" tells how a page is laid out
    r"""(?<![a-z])(?<!no[-_])(?<!has[-_])(?<!with[-_])(?<!hide[-_])(?<!without[-_])(?:ads?|advert\w*|banner|"""
    r"""breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|navbar|navigation|newsletter|notice|popup|"""
    r"""promo|related|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])""",
    re.I,
)
_OTHERS_TEXT = re.compile(r"(?<![a-z])(?:comments?|disqus|related)(?![a-z])", re.I)  # may hold articles of its own
_WHOLE = frozenset("html body main article".split())  # never side parts, whatever their class says
_ROLE_MAIN = re.compile(r"""role\s*=\s*["']?main\b""", re.I)


def side_mark(attributes: str) -> bool:
    """Whether an element's class, id or role names a side part."""
    return any(_SIDE_NAME.search(value) for names in _NAMES.findall(attributes) for value in names)


def page_blocks(page: str) -> list[tuple[bool, str]]:
    """(in the article, text) of every block that is not a side part, in page order.

    Character references are decoded and white space is collapsed. An element that is never
    closed lasts until the one around it ends. An article inside an element that only its class
    marks as a side part is the page's text if the page has no other article.
    """
    blocks: list[tuple[bool, bool, str]] = []  # in the article, inside a marked element, text
    words: list[str] = []
    open_elements: list[tuple[str, bool, bool, bool]] = []  # name, then the three states around it
    open_names: Counter[str] = Counter()
    article = side = marked_only = False
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append((article, marked_only, text))
        words.clear()

    page = _RAW_ELEMENT.sub(lambda raw: " " if raw[1] else "", page)
    for tag in _MARKUP.finditer(page):
        if not side:
            words.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        marked = bool(tag[3]) and name not in _WHOLE and side_mark(tag[3])
        if not name or name in _INLINE and not side and not marked:
            continue
        end_block()
        last = open_elements[-1][0] if open_elements else ""
        if not tag[1] and (last == name in ("p", "li") or last == "p" and name not in _INLINE | _VOID):
            _, article, side, marked_only = open_elements.pop()  # its end tag was left out
            open_names[last] -= 1
        if tag[1]:
            while open_names[name]:
                closed, article, side, marked_only = open_elements.pop()
                open_names[closed] -= 1
                if closed == name:
                    break
        elif name not in _VOID and not tag[3].endswith("/") and (marked or name not in ("p", "li")):
            open_elements.append((name, article, side, marked_only))
            open_names[name] += 1
            main = name in ("article", "main") or bool(_ROLE_MAIN.search(tag[3]))
            if main and marked_only and not article:
                side = False
            elif name in _SIDE or name == "header" and not article:
                side, marked_only = True, marked_only and article
            elif marked:
                marked_only |= not side and not article and not _OTHERS_TEXT.search(tag[3])
                side = True
            article |= main
    if not side:
        words.append(page[at:])
    end_block()
    sure = any(inside and not doubtful for inside, doubtful, _ in blocks)
    return [(inside, text) for inside, doubtful, text in blocks if not (sure and doubtful)]


def main_text(page: Column) -> Column:
    """Struct of ``article``, the text of a page's article or null if it has none, and ``rest``,
    the words of its undecided blocks; null counts as empty."""

    @F.arrow_udf("article string, rest array<string>")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("article", pa.string()), ("rest", pa.list_(pa.string()))])
        for pages in batches:
            rows = []
            for page in pages:
                blocks = page_blocks(page.as_py() or "")
                article = [text for inside, text in blocks if inside]
                rest = [word for inside, text in blocks if not inside for word in text.split(" ")]
                rows.append({"article": " ".join(article) if article else None, "rest": rest})
            yield pa.array(rows, kind)

    return extract(page)


def repeated_runs(
    pages: DataFrame, run_words: int = RUN_WORDS, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Word positions (host, page, at) where a run starts that many pages of the host repeat.

    ``pages`` has ``host``, ``page`` (equal for copies of a page) and ``rest``. A run is boilerplate
    if at least ``min_pages`` pages and ``min_share`` of the host's pages hold it. Copies count as
    one page. A page that shares over ``COPIED_RUNS`` of its runs is one of about *n* near copies,
    the pages that most of its runs recur on, and counts for 1/*n*.
    """
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("rest") - run_words + 1, F.lit(1))),
        lambda i: F.xxhash64("host", F.array_join(F.slice("rest", i, run_words), " ")),
    )
    hashed = written(
        pages.select("host", "page", runs.alias("runs")).dropDuplicates(["host", "page"]),
        "page-runs",
    )
    each = hashed.select("host", "page", F.explode(F.array_distinct("runs")).alias("run"))
    counts = each.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    shared = written(counts.where(F.col("n") >= min_pages), "shared-runs")
    hits = each.join(shared, "run").groupBy("host", "page").agg(F.array_sort(F.collect_list("n")).alias("n"))
    total = F.size(F.array_distinct("runs"))
    middle = F.floor((total - 1) / 2).cast("int") - (total - F.size("n"))  # of all runs by how often they occur
    copies = F.when(F.size("n") > COPIED_RUNS * total, F.get("n", middle)).otherwise(F.lit(1))
    weighed = written(
        hashed.join(hits, ["host", "page"], "left").select("host", "page", (1 / F.coalesce(copies, F.lit(1))).alias("weight")),
        "page-weights",
    )
    hosts = weighed.groupBy("host").agg((min_share * F.sum("weight")).alias("least"))
    found = written(
        each.join(shared, "run").join(weighed, ["host", "page"]).groupBy("host", "run").agg(
            F.round(F.sum("weight"), 6).alias("pages")
        ),
        "run-pages",
    )
    common = (F.col("pages") >= min_pages) & (F.col("pages") >= F.col("least"))
    repeated = written(found.join(written(hosts, "host-pages"), "host").where(common).select("run"), "repeated-runs")
    places = hashed.select("host", "page", F.posexplode("runs").alias("at", "run"))
    return places.join(repeated, "run").select("host", "page", "at")


def unique_words(rest: Column, starts: Column, run_words: int = RUN_WORDS) -> Column:
    """The words that no run in ``starts`` covers, joined by spaces."""

    @F.arrow_udf("string")
    def keep(words: pa.Array, runs: pa.Array) -> pa.Array:
        found = []
        for page, begins in zip(words.to_pylist(), runs.to_pylist(), strict=True):
            covered = {i for start in begins or () for i in range(start, start + run_words)}
            found.append(" ".join(word for i, word in enumerate(page or ()) if i not in covered))
        return pa.array(found, pa.string())

    return keep(rest, starts)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; the text is empty if a page has none.

    Copies of a page count as one page, so they never make each other's text boilerplate.
    """
    parts = pages.select(
        "page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), main_text(F.col("html")).alias("m")
    ).select("page_id", "url", "host", F.xxhash64("m").alias("page"), "m.*")
    parts = written(parts, "page-parts")
    undecided = parts.where(F.col("article").isNull() & (F.size("rest") > 0))
    runs = repeated_runs(parts.where(F.size("rest") > 0))
    starts = written(
        runs.groupBy("host", "page").agg(F.collect_list("at").alias("starts")), "run-starts"
    )
    kept = undecided.join(starts, ["host", "page"], "left").select(
        "page_id", "url", unique_words(F.col("rest"), F.col("starts")).alias("text")
    )
    decided = parts.where(F.col("article").isNotNull() | (F.size("rest") == 0))
    return decided.select("page_id", "url", F.coalesce("article", F.lit("")).alias("text")).unionByName(kept)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract_pages(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
