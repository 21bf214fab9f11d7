"""URL filtering by listed rules and by rules mined from labelled pages.

Listed rules name a host and the start of a path. Where none fits, association rules decide:
FP-growth finds URL tokens that occur together with unwanted pages often enough, and a URL
that holds all tokens of such a rule is blocked. Rules are found through an inverted index
that keeps each under its rarest token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.inputs import read_table

UNWANTED = "unwanted"
MIN_SUPPORT = 0.001
MIN_PAGES = 20
MIN_CONFIDENCE = 0.6
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class ListedRule(NamedTuple):
    """``action`` for ``host`` and its subdomains where the path starts with ``path``."""

    action: str
    host: str
    path: str


LISTED = (
    ListedRule("block", "net", "/"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path, query, fragment or end; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to the query, fragment or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Iterable[ListedRule] = LISTED) -> Column:
    """Struct (rule, action) of the longest listed rule that fits, or null."""

    def fits(rule: ListedRule) -> Column:
        own = (host == rule.host) | host.endswith(f".{rule.host}")
        return own & path.startswith(rule.path)

    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.action).alias("action")))
        for r in longest_first
    ])


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: host labels and their parts, and path words; digits are left out."""
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda p: F.concat(F.lit("host:"), p)),
        F.transform(F.split(host, r"[.\-]"), lambda p: F.concat(F.lit("part:"), p)),
        F.transform(F.split(F.lower(path), r"[^\p{L}]+"), lambda p: F.concat(F.lit("path:"), p)),
    )
    return F.array_distinct(F.filter(parts, lambda p: ~p.endswith(":")))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> dict[str, list[frozenset[str]]]:
    """Inverted index of token sets that mark unwanted URLs.

    ``labelled`` has ``tokens`` and a boolean ``unwanted``. A rule needs ``min_support`` of all
    rows, ``MIN_PAGES`` rows and ``min_confidence``; one that contains a shorter rule is dropped. The number of
    rules that return is bounded by the token sets of one URL over ``min_support``.
    """
    items = F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens"))
    baskets = labelled.where(F.col("tokens").isNotNull() & F.col("unwanted").isNotNull()).select(items.alias("items"))
    support = max(min_support, min(1.0, MIN_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED)))
        .select("antecedent")
        .collect()
    )
    sets = sorted({frozenset(r.antecedent) for r in rules}, key=lambda s: (len(s), sorted(s)))
    tokens = sorted({t for s in sets for t in s})
    counts = dict(
        model.freqItemsets.where((F.size("items") == 1) & F.col("items")[0].isin(tokens))
        .select(F.col("items")[0], "freq")
        .collect()
    ) if sets else {}
    index: dict[str, list[frozenset[str]]] = defaultdict(list)
    for found in sets:
        if not any(shorter <= found for t in found for shorter in index.get(t, ())):
            index[min(found, key=lambda t: (counts[t], t))].append(found)
    return dict(index)


def matches_rule(tokens: Column, index: dict[str, list[frozenset[str]]]) -> Column:
    """Whether the tokens contain all of a rule's tokens; false for null."""

    @F.arrow_udf("boolean")
    def match(urls: pa.Array) -> pa.Array:
        found = []
        for url in urls:
            have = set(url.as_py() or ())
            found.append(any(rule <= have for token in have for rule in index.get(token, ())))
        return pa.array(found, pa.bool_())

    return match(tokens) if index else F.lit(False)


def judge_urls(pages: DataFrame, index: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``page_id``, host, path, listed rule or null, and verdict for every row of ``pages``."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumns({
        "listed": listed_rule(F.col("host"), F.col("path")),
        "mined": matches_rule(url_tokens(F.col("host"), F.col("path")), index),
    })
    by_method = F.when(F.col("mined"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "listed.rule", F.coalesce("listed.action", by_method).alias("verdict")
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Tokens of pages whose path names a labelled document; unwanted if of low quality or toxic."""
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    named = pages.select(
        document.try_cast("long").alias("doc_id"),
        url_tokens(url_host(F.col("url")), url_path(F.col("url"))).alias("tokens"),
    )
    unwanted = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    marks = labels.groupBy("doc_id").agg(F.max(unwanted).alias("unwanted"))
    return named.join(marks, "doc_id").select("tokens", "unwanted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, with rules mined from the labelled pages."""
    pages = read_table(spark, folder, "pages")
    index = mine_rules(labelled_urls(pages, read_table(spark, folder, "labels")))
    return judge_urls(pages, index)
