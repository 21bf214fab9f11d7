"""Detection of credentials in source code, configuration and prose.

Two layers find spans. Fixed patterns catch assignments to credential names, access key ids
and long runs of hexadecimal digits. Above them, assignments of any syntax are lexed into
pairs of a name and a literal; a literal bound to one name and passed on to another by that
name is scored under both, and it is a secret if a name is sensitive and the literal looks
like a key rather than a word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.inputs import read_table


class Span(NamedTuple):
    """Where a secret lies, in code points; ``end`` is exclusive."""

    start: int
    order: int
    kind: str
    end: int


KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CREDENTIAL_NAMES = re.compile(r"(?i)pass|secret|token|api_?key")
PRIVATE_KEY = (
    r"""-----BEGIN (?:[A-Z\d]++ )*?PRIVATE KEY(?: BLOCK)?-----(?:[^"'`-]++|-(?!----))*+-----END [A-Z\d ]++-----"""
)
PAIR = re.compile(  # possessive parts keep the time linear, however long a name, gap or literal is
    r"""(?<![\w.-])["']?(?P<name>[A-Za-z_][\w.-]*+)(?:\[[^][\n]*+\])?+["']?\s*+(?::=|=>|[:=])(?P<gap>\s*+)"""
    rf"""(?:(?:["'`]{{1,3}}+|[|>][\d+-]*+)?+\s*+(?P<block>{PRIVATE_KEY})"""
    r"""|"(?P<double>(?:[^"\\\n]++|\\.)*+)"|'(?P<single>(?:[^'\\\n]++|\\.)*+)'|`(?P<back>[^`\n]*+)`"""
    r"""|(?:(?i:bearer|basic|token)\x20++)?+(?P<value>[\w+/.=~-]{2,}+)(?P<call>\((?:[^()"'\n]++|"[^"\n]*+"|'[^'\n]*+')*+)?+)"""
)
GROUPS = ("block", "double", "single", "back", "value")
QUOTED = re.compile(r""""([^"\n]*+)"|'([^'\n]*+)'""")
SCHEME = re.compile(r"(?i)(?:bearer|basic|token)\x20++")  # before the credential in a header
SENSITIVE_WORDS = {
    "auth": 0.6, "authorization": 0.8, "bearer": 0.8, "cert": 0.3, "client": 0.2, "cred": 0.7,
    "credential": 0.8, "credentials": 0.8, "key": 0.5, "passphrase": 0.9, "password": 0.9,
    "passwd": 0.9, "private": 0.4, "pwd": 0.8, "salt": 0.5, "secret": 0.9, "session": 0.3,
    "signature": 0.5, "signing": 0.5, "token": 0.8,
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
THRESHOLD = 1.2
_SIGN = re.compile(r"[^\w\s./:-]")
_TEMPLATE = re.compile(r"\$\{|\{\{|%[({]|://|^[<\[{(]")  # a place for a secret, or an address


def name_score(name: str) -> float:
    """How likely a name is to hold a credential, from the words it is made of."""
    return min(1.0, sum(SENSITIVE_WORDS.get(w.lower(), 0) for w in set(_WORD.findall(name))))


def literal_score(literal: str) -> float:
    """How much a literal looks like a key or password: long, without spaces, of varied characters.

    It has a digit, or letters of both cases and a sign.
    """
    if len(literal) < 12 or " " in literal:
        return 0.0
    if not re.search(r"\d", literal):
        mixed = re.search("[a-z]", literal) and re.search("[A-Z]", literal) and _SIGN.search(literal)
        if not mixed or _TEMPLATE.search(literal):
            return 0.0
    shares = [n / len(literal) for n in Counter(literal).values()]
    entropy = -sum(p * math.log2(p) for p in shares)
    return min(1.0, entropy / 4)


def assignments(text: str) -> Iterator[re.Match]:
    """All pairs of a name and a literal. What follows on a later line, or in a call, may be a name itself."""
    at = 0
    while pair := PAIR.search(text, at):
        yield pair
        at = pair.end("gap") if "\n" in pair["gap"] else pair.end("value") if pair["call"] else pair.end()


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Literals that assignments bind, directly or through constants, to sensitive names.

    Literals in the brackets of a call are bound to the name that takes its result. Of attributes
    like ``key="a" value="b"``, the first names the second. A private key block is a secret under
    any name.
    """
    bound: dict[str, tuple[int, int]] = {}
    names: dict[tuple[int, int], float] = {}
    blocks: set[tuple[int, int]] = set()
    label = ""
    for pair in assignments(text):
        name, group = pair["name"], next(g for g in GROUPS if pair[g] is not None)
        score = name_score(label if name.lower() == "value" and label else name)
        label = pair[group] if name.lower() in ("key", "name") and group in ("double", "single") else ""
        if pair["call"]:
            for literal in QUOTED.finditer(text, *pair.span("call")):
                at = literal.span(literal.lastindex)
                names[at] = max(names.get(at, 0), score)
            continue
        start, end = pair.span(group)
        scheme = SCHEME.match(text, start, end) if group != "block" else None
        at = bound.get(pair[group]) if group == "value" else None
        at = bound[name] = at or (scheme.end() if scheme else start, end)
        names[at] = max(names.get(at, 0), score)
        if group == "block":
            blocks.add(at)
    return [
        at for at, score in names.items()
        if at in blocks or score and score + literal_score(text[slice(*at)]) >= THRESHOLD
    ]


def find_secrets(text: str) -> list[Span]:
    """All spans of a text in order of start, then kind.

    An assigned literal that a fixed pattern already covers is not reported again.
    """
    found = [Span(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [Span(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        if CREDENTIAL_NAMES.search(text):
            found += [
                Span(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12
            ]
        found.sort()
        starts = [s.start for s in found]
        ends = list(accumulate((s.end for s in found), max))
        for start, end in assigned_secrets(text):
            before = bisect_right(starts, start)
            if not before or ends[before - 1] < end:
                found.append(Span(start, 3, "literal", end))
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end); empty for null and for texts without secrets."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                [{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(t.as_py() or "")]
                for t in texts
            ),
            kind,
        )

    return scan(text)


def masked(text: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array((mask_secrets(t.as_py(), mark) for t in texts), pa.string())

    return mask(text)


def mask_secrets(text: str | None, mark: str) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at : span.start], mark]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those, and all spans."""
    spans = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("s", lambda s: s["kind"] != "literal")
    return spans.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(span_list(fixed), 256).alias("base_sha256"),
        span_list(F.col("s")).alias("spans"),
    )
