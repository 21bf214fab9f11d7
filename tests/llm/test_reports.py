"""The reports over whole tables, each against a plain computation of its columns."""

import hashlib
import os
import re
from array import array
from collections import Counter
from zlib import crc32

import pytest
import xxhash

from podium.llm import (
    edit_fingerprint, language, line_quality, packing, piece_codec, secret_scan, simhash, token_files, url_rules,
)

FOLDER = os.environ["TOKENIZER_DIR"]
WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _crc(ids: list[int]) -> int:
    return crc32(array("I", ids).tobytes())


def test_url_parts_and_listed_rules(spark, root):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()}
    found = url_rules.url_verdicts(spark, root).collect()
    assert len(found) == len(urls)
    for r in found:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "", re.S)
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_document_measures(spark, root, texts):
    found = {r.doc_id: r for r in line_quality.document_quality(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)})
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_pieces_and_their_texts(spark, root, texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_codec.piece_round_trip(spark, root).collect()}
    ids = {i: model.encode(t, add_eos=True) for i, t in texts.items()}
    assert found == {i: (len(x), _sha(" ".join(map(str, x))), _sha(model.decode(x))) for i, x in ids.items()}


def test_packed_pieces(spark, root, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = {i: [*model.encode(t, add_special_tokens=False).ids, 0] for i, t in texts.items()}
    ends, filled = dict.fromkeys(ids, 0), {}
    for r in sorted(packing.packed_documents(spark, root).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == _crc(ids[r.doc_id][r.start:ends[r.doc_id]])
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) for i, x in ids.items()}
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024


def test_stored_tokens(spark, root, texts):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    want, start = {}, 0
    for i, text in texts.items():
        ids = [*model.encode(text, add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), _crc(ids))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.stored_tokens(spark, root).collect()} == want


def test_languages_cover_every_document(spark, root, texts):
    found = {r.doc_id: r for r in language.document_languages(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred == "und" or any(c.isalpha() for c in texts[i])


def test_near_duplicate_groups(spark, root, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
            changed |= low < group[i]
            group[i] = low
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(spark, root).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_edited_texts_and_equal_fingerprints(spark, root, texts):
    order, prints = list(texts), {}
    found = {r.doc_id: r for r in edit_fingerprint.document_fingerprints(spark, root).collect()}
    assert found.keys() == texts.keys()
    for k, i in enumerate(order):
        text, after, r = texts[i], texts[order[(k + 1) % len(order)]], found[i]
        edit = len(text) // 4
        assert (r.n_chars, r.edited_sha256) == (len(text), _sha(text[:len(text) - edit] + after[:edit]))
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_secrets_of_fixed_patterns(spark, root, texts):
    assign = re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    kinds = {
        "assign": lambda t: [m for m in assign.finditer(t) if len(m[2]) >= 12],
        "access": lambda t: [m for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18],
        "hex": lambda t: [m for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16],
    }
    for r in secret_scan.document_secrets(spark, root).collect():
        spans = {k: [m.span() for m in find(texts[r.doc_id])] for k, find in kinds.items()}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, spans.values()))
        base = sorted((a, n, f"{k}:{a}:{b}") for n, (k, s) in enumerate(spans.items()) for a, b in s)
        assert r.base_sha256 == _sha(",".join(x[2] for x in base))
        assert {x[2] for x in base} <= set(r.spans.split(","))
