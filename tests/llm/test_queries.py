"""The whole-table queries against plain Python over the smallest tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitepulse.llm import queries
from tests.conftest import feeds_dir
from tests.llm.texts import LOWER, words

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tables():
    return feeds_dir("sf0.001")


@pytest.fixture(scope="module")
def table(spark, tables):
    """Rows of a table by its first column."""
    return lambda name: {r[0]: r for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()}


@pytest.fixture(scope="module")
def docs(table):
    return {i: r.text for i, r in table("documents").items()}


def _fold(i: int) -> int:
    return zlib.crc32(str(i).encode()) % 5


def _rows(df) -> dict:
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_near_duplicates(spark, tables, docs):
    sets = {}
    for i, text in docs.items():
        w = words(text, lower=True)
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))} if w else set()
    first = {i: i for i in docs}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    ids = sorted(docs)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                first[high] = low
    got = _rows(queries.near_duplicates(spark, tables).select("doc_id", "n_shingles", "component_id", "kept"))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, len(sets[i]), root(i), root(i) == i) for i in docs}


def test_quality_counts(spark, tables, docs):
    got = _rows(queries.quality_verdicts(spark, tables))
    assert set(got) == set(docs)
    for i, text in docs.items():
        w = words(text)
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if words(line))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.base_failed and r.kept)
    assert sum(r.kept for r in got.values()) > len(docs) / 3


def test_url_verdicts(spark, tables, table):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = _rows(queries.url_verdicts(spark, tables))
    pages = table("pages")
    assert set(got) == set(pages)
    for i, page in pages.items():
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", page.url.split("://", 1)[1]).groups() if "://" in (page.url or "") else ("", "")
        host = host.translate(LOWER)
        fits = [r for r in rules for h, p in [r.split("/", 1)] if (host == h or host.endswith(f".{h}")) and path.startswith(f"/{p}")]
        rule = max(fits, key=len, default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == rules[rule] if rule else got[i].verdict in ("allow", "block")


def test_language_scores(spark, tables, docs):
    tokens = {i: [*words(t, lower=True), None] for i, t in docs.items()}
    counts = Counter(t for i in docs if _fold(i) != 1 for t in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    got = _rows(queries.language_scores(spark, tables))
    for i in docs:
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens[i])
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (_fold(i) == 1, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_token_files(spark, tables, docs):
    plain, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    got = _rows(queries.token_files(spark, tables))
    for i in sorted(docs):
        ids = plain.encode(docs[i] or "", add_special_tokens=False).ids + [1]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packed_sequences(spark, tables, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, tables).collect()
    own = defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
    for i in docs:
        ids = np.array(plain.encode(docs[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert sum(r.length for r in own[i]) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own[i])
    size = Counter()
    for r in rows:
        size[r.sequence_id] += r.length
    assert all(n == 1024 or n & (n - 1) == 0 for n in size.values())


def test_contamination(spark, tables, docs, table):
    windows = defaultdict(set)
    for item, row in table("benchmark").items():
        w = ALNUM.findall((row.text or "").translate(LOWER))
        for k in range(max(len(w) - 12, min(len(w), 1))):
            windows[tuple(w[k:k + 13])].add(str(item))
    sizes, got = {len(w) for w in windows}, _rows(queries.contamination(spark, tables))
    for i, text in docs.items():
        w = ALNUM.findall((text or "").translate(LOWER))
        hit, items = set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    items |= found
                    hit |= set(range(k, k + n))
        assert tuple(got[i]) == (i, len(w), len(hit), len(items), _digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w))


def test_repeated_passages(spark, tables, docs):
    first: dict = {}
    got = _rows(queries.repeated_passages(spark, tables))
    for i in sorted(docs):
        w = words(docs[i])
        gone = {k + j for k in range(len(w) - 12) if first.setdefault(tuple(w[k:k + 13]), i) < i for j in range(13)}
        assert tuple(got[i]) == (i, len(w), len(gone), _digest(" ".join(x for k, x in enumerate(w) if k not in gone)))


def test_source_mix(spark, tables, docs):
    got = _rows(queries.source_mix(spark, tables))
    assert set(got) == set(docs)
    taken, again = Counter(), _rows(queries.source_mix(spark, tables))
    for i, r in got.items():
        assert r.size == len(words(docs[i])) and r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size and r.taken == again[i].taken
        taken[r.source_size, r.target] += r.taken
    for (_, target), total in taken.items():
        assert abs(total - target) <= 0.05 * target + 50


def test_quality_scores(spark, tables, docs):
    got = _rows(queries.quality_scores(spark, tables))
    assert set(got) == set(docs)
    assert all(r.held_out == (_fold(i) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for i, r in got.items())


def test_chat_texts(spark, tables):
    """Conversations that begin another one are gone, and the rest hold their turns in order."""
    chats = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/conversations.parquet").collect():
        chats[r.conv_id].add((r.turn is None, r.turn or 0, r.role or "", r.text or "", r.role is None, r.text is None))
    turns = {c: tuple((t[2], t[3], t[4], t[5]) for t in sorted(rows)) for c, rows in chats.items()}
    inner = {t[:k] for t in turns.values() for k in range(1, len(t))}
    least: dict = {}
    for c in sorted(turns):
        least.setdefault(turns[c], c)
    assert set(_rows(queries.chat_texts(spark, tables))) == {c for t, c in least.items() if t not in inner}
