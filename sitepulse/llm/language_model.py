"""Scoring texts with a bigram language model, held as a weighted backoff automaton.

States are the words of the training texts, plus a root. A word pair that was seen is
an arc with its smoothed probability. For any other pair the failure arc leads to the
root at a cost, and the root's arc gives the single word's probability.

The model is never held as a whole. Texts are dealt into blocks; each block asks for the
counts of just the words and pairs that it has, builds its part of the automaton from
the answers, and reads its texts once from left to right. Counts are kept by shards of
the hashed words and pairs, which the requests of all blocks meet in. Requests and answers
are packed arrays in the same order, so answers need no keys.
"""

from __future__ import annotations

from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import words as W
from sitepulse.llm.tasks import shipped
from sitepulse.sources.storage import Scratch

#: Bytes of text in a block, and in what one shard of counts stems from.
BLOCK_BYTES = 8 << 20
#: Stands for the end of a text among word hashes.
END = np.uint64(0)


class Block:
    """Numbered words and word pairs of a block's texts, each text closed by the end token."""

    def __init__(self, texts: pa.Array):
        w = W.split(texts, W.SPACED_LOWER)
        self.first = w.first + np.arange(len(w.first))
        self.words, self.token = W.indexed(np.insert(w.hashes, w.first[1:], END))
        follows = np.ones(len(self.token), bool)
        follows[self.first[:-1]] = False
        self.second = np.flatnonzero(follows)  # tokens with one before them
        self.pairs, self.pair = W.indexed(self.token[self.second - 1] * len(self.words) + self.token[self.second])

    def keys(self) -> list[np.ndarray]:
        a, b = np.divmod(self.pairs, max(len(self.words), 1))
        with np.errstate(over="ignore"):
            return [W.mix(self.words), W.mix(self.words[a] * np.uint64(W.ODD) + self.words[b] + np.uint64(1))]

    def trained(self, train: np.ndarray) -> list[np.ndarray]:
        """How often each word and each pair occurs in the texts marked by ``train``."""
        used = np.repeat(train, np.diff(self.first))
        return [np.bincount(self.token[used], minlength=len(self.words)),
                np.bincount(self.pair[used[self.second]], minlength=len(self.pairs))]


def _dealt(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order of their shard (the upper ``bits``), and where each shard begins."""
    shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
    return np.argsort(shard, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=1 << bits))])


def _ask(bits: int):
    """A block's requests to each shard: the 48 bits of its keys after the shard's, and its training counts."""
    def run(block: pa.Table) -> pa.Table:
        texts = Block(block.column("text").combine_chunks())
        train = block.column("train").to_numpy()
        rows = []
        for kind, (keys, counts) in enumerate(zip(texts.keys(), texts.trained(train))):
            order, first = _dealt(keys, bits)
            short = (keys[order] << np.uint64(bits)) >> np.uint64(16)
            packed, counts = short.view(np.uint8).reshape(-1, 8)[:, :6], counts[order].astype("<i8")
            rows += [(kind, shard, block.column("block")[0].as_py(), packed[a:b].tobytes(), counts[a:b].tobytes())
                     for shard, (a, b) in enumerate(zip(first[:-1], first[1:])) if b > a]
        return pa.table(dict(zip(("kind", "shard", "block", "keys", "counts"), map(list, zip(*rows)))), _REQUEST)
    return run


_REQUEST = pa.schema({"kind": pa.int32(), "shard": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "counts": pa.binary()})


def _answer(requests: pa.Table) -> pa.Table:
    """Total training count of every requested key; the first row also tells the shard's distinct keys and their sum."""
    short = np.frombuffer(b"".join(requests.column("keys").to_pylist()), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :6] = short
    distinct, place = W.indexed(keys.view("<u8").ravel())
    counts = np.frombuffer(b"".join(requests.column("counts").to_pylist()), "<i8")
    total = np.bincount(place, counts, len(distinct)).astype("<i8")
    ends = np.cumsum([len(k) // 6 for k in requests.column("keys").to_pylist()])
    only_first = np.arange(len(ends)) == 0
    return pa.table({
        "kind": requests.column("kind"), "shard": requests.column("shard"), "block": requests.column("block"),
        "counts": [part.tobytes() for part in np.split(total[place], ends[:-1])],
        "known": only_first * int((total > 0).sum()), "tokens": only_first * int(total.sum())})


class Automaton:
    """The part of the backoff automaton that a block's texts can reach; state -1 is the root."""

    def __init__(self, block: Block, words: np.ndarray, pairs: np.ndarray, tokens: int, known: int, prior: float):
        alone = (words + 0.5) / (tokens + 0.5 * (known + 1))
        seen = pairs > 0
        before, after = np.divmod(block.pairs[seen], len(words))
        arc = np.log10((pairs[seen] + prior * alone[after]) / (words[before] + prior))
        self.root = np.log10(alone).tolist()
        self.failure = np.log10(prior / (words + prior)).tolist()  # 0 for words that training lacks: no state of their own
        self.arcs = dict(zip(block.pairs[seen].tolist(), arc.tolist()))
        self.size = len(words)

    def score(self, tokens: list[int]) -> float:
        """Sum of log10 probabilities over one walk from the root."""
        total, state, arcs, root, failure, size = 0.0, -1, self.arcs, self.root, self.failure, self.size
        for token in tokens:
            arc = arcs.get(state * size + token) if state >= 0 else None
            if arc is not None:
                total += arc
            else:
                total += root[token] + (failure[state] if state >= 0 else 0.0)
            state = token
        return total


def _score(bits: int, tokens: int, known: int, prior: float):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows.column("text").combine_chunks())
        replies = {(a["kind"], a["shard"]): a["counts"] for a in answers.to_pylist()}
        counts = []
        for kind, keys in enumerate(block.keys()):
            order, first = _dealt(keys, bits)
            found = np.empty(len(keys), np.int64)
            found[order] = np.frombuffer(b"".join(
                replies[kind, shard] for shard in np.flatnonzero(np.diff(first)).tolist()), "<i8")
            counts.append(found)
        automaton = Automaton(block, *counts, tokens, known, prior)
        spans = list(zip(block.first[:-1].tolist(), block.first[1:].tolist()))
        seen = np.concatenate([[0], np.cumsum(counts[0][block.token] > 0)])
        base = np.array(automaton.root)[block.token]
        columns = {name: rows.column(name) for name in rows.column_names if name not in ("block", "text", "train")}
        return pa.table(columns | {
            "n_tokens": np.diff(block.first), "n_known": np.diff(seen[block.first]),
            "base_score": np.add.reduceat(base, block.first[:-1]),
            "score": [automaton.score(block.token[a:b].tolist()) for a, b in spans]})
    return run


def score_texts(docs: DataFrame, train: Column, carry: list[str], prior: float = 1000.0, text: str = "text") -> DataFrame:
    """log10 probability of every text under a bigram model learnt from the rows where ``train`` holds.

    Words are runs of characters other than white space, A-Z lower-cased; every text is
    closed by an end token. A pair's count is smoothed towards the single word's
    probability with the weight of ``prior`` occurrences, and a single word's count by half
    an occurrence, one unknown word included. Returns the columns ``carry`` with
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens`` (all training
    tokens), ``base_score`` (single words only) and ``score``.

    NULL and empty texts have just the end token. Repeated rows are scored and learnt each
    for itself. A NULL in ``train`` means no. Without any training text all words are unknown.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    bits = max(6, round(log2(size / BLOCK_BYTES + 1)))
    place = F.pmod(F.xxhash64(*(F.col(c) for c in carry), F.col(text)), F.lit(size // BLOCK_BYTES + 1))
    rows = shipped(docs.select(*(F.col(c).alias(h) for h, c in held.items()), F.coalesce(text, F.lit("")).alias("text"),
                               F.coalesce(train, F.lit(False)).alias("train"), place.alias("block")))
    asked = rows.select("block", "text", "train").groupBy("block").applyInArrow(
        _ask(bits), "kind int, shard int, block long, keys binary, counts binary")
    answers = scratch.save("answers", asked.groupBy("kind", "shard").applyInArrow(
        _answer, "kind int, shard int, block long, counts binary, known long, tokens long"))
    known, tokens = answers.where("kind = 0").agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*held).schema)
    scored = rows.groupBy("block").cogroup(answers.select("block", "kind", "shard", "counts").groupBy("block")).applyInArrow(
        _score(bits, tokens, known, prior), f"{kinds}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(*(F.col(h).alias(c) for h, c in held.items()), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
