"""Benchmark decontamination: stream document words through a suffix automaton of the test items.

The automaton accepts every run of words that occurs in any item. While a text is
read, it keeps the length of the longest run ending at the current word, so all
passages shared with any item are found in one pass, whatever their length. Texts
are read as numbers: a word that no item has can't continue a run, so only
stretches of known words that are long enough are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import words as W
from sitepulse.llm.tasks import map_arrow

#: Test items sent to the tasks at once, in bytes of text.
PART_BYTES = 2 << 20


class SuffixAutomaton:
    """Generalised suffix automaton over numbered words, with the items that hold each window.

    A window is ``span`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: list[tuple[str, list[int]]], span: int):
        self.span = span
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # for each window length: state of the window -> its items
        self.holders: dict[int, dict[int, set]] = {}
        for item, words in items:
            size = min(span, len(words))
            for end, state, length in self.follow(words):
                if length >= size and (size == span or end == size - 1):
                    self.holders.setdefault(size, {}).setdefault(self._of_length(state, size), set()).add(item)
        self.shortest = min(self.holders, default=span)

    def _state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(arcs)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``at``."""
        copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # an earlier item has this run already
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _of_length(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest known run ending there) for each word."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield i, state, length

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """(first word, word after the last, items) of every window that occurs in ``words``."""
        for i, state, length in self.follow(words):
            if length >= self.shortest:
                for size, states in self.holders.items():
                    if length >= size and (found := states.get(self._of_length(state, size))):
                        yield i + 1 - size, i + 1, found


def _prepared(items: list[tuple[str, str]], span: int) -> tuple[np.ndarray, SuffixAutomaton]:
    """Sorted hashes of all words of the items, and the automaton over their ranks."""
    w = W.split(pa.array([text for _, text in items], pa.string()), W.ALNUM_LOWER)
    known = W.distinct(w.hashes)
    ranks = np.searchsorted(known, w.hashes)
    return known, SuffixAutomaton([(item, ranks[a:b].tolist()) for (item, _), a, b in
                                   zip(items, w.first[:-1], w.first[1:])], span)


def _stretches(w: W.Words, is_known: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, word after the last) of each run of known words that can hold a window."""
    edge = np.zeros(len(is_known) + 1, bool)
    edge[w.first] = True
    begins = is_known & (edge[:-1] | np.append(True, ~is_known[:-1])[:len(is_known)])
    ends = is_known & (edge[1:] | np.append(~is_known[1:], True)[:len(is_known)])
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = stops - starts >= shortest
    texts = np.searchsorted(w.first, starts[long], "right") - 1
    return zip(texts.tolist(), starts[long].tolist(), stops[long].tolist())


def _scan(items: list[tuple[str, str]], span: int):
    """Add the windows of ``items`` to the columns ``spans`` (merged, in words) and ``items``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, automaton = _prepared(items, span)
        for batch in W.slices(batches, "scanned"):
            w = W.split(batch.column("scanned"), W.ALNUM_LOWER)
            place = np.searchsorted(known, w.hashes)
            place[place == len(known)] = 0
            is_known = known[place] == w.hashes if len(known) else np.zeros(len(place), bool)
            spans, found = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for text, a, b in _stretches(w, is_known, automaton.shortest):
                at = a - int(w.first[text])
                hits = list(automaton.windows(place[a:b].tolist()))
                spans[text] += [{"start": at + i, "stop": at + j} for i, j, _ in hits]
                found[text] = sorted(set(found[text]).union(*(held for _, _, held in hits)))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"n_words": pa.array(np.diff(w.first)),
                        "spans": pa.array([_merged(s) for s in spans], batch.schema.field("spans").type),
                        "items": pa.array(found, batch.schema.field("items").type)}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], s["stop"])
        else:
            out.append(dict(s))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words of ``spans`` from ``scanned``, up to the next word that stays."""
    for batch in W.slices(batches, "scanned"):
        texts = batch.column("scanned").to_pylist()
        w = W.split(batch.column("scanned"), W.ALNUM_LOWER)
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                raw, kept, at = texts[i].encode(), [], 0
                start = np.append(w.start[w.first[i]:w.first[i + 1]] - w.bounds[i], len(raw))
                for s in spans:
                    kept.append(raw[at:start[s["start"]]])
                    at = int(start[s["stop"]])
                texts[i] = b"".join([*kept, raw[at:]]).decode()
        columns = {name: batch.column(name) for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"scanned": pa.array(texts, batch.schema.field("scanned").type)})


def benchmark_passages(docs: DataFrame, items: DataFrame, carry: list[str], span: int = 13, share: int = 20,
                       cut: bool = False, text: str = "text") -> DataFrame:
    """Find passages of the test ``items`` (item_id, text) in every row of ``docs``.

    Words are lower-cased runs of letters, digits and non-ASCII characters. A window
    is ``span`` consecutive words of an item, or a whole item that is shorter. Returns
    the columns ``carry`` with ``n_words``, ``n_hit`` (words inside occurring windows),
    ``items`` (ids of the items they belong to, as sorted strings), ``spans`` (merged
    word ranges) and ``contaminated`` (hits make up at least one word in ``share``).
    With ``cut``, ``clean_text`` is the text without those ranges.

    NULL and empty texts have no words and no hits. Items without an id or text are
    left out. Repeated rows are judged alike, each for itself. Items are sent to the
    tasks in parts of ``PART_BYTES``; a larger benchmark takes several passes.
    """
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(
        *(F.col(c).alias(h) for h, c in held.items()), F.col(text).alias("scanned"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, stop: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    usable = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = usable.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    schema = rows.schema
    for k in range(parts):
        part = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).collect()
        rows = map_arrow(rows, _scan([tuple(r) for r in part], span), schema)
    if cut:
        rows = map_arrow(rows, _cut, schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (rows.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
            .select(*(F.col(h).alias(c) for h, c in held.items()), "n_words", "n_hit", "items", "spans", "contaminated",
                    *([F.col("scanned").alias("clean_text")] if cut else [])))
