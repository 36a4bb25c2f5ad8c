"""Words of whole texts as flat numpy arrays, read straight from Arrow string buffers.

A word is a run of "word bytes" of the UTF-8 text. No Python string is made per
word: boundaries come from a byte table and hashes from eight bytes at a time, in
blocks that end between words, so memory beyond the text itself is a few bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 8 << 20
ODD = 0x9E3779B97F4A7C15
#: Masks that keep the first n of eight bytes.
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _table(is_word, lower: bool, marks: bytes = b"") -> tuple[bytes, bytes, bytes]:
    """For each byte: whether it belongs to a word, what it is folded to, and whether it cuts a word after a-z."""
    folded = bytes(c + 32 if lower and 0x41 <= c <= 0x5A else c for c in range(256))
    return bytes(bool(is_word(c)) for c in folded), folded, bytes(c in marks for c in range(256)) if marks else b""


#: Everything but space and the control characters from tab to carriage return.
SPACED = _table(lambda c: c != 0x20 and not 0x09 <= c <= 0x0D, lower=False)
#: The same words with A-Z lower-cased.
SPACED_LOWER = _table(lambda c: c != 0x20 and not 0x09 <= c <= 0x0D, lower=True)
#: The same, with closing punctuation as a word of its own.
PIECES_LOWER = _table(lambda c: c != 0x20 and not 0x09 <= c <= 0x0D, lower=True, marks=b"!#$%&()*+,-./:;=?@[]_|~")
#: Lower-cased letters, digits and all non-ASCII characters; punctuation separates.
ALNUM_LOWER = _table(lambda c: 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80, lower=True)


@dataclass
class Words:
    """Words of several texts: byte spans in ``data`` and the first word of each text.

    ``first`` has one entry more than there are texts; text ``i`` holds words
    ``first[i]`` to ``first[i + 1]``, and bytes ``bounds[i]`` to ``bounds[i + 1]``.
    NULL texts have no words.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word: its bytes, eight at a time, scrambled with their place and summed.

    Sums of plain multiples would let long words be built that share a hash.
    """
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, "right")))
        size = end[i:j] - start[i:j]
        parts = (size + 7) // 8
        first = np.cumsum(parts) - parts
        step = 8 * (np.arange(first[-1] + parts[-1]) - np.repeat(first, parts))
        value = eights[np.repeat(start[i:j], parts) + step] & _KEPT[np.minimum(np.repeat(size, parts) - step, 8)]
        value ^= mix(value + (step + 8).astype(np.uint64) * np.uint64(ODD))
        out[i:j] = np.add.reduceat(value, first) + size.astype(np.uint64) * np.uint64(ODD)
        i = j
    return mix(out)


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all ``texts``, and where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return b"", np.zeros(len(texts) + 1, np.int64)
    return texts.buffers()[2][int(offsets[0]):int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def _no_words(offsets: np.ndarray) -> Words:
    none = np.empty(0, np.int64)
    return Words(np.empty(0, np.uint8), none, none, offsets, none.astype(np.uint64), offsets)


def split(texts: pa.Array, kind=SPACED) -> Words:
    """All words of ``texts`` with their hashes."""
    raw, offsets = _joined(texts)
    if not raw:
        return _no_words(offsets)
    is_word, folded, marks = kind
    data = np.frombuffer(raw.translate(folded), np.uint8)
    inside = np.frombuffer(raw.translate(is_word) + b"\0", bool)
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]  # a text's first word starts there even if the text before ends in a word
    stops = ~inside[1:]
    if marks:
        apart = np.flatnonzero(np.frombuffer(raw.translate(marks), bool)[1:] & (data[:-1] >= 0x61) & (data[:-1] <= 0x7A)) + 1
        begins[apart] = True
        stops[apart - 1] = True
    start = np.flatnonzero(begins)
    stops[cuts[cuts > 0] - 1] = True
    end = np.flatnonzero(stops & inside[:-1]) + 1
    first = np.searchsorted(start, offsets)
    with np.errstate(over="ignore"):
        return Words(data, start, end, first, _hashes(data, start, end), offsets)


#: For each byte: 1 for a letter, 2 for punctuation, else 0.
_KINDS = bytes(1 if chr(c).isalpha() else 2 if 0x20 < c < 0x7F and not chr(c).isalnum() and chr(c) != "|" else 0
               for c in range(128)) + bytes(128)


def spaced_pieces(texts: pa.Array) -> Words:
    """Whole ``texts`` cut before single spaces between visible characters, and between letters and punctuation.

    Byte-level tokenizers that split words from punctuation always start a token there,
    so pieces can be encoded apart. Next to characters that may be white space beyond
    ASCII nothing is cut, nor before a bar, which may stand in a special token.
    """
    raw, offsets = _joined(texts)
    if not raw:
        return _no_words(offsets)
    data = np.frombuffer(raw, np.uint8)
    around = np.concatenate([[0, 0], data, [0]])
    at = np.flatnonzero(data == 0x20)
    before, lead, after = around[at + 1], around[at], around[at + 3]
    visible = (before > 0x20) & (before < 0x7F) | (before >= 0x80) & (lead == 0xC3)
    visible &= (after > 0x20) & (after < 0x7F) | (after >= 0x80) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))
    begins = np.zeros(len(data) + 1, bool)
    begins[at[visible]] = begins[offsets[:-1]] = True
    kinds = np.frombuffer(raw.translate(_KINDS), np.uint8)
    begins[1:-1] |= (kinds[:-1] == 1) & (kinds[1:] == 2)
    start = np.flatnonzero(begins[:-1])
    end = np.append(start[1:], len(data))
    with np.errstate(over="ignore"):
        return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end), offsets)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``group`` so that none ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches):
        group = batch.column("group").to_numpy()
        if held and held[-1].column("group")[-1].as_py() != group[0]:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0]
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and the position of its first word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    with np.errstate(over="ignore"):
        out = hashes[:len(hashes) - n + 1].copy()
        for k in range(1, n):
            out = out * np.uint64(ODD) + hashes[k:len(hashes) - n + 1 + k]
        out = mix(out)
    last = np.repeat(first[1:], np.diff(first))[:len(out)]
    at = np.flatnonzero(np.arange(len(out)) + n <= last)
    return out[at], at


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def indexed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and for each value its place among them."""
    order = np.argsort(values)
    ranked = values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], place
