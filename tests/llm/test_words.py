"""Hashes of words."""

from __future__ import annotations

import pyarrow as pa

from sitepulse.llm import words as W


def test_different_words_have_different_hashes():
    parity = [bin(i).count("1") % 2 for i in range(1024)]
    # these two collide under every hash that sums multiples of a word's characters by powers of an odd number
    ends = ["".join("ab"[p] for p in parity), "".join("ba"[p] for p in parity)]
    words = [*ends, "a", "aa", "a" * 8, "a" * 9, "a" * 16, "b" + "a" * 15, "a" * 8 + "b" + "a" * 7, "a\0", "a\0\0", "é", "x" * 600_000]
    assert len(set(W.split(pa.array([" ".join(words)])).hashes.tolist())) == len(words)
    apart = W.split(pa.array(words)).hashes
    assert (apart == W.split(pa.array([" ".join(words)])).hashes).all()
