"""Made-up documents for the tests: random words, with copies, edits and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall(text.translate(LOWER) if lower else text)


def sentence(draw: random.Random, n: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t ", "One", "one", "Two words", "é ü … ß", "a\x0bb\x0cc", "x" * 300_000, "same same same same same same",
       "<|endoftext|> don't STOP.", "tail\n\ntail\nTail"]


def odd_documents(spark):
    """Odd texts, an id and a text that repeat, no rows with a source or language, and columns named like results."""
    rows = [(i, text, None, None, None) for i, text in enumerate(ODD)] + [(3, "One", "en", "b", 3)]
    clashing = "n_words", "kept", "size", "score", "id", "target", "items", "group"
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"'own' AS {name}" for name in clashing))
