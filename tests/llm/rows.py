"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, n_words string, row string, node long"
SPACES = "[^\x20\x09-\x0d]+"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows."""
    base, passage = prose(1, 300), prose(2, 45)
    near = base.split()
    near[100] = "changed"
    texts = [base, base, " ".join(near), base + " tail", passage, f"{prose(3, 60)} {passage} {prose(4, 30)}", f"{passage} {prose(5, 9)}",
             None, "", " \n\t ", "one", "one", "a b c d", "same " * 70, "ab " * 30 + "x", "é" * 5000, prose(6, 9000), "Ünïcode ÀÉ　x\x00y " * 8]
    rows = [(i, text, "clash", None, 7) for i, text in enumerate(texts)]
    return [*rows, rows[5], rows[0], rows[7]]
