"""Rows made up for the tests: random prose with copies, shared passages and odd cases."""

from __future__ import annotations

import random


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars); invented text with exact and near
    copies, shared lines and passages, nulls, repeated rows and a repeated id."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(90), "Shared  Line: all rights"
    rows = []
    for i in range(count):
        text = prose(rng.choice([3, 40, 150, 400]))
        if i % 4 == 1:
            text = f"{text}\n {passage if i % 8 == 1 else passage[40:]} {prose(5)}"
        if i % 3 == 0:
            text += f"\n\t{line.upper() if i % 2 else line} \n"
        if i % 10 == 7:
            text = rows[i - 3][1]
        if i % 10 == 8:
            text = rows[i - 4][1].replace(" ", "  ", 1) + " " + prose(2)
        rows.append((i * 3, text, "en", f"s{i % 5}" if i % 7 else None, len(text)))
    rows += [rows[5], rows[5], (rows[9][0], prose(60), "en", "s1", 0), (1000, None, None, None, None), (1001, "", "en", "s0", 0)]
    rows += [(1002, " \n \t\n", "en", "s0", 5), (1003, "solo", "en", "s1", 4), (None, passage, "en", "s1", 4), (1004, "x" * 3000, "en", "s2", 3000)]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
