"""Small invented documents with odd cases, for tests."""

from __future__ import annotations

import random

ODD = [None, "", " \t\n ", "one", "One", "é è É", "a b c d e", "A\tb\nc d  e", "x\r\ny\x0bz", "\n\n", "tail \n", "日本語 текст 12 ok"]


def invented(n: int, seed: int = 0, vocabulary: int = 400) -> list[str | None]:
    """Texts of random made-up words, with exact copies, near copies and shared lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(vocabulary)]
    shared = [" ".join(rng.choices(words, k=9)) + "." for _ in range(5)]
    out: list[str | None] = list(ODD)
    while len(out) < n:
        kind = rng.random()
        if kind < 0.15:
            out.append(rng.choice(out))
        elif kind < 0.4 and len(out) > len(ODD):
            near = (rng.choice(out[len(ODD):]) or "x").split(" ")
            for _ in range(rng.randint(1, 4)):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append(" ".join(near))
        else:
            lines = [" ".join(rng.choices(words, k=rng.randint(3, 40))).capitalize() for _ in range(rng.randint(1, 6))]
            if rng.random() < 0.5:
                lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " "]) + rng.choice(shared))
            out.append("\n".join(lines))
    return out
