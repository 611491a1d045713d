"""Small invented documents, with the odd rows a crawl can hold."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def rows(texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> list[tuple]:
    pairs = texts.items() if isinstance(texts, dict) else texts
    return [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in pairs]


def words(n: int, seed: int, vocabulary: int = 500) -> list[str]:
    """``n`` invented words."""
    pick = random.Random(seed)
    return ["w" + str(pick.randrange(vocabulary)) for _ in range(n)]
