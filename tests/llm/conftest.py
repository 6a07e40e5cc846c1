"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, stays string"


def prose(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "su", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    long_text = prose(1, 3000)
    near = prose(2, 300)
    texts = [
        (1, prose(3, 60)), (2, prose(3, 60).upper().replace("É", "é")), (3, prose(4, 80) + "\n\na line\na line\n"), (4, None), (5, ""), (6, " \t\n"),
        (7, long_text), (8, near), (9, near + " one more"), (9, near + " one more"), (None, prose(5, 40)), (10, prose(6, 25) + " " + prose(6, 25)),
        (11, "漢字 <|endoftext|> a  b\x0b\x0c▁ é" + "x" * 500), (12, "three words only"), (12, prose(7, 50)),
    ]
    return [(i, t, None if k == 3 else "en", None if k % 5 == 4 else "web", None, k, "clash") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Nulls, blanks, a long text, copies, repeated ids and columns named like internal ones."""
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
