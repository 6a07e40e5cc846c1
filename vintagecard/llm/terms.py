"""Terms of a text for matching: runs of digits, ASCII letters in lower case, and other characters.

All separators are ASCII, so texts are read as UTF-8 bytes and each byte gives
one byte.  A place in the normalised text is a place in the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagecard.llm.text import only

#: What each byte of a text becomes: itself, its lower-case letter, or a blank.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for NULL."""
    return (text or "").encode().translate(NORMAL).split()


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[tuple[Any, tuple[str, ...]], ...]]:
    """Items with their texts, in blocks of about ``block_bytes`` of text that fit on the driver.

    Rows that share an ``item_id`` are one item; equal rows count once and NULL
    texts not at all.  There is always one block at least, if only an empty one.
    """
    rows = only(items, "item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        found: dict[Any, list[str]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            found.setdefault(row["item_id"], []).append(row["text"])
        yield tuple((i, tuple(sorted(texts))) for i, texts in found.items())
