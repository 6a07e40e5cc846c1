"""Documents that hold passages of benchmark items.

An Aho-Corasick automaton holds every window of consecutive item words.  Each
document is normalised and read once; a match is traced back to the words and
to the character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.terms import NORMAL, item_blocks, terms
from vintagecard.llm.text import documents, only, saved
from vintagecard.session import read_input


class PassageFinder:
    """The automaton of some items' windows."""

    def __init__(self, items: tuple[tuple[str | None, tuple[str, ...]], ...], window: int):
        found: dict[bytes, tuple[int, set]] = {}
        for item, texts in items:
            for words in map(terms, texts):
                for i in range(max(len(words) - window, 0) + 1 if words else 0):
                    some = words[i : i + window]
                    found.setdefault(b" %b " % b" ".join(some), (len(some), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for key, (length, of) in found.items():
            self.automaton.add_word(key.decode("latin-1"), (length, tuple(of)))
        if found:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Places of the matches as pairs (first word, word after the last), and the items they belong to."""
        line = b" %b " % b" ".join(words)
        matches = list(self.automaton.iter(line.decode("latin-1"))) if len(self.automaton) else []
        if not matches:
            return np.empty((0, 2), dtype=np.int64), set()
        blanks = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
        ends = np.searchsorted(blanks, [end for end, _ in matches])
        lengths = np.array([length for _, (length, _) in matches])
        return np.stack([ends - lengths, ends], axis=1), set().union(*(of for _, (_, of) in matches))


@lru_cache(maxsize=1)
def passage_finder(items: tuple[tuple[str | None, tuple[str, ...]], ...], window: int) -> PassageFinder:
    """The automaton of the last block, which stays with a Python worker for its next task."""
    return PassageFinder(items, window)


def joined(places: np.ndarray) -> np.ndarray:
    """Places without overlaps: those that touch or overlap become one."""
    if not len(places):
        return places
    places = places[np.argsort(places[:, 0], kind="stable")]
    reach = np.maximum.accumulate(places[:, 1])
    first = np.flatnonzero(np.r_[True, places[1:, 0] > reach[:-1]])
    return np.stack([places[first, 0], np.r_[reach[first[1:] - 1], reach[-1]]], axis=1)


def character_spans(text: str, places: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of places given in words."""
    if not len(places):
        return []
    data = text.encode()
    in_word = np.r_[False, np.frombuffer(data.translate(NORMAL), dtype=np.uint8) != 32, False]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    byte = np.stack([edges[2 * places[:, 0]], edges[2 * places[:, 1] - 1]], axis=1)
    characters = np.r_[0, np.cumsum(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)]
    return [{"start": a, "end": b} for a, b in characters[byte].tolist()]


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 1 << 20) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of an item.

    An item with fewer words, but not none, is one window.  Every document row
    gives one row: doc_id, n_words, n_hit (words inside a match), item_ids of
    the items found, and spans, the matched stretches as character offsets of
    the original text.

    NULL and blank texts have no words.  Rows that share an ``item_id`` are one
    item; a NULL id is an item too.  Without items nothing matches; an empty
    table gives an empty result; other columns are ignored.

    A block of items takes about 400 times its words in bytes as an automaton,
    so one holds ``block_bytes`` of text at most.  More items are looked for in
    further passes, each of which adds to what the passes before found.
    """
    items = only(items, "item_id", "text").withColumn("item_id", F.col("item_id").cast("string"))
    found = only(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr("array()").cast("array<long>").alias("places"),
        F.expr("array()").cast("array<string>").alias("item_ids"),
    )

    def add(some: tuple) -> object:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            find = passage_finder(some, window).find
            for batch in batches:
                out = []
                for text, places, ids in zip(batch["text"], batch["places"], batch["item_ids"]):
                    words = terms(text)
                    new, of = find(words)
                    places = joined(np.concatenate([np.asarray(places, dtype=np.int64).reshape(-1, 2), new]))
                    out.append((len(words), places.ravel(), [*ids, *of], character_spans(text, places)))
                columns = pd.DataFrame(out, columns=["n_words", "places", "item_ids", "spans"], index=batch.index)
                yield pd.concat([batch[["doc_id", "text"]], columns], axis=1)

        return run

    schema = "doc_id long, text string, n_words long, places array<long>, item_ids array<string>, spans array<struct<start: long, end: long>>"
    for number, some in enumerate(item_blocks(items, block_bytes)):
        if number:
            found = saved(found, "passages").select("doc_id", "text", "places", "item_ids")
        found = found.mapInPandas(add(some), schema)
    hit = F.aggregate("places", F.lit(0).cast("long"), lambda total, edge: edge - total)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "item_ids", "spans")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that benchmark items hold too, and a digest of those items."""
    found = find_passages(documents(spark, data_dir), read_input(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
