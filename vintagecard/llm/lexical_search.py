"""The best documents for each item by the terms they share, ranked with integers only.

One pass over the texts keeps, for each document, how often it holds the terms
that items ask for.  A block of documents then has a bitmap for each term.  Per
item the bitmaps of its terms are turned into one mask per document, which says
which of the terms it holds, and documents are grouped by mask.  No document of
a group can score more than the group's terms at their highest in the block, so
groups are evaluated from the highest such bound down, until no group is left
that could reach the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagecard.llm.terms import item_blocks, terms
from vintagecard.llm.text import documents, only, saved
from vintagecard.session import read_input

POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"
LAST = np.iinfo(np.int64).max


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: number of all its terms, and the counts of those that have a number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = terms(text)
                known = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                out.append((len(words), *np.unique(known[known >= 0], return_counts=True)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(out, columns=["n_terms", "terms", "counts"], index=batch.index)], axis=1)

    # A NULL id stays NULL: as text it isn't turned into a floating-point number.
    texts = only(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("string"))
    found = texts.mapInPandas(run, POSTINGS.replace("doc_id long", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long")).where("n_terms > 0")


def document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """In how many documents each numbered term occurs; every task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(total[term])], ["term", "n"])

    out = np.zeros(size, dtype=np.int64)
    for row in postings.select("terms").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Block:
    """A block of documents: a bitmap for each term, and what each occurrence adds to a score before its weight."""

    def __init__(self, batch: pa.RecordBatch, size: int, n_docs: int, all_terms: int):
        ids = batch.column("doc_id")
        self.named = ids.is_valid().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(LAST).to_numpy()
        n, lists = batch.column("n_terms").to_numpy(), batch.column("terms")
        term, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        by_term = np.argsort(term, kind="stable")
        term, self.doc, count = term[by_term], doc[by_term], count[by_term]
        length = 50 + 50 * n * n_docs // all_terms
        self.gain = 1_000_000_000 * count // (1000 * count + 20 * length[self.doc])
        self.start = np.searchsorted(term, np.arange(size + 1))
        held = np.flatnonzero(np.diff(self.start))
        self.row = np.full(size, -1)
        self.row[held] = np.arange(len(held))
        self.bits = np.zeros((len(held), -(-len(n) // 8)), dtype=np.uint8)
        np.bitwise_or.at(self.bits, (self.row[term], self.doc >> 3), (128 >> (self.doc & 7)).astype(np.uint8))
        self.most = np.maximum.reduceat(self.gain, self.start[held]) if len(held) else self.gain

    def masks(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct masks of the asked terms (one column per term), and the number of its mask for each document."""
        present = np.unpackbits(self.bits[self.row[asked]], axis=1, count=len(self.ids))
        packed = np.packbits(present, axis=0)
        packed = np.concatenate([packed, np.zeros((-len(packed) % 8, packed.shape[1]), dtype=np.uint8)])
        words = np.ascontiguousarray(packed.T).view(np.uint64)
        group = np.unique(words[:, 0], return_inverse=True)[1]
        for word in words.T[1:]:
            other = np.unique(word, return_inverse=True)[1]
            group = np.unique(group * (other.max() + 1) + other, return_inverse=True)[1]
        first = np.zeros(group.max() + 1, dtype=np.int64)
        first[group] = np.arange(len(group))
        return present[:, first].T, group

    def scores(self, docs: np.ndarray, asked: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, in ascending order of place."""
        total = np.zeros(len(docs), dtype=np.int64)
        for term, weight in zip(asked.tolist(), weights.tolist()):
            a, b = self.start[term], self.start[term + 1]
            at = np.minimum(np.searchsorted(self.doc[a:b], docs), b - a - 1) + a
            total += np.where(self.doc[at] == docs, weight * self.gain[at], 0)
        return total

    def search(self, asked: np.ndarray, weights: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
        """The best rows (-score, id, named) of ``best`` and this block, at most ``top``."""
        held = self.row[asked] >= 0
        if not held.any():
            return best
        asked, weights = asked[held], weights[held]
        masks, group = self.masks(asked)
        bound = masks.astype(np.int64) @ (weights * self.most[self.row[asked]])
        order = np.argsort(-bound, kind="stable")
        members, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))
        starts = np.r_[0, ends[:-1]]
        done, step = 0, 8
        while done < len(order):
            floor = -best[-1, 0] if len(best) == top else 1  # a tie may still win by its id
            some = order[done : done + step]
            some = some[bound[some] >= floor]
            if not len(some):
                break
            docs = np.sort(np.concatenate([members[starts[g] : ends[g]] for g in some.tolist()]))
            score = self.scores(docs, asked, weights)
            docs, score = docs[score >= floor], score[score >= floor]
            best = np.concatenate([best, np.stack([-score, self.ids[docs], self.named[docs]], axis=1)])
            best = best[np.lexsort((best[:, 1], best[:, 0]))[:top]]
            done, step = done + step, step * 2
        return best


def best_of_tasks(postings: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], size: int, n_docs: int, all_terms: int, top: int) -> DataFrame:
    """Per task and item the ``top`` best documents of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 3), dtype=np.int64)] * len(items)
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, size, n_docs, all_terms)
                best = [block.search(*item, found, top) for item, found in zip(items, best)]
        for number, found in enumerate(best):
            ids = pa.array(found[:, 1], mask=found[:, 2] == 0)
            item = pa.array(np.full(len(found), number, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([item, ids, pa.array(-found[:, 0])], ["item", "doc_id", "score"])

    return postings.mapInArrow(run, "item int, doc_id long, score long")


def search_block(docs: DataFrame, items: tuple[tuple[str | None, tuple[str, ...]], ...], top: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [sorted({w for text in texts for w in terms(text)}) for _, texts in items]
    numbers = {w: i for i, w in enumerate(sorted(set().union(*asked)))}
    postings = saved(term_counts(docs, numbers), "term-counts")
    n_docs, all_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = document_frequencies(postings, len(numbers))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    known = [np.array([numbers[w] for w in words], dtype=np.int64) for words in asked]
    # Terms without weight or documents can't add to a score.
    known = [of[(weight[of] > 0) & (df[of] > 0)] for of in known]
    searched = [(number, of) for number, of in enumerate(known) if len(of)]
    found = best_of_tasks(postings, [(of, weight[of]) for _, of in searched], len(numbers), n_docs, all_terms, top)
    # Many tasks' lists of an item shrink to a few before one task ranks them.
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    parts = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id", "score"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
    named = spark.createDataFrame([(k, items[number][0]) for k, (number, _) in enumerate(searched)], "item int, item_id string")
    return found.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50, block_bytes: int = 1 << 22) -> DataFrame:
    """The ``top`` best documents of each item: item_id, rank from 1, doc_id, score.

    A term counts more the fewer documents hold it, and less each further time
    it occurs in a document or the longer the document is:

    - weight of a term: ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, with N
      documents that have terms and df that hold this one;
    - length of a document: ``m = 50 + 50 * n * N div L``, with n of all L terms;
    - score: the sum over the item's distinct terms, tf times in the document,
      of ``weight * ((1000000000 * tf) div (1000 * tf + 20 * m))``.

    Only scores above 0 are listed, so an item may have fewer documents or none.
    Equal scores rank by ascending id, a NULL id last; repeated rows rank each
    on their own.  NULL and blank texts have no terms.  Rows that share an
    ``item_id`` are one item with the terms of all.  An empty table on either
    side gives an empty result; other columns are ignored.

    Each task keeps ``top`` documents per item.  Items with more than
    ``block_bytes`` of text are searched in several passes over the documents.
    """
    id_type = items.schema["item_id"].dataType
    items = only(items, "item_id", "text").withColumn("item_id", F.col("item_id").cast("string"))
    found = [search_block(docs, some, top) for some in item_blocks(items, block_bytes)]
    return reduce(DataFrame.union, found).withColumn("item_id", F.col("item_id").cast(id_type))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search(documents(spark, data_dir), read_input(spark, data_dir, "benchmark"))
