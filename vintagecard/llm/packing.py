"""Best-fit packing of documents into token sequences.

Every piece has a size in three dimensions: tokens, documents and attention
cost (the square of its length).  All three depend on its length alone, so the
plan is made from the histogram of lengths, which has at most as many entries as
a sequence has tokens.  Sequences with the same residual capacity are handled as
one run, however many there are.  Spark tokenizes, numbers the pieces of each
length and looks up each piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, saved, whole
from vintagecard.llm.tokens import encode, tokenizer_path


@dataclass(frozen=True)
class Run:
    """``count`` sequences from ``first`` on, all with the same residual capacities."""

    first: int
    count: int
    tokens: int
    docs: int
    cost: int

    @property
    def key(self) -> tuple[int, int, int]:
        """Residual capacities as far as the tokens left can use them.

        ``t`` tokens hold at most ``t`` documents and cost at most ``t * t``, so
        limits that can't bind don't tell sequences apart.
        """
        return self.tokens, min(self.docs, self.tokens), min(self.cost, self.tokens**2)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; a shorter piece comes first."""
    head = length % capacity or min(length, capacity)
    starts = [0, *range(head, length, capacity)]
    return [(s, (head if s == 0 else capacity)) for s in starts]


def pieces_of(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize the documents and describe their pieces; the ids stay in the task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                ids = np.append(encode(text, path), end_id).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    out.append((doc_id, row, k, start, length, zlib.crc32(ids[start : start + length].tobytes())))
            table = pd.DataFrame(out, columns=["doc_id", "row", "piece", "start", "length", "ids_crc32"])
            yield table.astype({"doc_id": "Int64"})

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), whole(F.col("text")).alias("text")
    )
    return rows.mapInPandas(run, "doc_id long, row long, piece int, start long, length long, ids_crc32 long")


def plan_packing(
    lengths: dict[int, int], tokens: int, docs: int, cost: int, weights: tuple[float, float, float]
) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces, longest first, each where the weighted residual norm gets smallest.

    Returns entries (length, first piece number, first sequence, pieces per
    sequence, offset): consecutive pieces of that length fill consecutive
    sequences, each from that offset on.
    """
    scale = np.array(weights, dtype=float) / np.square([tokens, docs, cost], dtype=float)
    runs: dict[tuple[int, int, int], list[Run]] = {}
    entries, made = [], 0

    def keep(run: Run) -> None:
        if run.count and run.tokens and run.docs:
            runs.setdefault(run.key, []).append(run)

    for length in sorted(lengths, reverse=True):
        left, number, square = lengths[length], 0, length * length
        while left:
            fits = [k for k in runs if k[0] >= length and k[1] >= 1 and k[2] >= square]
            if fits:
                residual = np.array(fits, dtype=float) - (length, 1, square)
                key = fits[int((np.square(residual) @ scale).argmin())]
                run = runs[key].pop()
                if not runs[key]:
                    del runs[key]
            else:
                run = Run(made, left, tokens, docs, cost)
            each = min(run.tokens // length, run.docs, run.cost // square)
            full = min(run.count, left // each)
            used = [(full, each)] if full else []
            if full < run.count and left % each and left // each == full:
                used.append((1, left % each))
            at = run.first
            for sequences, per in used:
                entries.append((length, number, at, per, tokens - run.tokens))
                keep(Run(at, sequences, run.tokens - per * length, run.docs - per, run.cost - per * square))
                number, left, at = number + sequences * per, left - sequences * per, at + sequences
            if run.first == made:
                made = at
            else:
                keep(replace(run, first=at, count=run.first + run.count - at))
    return entries


def pack(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 2048,
    max_docs: int | None = None,
    max_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
    end_id: int = 0,
    buckets: int = 256,
) -> DataFrame:
    """Pack all documents into sequences under token, document and attention-cost limits.

    A document is its token ids and ``end_id``; NULL counts as the empty text.
    Only documents longer than a sequence are cut, into whole sequences and one
    shorter first piece.  Without ``max_docs`` and ``max_cost`` those limits are
    the largest that can occur.  ``max_cost`` must admit a full piece.  Returns a
    row per piece; repeated rows are packed each on their own.
    """
    max_docs, max_cost = max_docs or max_tokens, max_cost or max_tokens**2
    if max_cost < max_tokens**2:
        raise ValueError("max_cost must admit a sequence that holds one full piece")
    pieces = saved(pieces_of(docs, tokenizer, max_tokens, end_id), "pieces").withColumn(
        "bucket", F.pmod(F.xxhash64("row", "piece"), F.lit(buckets)).cast("int")
    )
    counts = pieces.groupBy("length", "bucket").count().toPandas().sort_values(["length", "bucket"])
    counts["before"] = counts.groupby("length")["count"].cumsum() - counts["count"]
    lengths = {int(k): int(v) for k, v in counts.groupby("length")["count"].sum().items()}
    entries = plan_packing(lengths, max_tokens, max_docs, max_cost, weights)
    spark = docs.sparkSession
    before = spark.createDataFrame(
        [tuple(map(int, r)) for r in counts[["length", "bucket", "before"]].itertuples(index=False)],
        "length long, bucket int, before long",
    )
    numbered = (
        pieces.withColumn("nth", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row", "piece")) - 1)
        .join(F.broadcast(before), ["length", "bucket"])
        .withColumn("number", F.col("before") + F.col("nth"))
    )
    return place_pieces(numbered, entries)


def place_pieces(numbered: DataFrame, entries: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """Look up sequence and offset of each numbered piece in the plan."""
    starts: dict[int, list[tuple[int, int, int, int, int]]] = {}
    for length, *entry in entries:
        starts.setdefault(length, []).append(tuple(entry))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {k: np.array(sorted(v), dtype=np.int64) for k, v in starts.items()}
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            lengths, numbers = batch["length"].to_numpy(), batch["number"].to_numpy()
            for length in np.unique(lengths):
                at, table = np.flatnonzero(lengths == length), tables[int(length)]
                row = table[np.searchsorted(table[:, 0], numbers[at], side="right") - 1]
                nth = numbers[at] - row[:, 0]
                sequence[at] = row[:, 1] + nth // row[:, 2]
                offset[at] = row[:, 3] + nth % row[:, 2] * length
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.select(*columns, "number").mapInPandas(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"))
