"""Which tokens of two tokenizers end at the same places of the same texts.

Two tokens are linked where they end at the same byte.  For each pair of token
ids a block of documents has one bitmap of the documents that link the pair,
and further bitmaps (planes) with the binary digits of how often they do so
beyond the first time.  Blocks hold different documents, so the union of their
bitmaps has the sum of their bits: counting bits gives a pair's documents and
links over the corpus.  The same bitmaps then lead a pair's count back to the
documents that hold it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, only, saved, whole
from vintagecard.llm.tokens import PATTERN, tokenizer_path

#: Documents of a block.  A bitmap lists its documents as 16-bit places, or has one bit for each if that is shorter.
BLOCK = 4096
DOC_FIELDS = {"place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string()}
PAIR_FIELDS = {"a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "n_docs": pa.int32(), "docs": pa.binary()}
TABLE = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, plane int, n_docs int, docs binary"
)


class TokenPair:
    """Both tokenizers: ids of a text, and the bytes of each id."""

    def __init__(self, ranks: str, pieces: str):
        with open(ranks, "rb") as lines:
            vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding(os.path.basename(ranks), pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        piece = self.b.id_to_piece
        self.bytes_a = dict(zip(vocabulary.values(), vocabulary))
        self.bytes_b = {
            i: bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.b.vocab_size())
        }
        sizes = [np.zeros(max(of) + 1, dtype=np.int64) for of in (self.bytes_a, self.bytes_b)]
        for size, of in zip(sizes, (self.bytes_a, self.bytes_b)):
            size[list(of)] = list(map(len, of.values()))
        self.size_a, self.size_b = sizes
        # Ids as text with the sign that follows them: between ids, after the ids of A, after those of B.
        most = max(map(len, sizes))
        self.text = [f"{i}{sign}" for sign in ",|;" for i in range(most)]
        self.most = most

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text under both; none where either doesn't give back a space and the text."""
        all_a, all_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, data = self.a.encode_ordinary(f" {text}") if text else [], f" {text}".encode()
            same = text and b"".join(map(self.bytes_b.__getitem__, b)) == data and b"".join(map(self.bytes_a.__getitem__, a)) == data
            all_a.append(a if same else [])
            all_b.append(b if same else [])
        return all_a, all_b


@cache
def token_pair(ranks: str, pieces: str) -> TokenPair:
    """Both tokenizers, loaded once per Python worker."""
    return TokenPair(ranks, pieces)


def align(pair: TokenPair, texts: list[str]) -> tuple[list[tuple[int, int, int, str]], np.ndarray, np.ndarray]:
    """Per text (tokens of A, of B, groups, digest of the groups); the linked pairs as ``a << 24 | b``, and their texts."""
    all_a, all_b = pair.encode(texts)
    n_a, n_b = np.array(list(map(len, all_a))), np.array(list(map(len, all_b)))
    a = np.fromiter((i for ids in all_a for i in ids), dtype=np.int64, count=n_a.sum())
    b = np.fromiter((i for ids in all_b for i in ids), dtype=np.int64, count=n_b.sum())
    # Both cover the same bytes, so the texts can be read as one.
    ends_a, ends_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
    _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    # In the written groups a token comes after all tokens of earlier groups, and those of B after those of A.
    group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
    sign_a, sign_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    sign_a[last_a], sign_b[last_b] = 1, 2
    written = np.empty(len(a) + len(b), dtype=np.int64)
    written[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = a + pair.most * sign_a
    written[np.arange(len(b)) + last_a[group_b] + 1] = b + pair.most * sign_b
    parts = list(map(pair.text.__getitem__, written.tolist()))
    text_of = np.searchsorted(np.cumsum(n_a), last_a, side="right")
    groups = np.bincount(text_of, minlength=len(texts))
    rows, at = [], 0
    for x, y, g in zip(n_a.tolist(), n_b.tolist(), groups.tolist()):
        line = "".join(parts[at : at + x + y])[:-1]
        rows.append((x, y, g, hashlib.sha256(line.encode()).hexdigest() if x else ""))
        at += x + y
    return rows, a[last_a] << 24 | b[last_b], text_of


def bitmaps(pairs: np.ndarray, places: np.ndarray) -> dict[str, pa.Array]:
    """The bitmaps of each pair, from one entry per link."""
    entry, times = np.unique(pairs * BLOCK + places, return_counts=True)
    beyond = times - 1
    planes = [np.arange(len(times)), *(np.flatnonzero(beyond >> k & 1) for k in range(int(beyond.max(initial=0)).bit_length()))]
    plane = np.repeat(np.arange(len(planes)), list(map(len, planes)))
    pair, place = np.divmod(entry[np.concatenate(planes)], BLOCK)
    first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (plane[1:] != plane[:-1])][: len(pair)])
    n_docs = np.diff(np.r_[first, len(pair)])
    short = n_docs * 16 < BLOCK
    sizes = np.where(short, 2 * n_docs, BLOCK // 8)
    offsets = np.r_[0, np.cumsum(sizes)]
    data = np.zeros(offsets[-1], dtype=np.uint8)
    of_short = np.repeat(short, n_docs)
    inside = np.repeat(short, sizes)
    data[inside] = place[of_short].astype("<u2").view(np.uint8)
    row = np.repeat(np.arange(len(first)), n_docs)[~of_short]
    place = place[~of_short]
    np.bitwise_or.at(data, offsets[row] + (place >> 3), (128 >> (place & 7)).astype(np.uint8))
    docs = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    values = [pair[first] >> 24, pair[first] & 0xFFFFFF, plane[first], n_docs]
    return dict(zip(PAIR_FIELDS, [*(pa.array(v.astype(np.int32)) for v in values), docs]))


def places_of(docs: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of bitmaps as (number of the bitmap, place of the document)."""
    offsets = np.frombuffer(docs.buffers()[1], dtype=np.int32)[docs.offset : docs.offset + len(docs) + 1]
    data = np.frombuffer(docs.buffers()[2] or b"", dtype=np.uint8)
    sizes = np.diff(offsets)
    full = sizes == BLOCK // 8
    inside = np.repeat(~full, sizes)
    short = np.ascontiguousarray(data[offsets[0] : offsets[-1]][inside]).view("<u2").astype(np.int64)
    rows = np.repeat(np.flatnonzero(~full), sizes[~full] // 2)
    dense = np.flatnonzero(full)
    bits = np.unpackbits(data[offsets[dense][:, None] + np.arange(BLOCK // 8)], axis=1) if len(dense) else np.empty((0, BLOCK))
    row, place = np.nonzero(bits)
    return np.r_[rows, dense[row]], np.r_[short, place]


def index_links(docs: DataFrame, ranks: str, pieces: str, slice_chars: int = 1_000_000, block_links: int = 4_000_000) -> DataFrame:
    """Two kinds of rows: one per document, and the bitmaps of each block's pairs."""

    def table(block: int, fields: dict, columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        all_fields = {"block": pa.int64()} | DOC_FIELDS | PAIR_FIELDS
        columns = columns | {"block": pa.array(np.full(n, block))}
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, t)) for c, t in all_fields.items()], list(all_fields))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        """Documents of about ``slice_chars`` characters."""
        ids, texts, chars = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                chars += len(text)
                if chars >= slice_chars or len(ids) == BLOCK:
                    yield ids, texts
                    ids, texts, chars = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = token_pair(ranks, pieces)
        block, used, links = TaskContext.get().partitionId() << 32, 0, []
        for ids, texts in slices(batches):
            if used + len(ids) > BLOCK or sum(len(p) for p, _ in links) > block_links:
                yield table(block, PAIR_FIELDS, bitmaps(*map(np.concatenate, zip(*links))))
                block, used, links = block + 1, 0, []
            rows, pairs, text_of = align(tokenizers, texts)
            columns = [range(used, used + len(ids)), ids, *zip(*rows)]
            yield table(block, DOC_FIELDS, {c: pa.array(v, t) for (c, t), v in zip(DOC_FIELDS.items(), columns)})
            links.append((pairs, text_of + used))
            used += len(ids)
        if links:
            yield table(block, PAIR_FIELDS, bitmaps(*map(np.concatenate, zip(*links))))

    texts = only(docs, "doc_id", "text").select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"))
    return saved(texts.mapInArrow(run, TABLE), "token-links")


def times() -> F.Column:
    """How many links each document in a bitmap of this plane stands for."""
    return F.expr("IF(plane = 0, 1L, SHIFTLEFT(1L, plane - 1))")


def pair_counts(index: DataFrame) -> DataFrame:
    """Per linked pair of ids: documents and links over the corpus, and whether no pair of its B id has more links."""
    bits = index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_docs"))).alias("n_docs"), F.sum(F.col("n_docs") * times()).alias("n_links")
    )
    pairs = saved(bits, "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n_links").alias("most"))  # at most one row per id of B
    return pairs.join(F.broadcast(most), "b").select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def document_sums(postings: DataFrame) -> DataFrame:
    """Per document the sum of the counts of its links, and the number of links that are their B id's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            row, place = places_of(batch.column("docs"))
            blocks, number = np.unique(batch.column("block").to_numpy(), return_inverse=True)
            some = np.zeros((2, len(blocks) * BLOCK), dtype=np.int64)
            at = number[row] * BLOCK + place
            for total, name in zip(some, ("count_sum", "n_best")):
                np.add.at(total, at, batch.column(name).to_numpy()[row])
            for block, part in zip(blocks.tolist(), some.reshape(2, -1, BLOCK).swapaxes(0, 1)):
                sums[block] = sums[block] + part if block in sums else part.copy()
        for block, (count_sum, n_best) in sums.items():
            place = np.flatnonzero(count_sum)
            values = np.full(len(place), block), place.astype(np.int32), count_sum[place], n_best[place]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), ["block", "place", "count_sum", "n_best"])

    return postings.repartition("block").mapInArrow(run, "block long, place int, count_sum long, n_best long")


def align_tokens(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """How two tokenizers cut every whole text, and how usual its linked pairs are in the corpus.

    A is the byte-level tokenizer of the rank file ``ranks`` on a space and the
    text; B is the piece model ``pieces`` on the text, which adds that space
    itself.  Special tokens' strings are plain text.  Places where tokens of
    both end cut the text into groups, and link the two tokens that end there.

    Every document row gives one row: doc_id, n_a, n_b (tokens), n_groups,
    n_links, n_best (links whose pair has the most links of all pairs with its
    B id, ties included), count_sum (the links that the corpus has for each
    link's pair, added up) and groups_sha256, a digest of the groups' ids.

    NULL and empty texts have no tokens, nor have texts that B changes; they
    have zeros and an empty digest.  Repeated rows all count.  An empty table
    gives an empty result; other columns are ignored.
    """
    index = index_links(docs, ranks, pieces)
    postings = index.where("a IS NOT NULL").select("a", "b", "block", "docs", times().alias("times")).join(
        pair_counts(index).select("a", "b", "n_links", "best"), ["a", "b"]
    )
    sums = document_sums(postings.select(
        "block", "docs", (F.col("n_links") * F.col("times")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")
    ))
    return index.where("place IS NOT NULL").join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"), F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document under the byte-level and the 32,000-piece vocabulary."""
    return align_tokens(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model"))
