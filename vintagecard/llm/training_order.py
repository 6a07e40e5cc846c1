"""Token sequences written in training order.

Documents are tokenized and joined into sequences of equal length.  A keyed
Feistel permutation gives every sequence its slot in the training order, with no
table and no sort of the whole corpus: an index that falls outside the range
is permuted again until it falls inside.  Each range of slots is one shard, a
file of raw token ids with a fixed stride, so a trainer can read on from any
slot by seeking to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, saved, whole
from vintagecard.llm.tokens import END_OF_TEXT, encode, tokenizer_path
from vintagecard.session import fresh_path

TOKEN = np.dtype("<u2")


def mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each number under a key."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def training_slots(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 to ``size - 1``, the same for the same key."""
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(rounds):
            left, right = right, left ^ (mix(right, key * rounds + r) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def sequences(batches: Iterator[pd.DataFrame], tokenizer: str, length: int) -> Iterator[tuple[np.ndarray, list, list]]:
    """Sequences of ``length`` tokens, with the documents in each and where they begin.

    A document that runs on from the sequence before begins at 0.  The last
    sequence of a partition is filled up with end-of-text tokens.
    """
    parts, filled, ids, starts = [], 0, [], []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            tokens = np.append(encode(text, tokenizer), END_OF_TEXT).astype(TOKEN)
            while len(tokens):
                part, tokens = tokens[: length - filled], tokens[length - filled :]
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                starts.append(filled)
                parts.append(part)
                filled += len(part)
                if filled == length:
                    yield np.concatenate(parts), ids, starts
                    parts, filled, ids, starts = [], 0, [], []
    if filled:
        parts.append(np.full(length - filled, END_OF_TEXT, dtype=TOKEN))
        yield np.concatenate(parts), ids, starts


def write_training_order(
    docs: DataFrame, tokenizer: str, folder: str, length: int = 2048, shard_sequences: int = 4096, key: int = 1
) -> DataFrame:
    """Write all documents as shards of token sequences in training order.

    ``docs`` must read the same rows in the same partitions each time, as
    tables do: a first pass counts the sequences of each partition, a second one
    makes them, and it stops if the counts differ.  Returns a row per sequence:
    slot, shard, byte_offset, ids_crc32, and the lists doc_ids and doc_starts.
    NULL texts count as empty: their only token is end-of-text.  An empty table
    gives no shard.  Shards are written under another name first, so a repeated
    task replaces its file with an equal one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(len(encode(t, tokenizer)) + 1 for batch in batches for t in batch["text"])
        yield pd.DataFrame({"partition": [TaskContext.get().partitionId()], "sequences": [-(-total // length)]})

    counts = dict(map(tuple, texts.mapInPandas(count, "partition int, sequences long").collect()))
    total, first = 0, {}
    for partition in sorted(counts):
        first[partition] = total
        total += counts[partition]

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, made = TaskContext.get().partitionId(), 0
        rows = []
        for tokens, ids, starts in sequences(batches, tokenizer, length):
            rows.append((tokens.tobytes(), ids, starts))
            made += 1
            if len(rows) == 256:
                yield numbered(rows, first[partition] + made - len(rows))
                rows = []
        if made != counts.get(partition, 0):
            raise RuntimeError("the documents changed between two reads; write them to a table first")
        if rows:
            yield numbered(rows, first[partition] + made - len(rows))

    def numbered(rows: list[tuple], begin: int) -> pd.DataFrame:
        slots = training_slots(np.arange(begin, begin + len(rows)), total, key)
        table = pd.DataFrame(rows, columns=["tokens", "doc_ids", "doc_starts"])
        return table.assign(slot=slots, shard=(slots // shard_sequences).astype(np.int32))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, shard, attempt = None, None, TaskContext.get().taskAttemptId()

        def close() -> None:
            if out:
                out.close()
                fs.move(f"{root}/.{shard:08d}-{attempt}", f"{root}/{shard:08d}.bin")

        for batch in batches:
            for number, tokens in zip(batch["shard"], batch["tokens"]):
                if number != shard:
                    close()
                    shard = number
                    out = fs.open_output_stream(f"{root}/.{shard:08d}-{attempt}")
                out.write(tokens)
            offset = batch["slot"] % shard_sequences * length * TOKEN.itemsize
            crc = [zlib.crc32(t) for t in batch["tokens"]]
            yield batch.drop(columns="tokens").assign(byte_offset=offset, ids_crc32=crc)
        close()

    lists = "doc_ids array<long>, doc_starts array<int>, slot long, shard int"
    shards = max(1, -(-total // shard_sequences))
    return (
        texts.mapInPandas(make, f"tokens binary, {lists}")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("slot")
        .mapInPandas(write, f"{lists}, byte_offset long, ids_crc32 long")
    )


def read_sequences(folder: str, slot: int, count: int, length: int = 2048, shard_sequences: int = 4096) -> Iterator[np.ndarray]:
    """``count`` sequences in training order from ``slot`` on, read by seeking."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    stride = length * TOKEN.itemsize
    while count:
        shard, row = divmod(slot, shard_sequences)
        some = min(count, shard_sequences - row)
        with fs.open_input_file(f"{root}/{shard:08d}.bin") as f:
            f.seek(row * stride)
            for _ in range(some):
                yield np.frombuffer(f.read(stride), dtype=TOKEN)
        slot, count = slot + some, count - some


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token shards in training order; a row per sequence."""
    folder = fresh_path(spark, "training-order")
    written = write_training_order(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.tiktoken"), folder)
    return saved(written, "training-sequences").withColumn("folder", F.lit(folder))
