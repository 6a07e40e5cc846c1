"""Helpers for word hashes as arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def slices(batch: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about so many words each, so that arrays made from them stay small."""
    offsets = batch.column("words").offsets.to_numpy()
    cuts = np.flatnonzero(np.diff((offsets - offsets[0]) // words)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([c.slice(a, b - a)]) for c in batch.columns], batch.schema.names)
