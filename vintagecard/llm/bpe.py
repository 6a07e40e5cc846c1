"""Byte-level BPE encoding with a segment tree over adjacent pair ranks.

The leaves of the tree hold the rank of each adjacent pair of symbols; every
inner node holds the least rank below it with its leftmost place.  The root is
therefore the next merge.  A merge changes three leaves and their ancestors, so
a word of n bytes takes O(n log n) steps however long it is.  Many words of
similar length are encoded side by side, one tree per row of an array; a few
words are encoded one by one, each with a tree in a list.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, whole
from vintagecard.llm.tokens import PATTERN, tokenizer_path

NO_PAIR = np.int64(1) << 62
#: From this number of words of similar length on, encoding them side by side is faster.
SIDE_BY_SIDE = 32


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file in the ``tokenizers`` format."""

    def __init__(self, path: str, cache_words: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, to_byte = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in vocab.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_id = np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.made = keys[self.order], np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.rank_of, self.made_of = dict(zip(self.keys.tolist(), self.order.tolist())), self.made.tolist()
        specials = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({specials})") if specials else None
        self.split_words = regex.compile(PATTERN)
        # Number of tokens, ids as decimal text, ids. Only tuples: Python's garbage collector then skips them.
        self.known: dict[str, tuple[int, str, tuple[int, ...]]] = {}
        self.cache_words = cache_words

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; NO_PAIR where they don't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == key), self.order[at], NO_PAIR)

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of words of similar length, all merged side by side."""
        n, size = len(words), max(map(len, words))
        width = 1 << max(size - 1, 1).bit_length()  # leaves of a tree
        lengths = np.array([len(w) for w in words])
        symbols = np.full((n, width + 1), -1, dtype=np.int64)
        filled = np.arange(width + 1) < lengths[:, None]
        symbols[filled] = self.byte_id[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))  # next symbol that is left
        before = np.tile(np.arange(-1, width), (n, 1))
        # A node is rank * width + place, so the least node is the leftmost of the lowest rank.
        tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int64)
        places = np.arange(width)
        rank = self.ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(rank < NO_PAIR, rank * width + places, NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            beyond, prior = after[rows, right], before[rows, left]
            symbols[rows, left], symbols[rows, right] = self.made[rank], -1
            after[rows, left] = beyond
            inner = beyond <= width
            before[rows[inner], beyond[inner]] = left[inner]
            self.update(tree, width, rows, right, np.full(len(rows), NO_PAIR))
            next_symbol = np.where(inner, symbols[rows, np.minimum(beyond, width)], -1)
            self.update(tree, width, rows, left, self.ranks(symbols[rows, left], next_symbol))
            has = prior >= 0
            r, p = rows[has], prior[has]
            self.update(tree, width, r, p, self.ranks(symbols[r, p], symbols[r, left[has]]))
            rows = rows[tree[rows, 1] < NO_PAIR]
        left = symbols >= 0
        ids, ends = symbols[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word; a step costs at most the height of its tree."""
        size, none, rank_of, made = len(word), int(NO_PAIR), self.rank_of, self.made_of
        width = 1 << max(size - 1, 1).bit_length()
        start = self.byte_id[np.frombuffer(word, dtype=np.uint8)]
        rank = self.ranks(start[:-1], start[1:])
        levels = [np.full(width, NO_PAIR)]
        levels[0][: size - 1] = np.where(rank < NO_PAIR, rank * width + np.arange(size - 1), NO_PAIR)
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        symbols, after, before = start.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))

        def set_pair(place: int, second: int) -> None:
            """Renew the leaf of the pair that starts at ``place``, and the ancestors that it changes."""
            found = rank_of.get(symbols[place] << 32 | symbols[second]) if second < size else None
            least, node = none if found is None else found * width + place, place + width
            while tree[node] != least:
                tree[node] = least
                if node == 1:
                    break
                least, node = min(least, tree[node ^ 1]), node >> 1

        while tree[1] < none:
            merge, left = divmod(tree[1], width)
            right = after[left]
            beyond = after[left] = after[right]
            symbols[left], symbols[right] = made[merge], -1
            if beyond < size:
                before[beyond] = left
            set_pair(right, size)
            set_pair(left, beyond)
            if before[left] >= 0:
                set_pair(before[left], left)
        return tuple(s for s in symbols if s >= 0)

    @staticmethod
    def update(tree: np.ndarray, width: int, rows: np.ndarray, leaf: np.ndarray, rank: np.ndarray) -> None:
        """Set one leaf in each of the rows and renew its ancestors."""
        inside = leaf < width
        rows, leaf, rank = rows[inside], leaf[inside], rank[inside]
        node = leaf + width
        tree[rows, node] = np.where(rank < NO_PAIR, rank * width + leaf, NO_PAIR)
        while width > 1:
            node, width = node >> 1, width >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def learn_words(self, new: set[str], cells: int = 250_000) -> None:
        """Encode words that aren't known yet, shorter ones together."""
        words = sorted([(w.encode(), w) for w in new], key=lambda x: len(x[0]))
        at = 0
        while at < len(words):
            first, size = at, 0
            while at < len(words):
                length = 1 << len(words[at][0]).bit_length()
                if at > first and (length != size or (at - first) * length > cells):
                    break
                size, at = length, at + 1
            some = words[first:at]
            data = [d for d, _ in some]
            encoded = self.encode_words(data) if len(data) >= SIDE_BY_SIDE else map(self.encode_word, data)
            for (_, word), ids in zip(some, encoded):
                self.known[word] = len(ids), ",".join(map(str, ids)), ids

    def split(self, text: str) -> list[str]:
        """Special tokens and words of a text, in order."""
        parts = self.split_special.split(text) if self.split_special else [text]
        return [w for p in parts for w in ([p] if p in self.special else self.split_words.findall(p))]

    def encode_batch(self, texts: list[str], chars: int = 2_000_000) -> Iterator[tuple[int, str, tuple[tuple[int, ...], ...]]]:
        """Per text: number of tokens, the ids as decimal text, and the ids by word.

        New words of texts with about ``chars`` characters are encoded together.
        """
        block = np.cumsum([len(t) for t in texts]) // chars
        for _, some in groupby(zip(block, texts), key=lambda x: x[0]):
            split = [self.split(t) for _, t in some]
            words = set(chain.from_iterable(split)).difference(self.special)
            new = words.difference(self.known)
            if len(self.known) + len(new) > self.cache_words:
                self.known = {w: self.known[w] for w in words.difference(new)}
            self.learn_words(new)
            self.known |= {s: (1, str(i), (i,)) for s, i in self.special.items()}
            for of_text in split:
                counts, decimals, ids = zip(*map(self.known.__getitem__, of_text)) if of_text else ((), (), ())
                yield sum(counts), ",".join(decimals), ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 give U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker, with the words it knows already."""
    return ByteBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of the token ids of every whole text and of the text decoded from them.

    NULL counts as the empty text, which has no tokens.  Special tokens in a
    text get their own id.  Repeated rows are all returned; an empty table gives
    an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(tokenizer)
        for batch in batches:
            out = []
            for count, ids, by_word in bpe.encode_batch(batch["text"].tolist()):
                text = bpe.decode(chain.from_iterable(by_word))
                out.append((count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            result = pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], result], axis=1)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(F.col("text")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again."""
    return encode_and_decode(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
