"""Token counts from a tokenizer compiled to a finite-state transducer.

BPE depends on the text only through what a piece may still grow into.  After
each character the transducer's state holds the last piece so far and the open
beginnings of longer pieces; a transition carries the change in the number of
tokens.  States and transitions are compiled when a text first needs them and
then only looked up.

A text is read in chunks.  A chunk's map tells what it does to the state that
reaches it: everything after its first word start is fixed, only its head
depends on the chunk before.  Maps compose pairwise, level by level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, whole
from vintagecard.llm.tokens import tokenizer_path

SPACE = "▁"  # stands for a space inside pieces


@dataclass(eq=False)
class State:
    """The last piece, and open beginnings: (characters, piece before, tokens before them)."""

    last: str | None
    open: tuple[tuple[str, str | None, int], ...]
    moves: dict[str, tuple[State, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does: read ``head`` from the state that arrives, then count ``rest``.

    ``exit`` is the state at its end, or None if the whole chunk is head.
    """

    head: str
    rest: int = 0
    exit: State | None = None


class CountTransducer:
    """Counts the tokens that a BPE model with byte fallback gives for a text."""

    def __init__(self, path: str, max_states: int = 300_000, max_words: int = 500_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size()) if not special(i)}
        self.longer = {p[:n] for p in self.rank for n in range(1, len(p))}
        # Words start at the first of some spaces and at characters that no longer piece contains.
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.rank))
        self.words = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.word_start = re.compile(f"(?<=[^{SPACE}]){SPACE}" + (f"|[{alone}]" if alone else ""))
        self.max_states, self.max_words = max_states, max_words
        self.pairs: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop compiled states, so that memory stays bounded."""
        self.start = State(None, ())
        self.states = {(None, ()): self.start}
        self.counts: dict[str, int] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: merge the leftmost pair of lowest rank until none is left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == float("inf"):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, before: str | None, piece: str) -> bool:
        """Whether BPE leaves ``piece`` as it is after the piece ``before``."""
        key = (before or "", piece)
        if key not in self.pairs:
            if len(self.pairs) >= 1_000_000:
                self.pairs.clear()
            self.pairs[key] = self.merge(key[0] + piece) == ([before, piece] if before else [piece])
        return self.pairs[key]

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """The transition for one more character: next state and change in tokens."""
        before = None if char == SPACE and state.last and state.last[-1] != SPACE else state.last
        grown = [(p + char, b, n) for p, b, n in (*state.open, ("", before, 0))]
        last, change = None, len(char.encode("utf-8", "replace"))  # a character of no piece: its bytes
        for piece, b, n in grown:
            if piece in self.rank and self.follows(b, piece):
                last, change = piece, n + 1
                break
        still_open = tuple((p, b, n - change) for p, b, n in grown if p in self.longer) if last else ()
        key = (last, still_open)
        if key not in self.states:
            self.states[key] = State(last, still_open)
        state.moves[char] = move = self.states[key], change
        return move

    def read(self, state: State, text: str) -> tuple[State, int]:
        """Run the transducer over a text: the state reached and the tokens added."""
        count = 0
        for char in text:
            state, change = state.moves.get(char) or self.compile(state, char)
            count += change
        return state, count

    def count_words(self, words: list[str]) -> int:
        counts = self.counts
        for word in set(words).difference(counts):
            counts[word] = self.read(self.start, word)[1]
        return sum(map(counts.__getitem__, words))

    def map_chunk(self, chunk: str) -> ChunkMap:
        first = self.word_start.search(chunk)
        if not first:
            return ChunkMap(chunk)
        words = self.words.findall(chunk, first.start())
        exit_state, tail = self.read(self.start, words.pop())
        return ChunkMap(chunk[: first.start()], self.count_words(words) + tail, exit_state)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of both chunks in a row."""
        if a.exit is None:
            return ChunkMap(a.head + b.head, b.rest, b.exit)
        state, count = self.read(a.exit, b.head)
        return ChunkMap(a.head, a.rest + count + b.rest, b.exit or state)

    def __call__(self, text: str, chunk_chars: int = 1 << 16) -> int:
        """Number of tokens of a whole text; none for the empty text."""
        if not text:
            return 0
        if len(self.states) > self.max_states or len(self.counts) > self.max_words:
            self.forget()
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.map_chunk(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return maps[0].rest + self.read(self.start, maps[0].head)[1]


@cache
def transducer(path: str) -> CountTransducer:
    """One transducer per Python worker, with what it has compiled already."""
    return CountTransducer(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    NULL counts as the empty text and has no tokens.  No begin, end or special
    tokens are added.  Repeated rows are all returned; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = transducer(model)
        for batch in batches:
            yield batch.drop(columns="text").assign(n_tokens=[count(t) for t in batch["text"]])

    text = whole(F.col("text"))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return texts.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document under the 32,000-piece vocabulary."""
    return count_tokens(documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))
