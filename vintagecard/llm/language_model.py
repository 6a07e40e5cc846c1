"""Language-model scores by deleted interpolation.

The probability of a word mixes three estimates: its share after the word
before it, its share of all words, and one share for each known word and the
unknown.  How they are mixed depends on how frequent the word before is.  The
weights are learned by expectation-maximisation on held-out counts: each
training word is judged by the counts that remain when it is deleted.

The counts of frequent words fit every task: fewer than 2**18 words can each
hold more than 2**-18 of the corpus.  So do the pairs of the fewer than 2**10
words above 2**-10, which take up most of any hot pair.  All other words and
pairs are counted where their hash sends them, packed as arrays: a pair with a
rare word goes where that word is counted.  If both are rare, it goes with the
second, and the count of the first is brought there from the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.arrays import mix, slices
from vintagecard.llm.text import documents, lower_ascii, saved, whole, word_hashes

END = 0  # stands for the end of a text among the word hashes
FREQUENT, CORE = 1 << 18, 1 << 10
AFTER = 1 << 20  # marks the number of a frequent word that is sent with the rare word before it
SLICE = 1 << 18  # words handled at once
STEPS = 4  # histogram steps per power of two
BUCKETS = 64


@dataclass
class Counts:
    """Counts of the frequent words (sorted by hash) and of pairs of core words."""

    total: int
    distinct: int
    texts: int
    frequent: int  # a word is frequent if it makes up more than this part of the total
    words: np.ndarray
    count: np.ndarray
    core: np.ndarray  # number among the core words, or -1; one more entry for the start of a text
    pairs: np.ndarray | None = None
    by_count: pd.DataFrame | None = None  # how many words have each count

    @property
    def width(self) -> int:
        """Bytes that hold any count."""
        return max(1, -(-int(self.total).bit_length() // 8))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word among the frequent ones, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def before(self, number: np.ndarray) -> np.ndarray:
        """How often each frequent word, or the start of a text, comes before another."""
        return np.append(self.count, self.texts)[number]


def text_words(docs: DataFrame) -> DataFrame:
    """A key (odd if held out), the held-out mark and the hashed words (an end last) of each document."""
    doc_id = F.col("doc_id").cast("long")
    held_out = F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))
    text = whole(F.col("text"))
    return docs.select(
        F.xxhash64(doc_id, text).bitwiseAND(-2).bitwiseOR(held_out.cast("long")).alias("key"), doc_id.alias("doc_id"), held_out.alias("held_out"),
        F.concat(word_hashes(lower_ascii(text)), F.array(F.lit(END).cast("long"))).alias("words"),
    )


def unpack(batch: pa.RecordBatch, counts: Counts) -> tuple[np.ndarray, ...]:
    """Row of each word, its hash, its number, and number and hash of the word before it."""
    offsets = batch.column("words").offsets.to_numpy().astype(np.int64)
    hashes = batch.column("words").values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    number = counts.look_up(hashes)
    before = np.r_[0, number[:-1]]
    before[offsets[:-1] - offsets[0]] = len(counts.words)
    return row, hashes, number, before, np.r_[0, hashes[:-1]]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of so many that counts a word or pair."""
    return (mix(hashes.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def count_words(texts: DataFrame, part_words: int) -> tuple[Counts, int, DataFrame]:
    """Count every word of the training texts; keep the frequent ones at hand.

    Also returns the number of parts that count the other words, and the counts
    (part, word, n) of the rare words that come before a rare word of each part.
    """
    training = texts.where(~F.col("held_out"))
    vocabulary = saved(
        training.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "vocabulary"
    )
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = vocabulary.where(F.col("word") == END).first()
    frequent = vocabulary.where(F.col("n") * FREQUENT > total).toPandas().sort_values("word")
    count = frequent["n"].to_numpy(dtype=np.int64)
    is_core = np.append(count * CORE > total, True)
    core = np.where(is_core, np.cumsum(is_core) - 1, -1)
    counts = Counts(total, distinct, ends["n"] if ends else 0, FREQUENT, frequent["word"].to_numpy(dtype=np.int64), count, core)
    size = int(core.max()) + 1
    parts = max(128, total // part_words)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size, dtype=np.int64)
        for batch in chain.from_iterable(slices(b, SLICE) for b in batches):
            row, hashes, number, before, context = unpack(batch, counts)
            training = batch.column("key").to_numpy()[row] & 1 == 0
            known = training & (number >= 0) & (before >= 0)
            a, b = core[before[known]], core[number[known]]
            cells += np.bincount((a * size + b)[(a >= 0) & (b >= 0)], minlength=size * size)
            rare = (number < 0) & (before < 0)
            yield table(part_of(hashes[rare], parts) + parts, context[rare], np.zeros(rare.sum(), dtype=np.int64))
        at = np.flatnonzero(cells)
        yield table(np.full(len(at), -1), at, cells[at])

    def table(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "word", "n"])

    # Pairs of core words have part -1 and their cell in place of a word.
    pairs = saved(texts.select("key", "words").mapInArrow(count_pairs, "part long, word long, n long"), "core-pairs")
    found = pairs.where("part < 0").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts.pairs = np.zeros(size * size, dtype=np.int64)
    counts.pairs[found["word"].to_numpy()] = found["n"].to_numpy()
    counts.pairs = counts.pairs.reshape(size, size)
    counts.by_count = vocabulary.groupBy("n").count().toPandas()
    contexts = pairs.where("part >= 0").select("part", "word").join(vocabulary, "word").select("part", "word", "n")
    return counts, parts, contexts


def short(numbers: np.ndarray, width: int) -> bytes:
    """Non-negative integers as so many bytes each."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def long(data: bytes, width: int) -> np.ndarray:
    """The integers that ``short`` has written."""
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return out.view("<u8").ravel().astype(np.int64)


def is_local(counts: Counts, number: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether a frequent word needs no count beyond those at hand."""
    return (number >= 0) & (before >= 0) & (counts.core[before] >= 0) & (counts.core[number] >= 0)


def send_words(texts: DataFrame, counts: Counts, parts: int, turn: int, turns: int) -> DataFrame:
    """Pack the other words by the part that counts them: pairs of frequent words first, then rare words.

    Only the parts of one of ``turns`` turns are sent.

    A rare word comes with the number of the word before it plus one, or with 0
    and that word's hash in ``contexts``.  A frequent word after a rare one is
    sent as the rare one's hash and its own number plus ``AFTER``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in chain.from_iterable(slices(b, SLICE) for b in batches):
            keys = batch.column("key").to_numpy()
            row, hashes, number, before, context = unpack(batch, counts)
            sent = ~is_local(counts, number, before)
            row, hashes, number, before, context = row[sent], hashes[sent], number[sent], before[sent], context[sent]
            rare = (number < 0) | (before < 0)
            pair = before << 20 | number
            word = np.where(number < 0, hashes, context)
            other = np.where(number < 0, before + 1, number + AFTER)
            part = part_of(np.where(rare, word, pair), parts) + parts * rare
            order = np.argsort(part, kind="stable")
            order = order[part[order] % turns == turn]
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            out = []
            for at in np.split(order, cuts) if len(order) else []:
                own, repeats = np.unique(row[at], return_counts=True)
                p = int(part[at[0]])
                packed = (word[at].tobytes(), short(other[at], 3), context[at[other[at] == 0]].tobytes()) if p >= parts else (short(pair[at], 5), b"", b"")
                out.append((p, keys[own].tobytes(), planes(repeats, 3), *packed))
            if out:
                names = ["part", "keys", "repeats", "words", "others", "contexts"]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), preserve_index=False)

    return texts.select("key", "words").mapInArrow(
        run, "part long, keys binary, repeats binary, words binary, others binary, contexts binary"
    )


def planes(numbers: np.ndarray, width: int) -> bytes:
    """Like ``short``, but all lowest bytes first: the higher ones are mostly zero and compress well."""
    return np.frombuffer(short(numbers, width), dtype=np.uint8).reshape(-1, width).T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    """The integers that ``planes`` has written."""
    return long(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T.tobytes(), width)


def bucket_of(before_count: np.ndarray) -> np.ndarray:
    """Bucket of a context by its frequency; 0 is for contexts that tell nothing."""
    return np.where(before_count > 1, np.log2(np.maximum(before_count, 1)).astype(np.int64) + 1, 0)


def histogram(counts: Counts, pair: np.ndarray, before: np.ndarray, word: np.ndarray, times: np.ndarray) -> pd.DataFrame:
    """How many training words have which estimates when they are deleted, by context bucket."""
    def step(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.round(-np.log2(np.maximum(p, 1e-30)) * STEPS), 500).astype(np.int64)

    p2 = (pair - 1) / np.maximum(before - 1, 1)
    p1 = (word - 1) / max(counts.total - 1, 1)
    code = (bucket_of(before) * 512 + np.minimum(step(p2), 500)) * 512 + np.minimum(step(p1), 500)
    codes, inverse = np.unique(code, return_inverse=True)
    return pd.DataFrame({"code": codes, "n": np.bincount(inverse, weights=times).astype(np.int64)})


def count_parts(sent: DataFrame, contexts: DataFrame, counts: Counts, parts: int) -> DataFrame:
    """Count the words and pairs of each part: a row per part with the counts of every word in it."""

    def run(table: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        part = int(table["part"].iloc[0])
        join = lambda name: b"".join(table[name])
        keys = np.repeat(np.frombuffer(join("keys"), dtype=np.uint64), np.concatenate([from_planes(x, 3) for x in table["repeats"]]))
        training = keys & np.uint64(1) == 0
        if part < parts:
            pairs = long(join("words"), 5)
            before, number = pairs >> 20, pairs & ((1 << 20) - 1)
            word_count, before_count = counts.count[number], counts.before(before)
        else:
            other = long(join("others"), 3)
            _, word = np.unique(np.frombuffer(join("words"), dtype=np.int64), return_inverse=True)
            after = other >= AFTER
            own = np.bincount(word, weights=training & ~after).astype(np.int64)[word]
            word_count, before_count = own.copy(), own.copy()
            word_count[after] = counts.count[other[after] - AFTER]
            frequent, rare = ~after & (other > 0), other == 0
            before_count[frequent] = counts.before(other[frequent] - 1)
            names, context = np.unique(np.frombuffer(join("contexts"), dtype=np.int64), return_inverse=True)
            count_of = known.drop_duplicates("word").set_index("word")["n"].reindex(names, fill_value=0).to_numpy(dtype=np.int64)
            before_count[rare] = count_of[context]
            other[rare] = 2 * AFTER + context
            pairs = word.astype(np.int64) << 32 | other
        _, inverse = np.unique(pairs, return_inverse=True)
        pair_count = np.bincount(inverse, weights=training).astype(np.int64)[inverse]
        # What follows other words is learned from the counts of all words.
        seen = histogram(counts, *[x[training & (before_count > 1)] for x in (pair_count, before_count, word_count, np.ones(len(pairs)))])
        width = counts.width
        # In the order of their keys, of which only the steps are stored.
        order = np.argsort(keys, kind="stable")
        own, repeats = np.unique(keys, return_counts=True)
        return pd.DataFrame([{
            "keys": planes(np.diff(own, prepend=np.uint64(0)), 8), "repeats": planes(repeats, 4), "pair": planes(pair_count[order], width),
            "before": planes(before_count[order], width), "word": planes(word_count[order], width), "code": seen["code"].to_numpy(), "n": seen["n"].to_numpy(),
        }])

    return sent.groupBy("part").cogroup(contexts.groupBy("part")).applyInPandas(
        run, "keys binary, repeats binary, pair binary, before binary, word binary, code array<long>, n array<long>"
    )


def learn_weights(seen: pd.DataFrame, distinct: int, steps: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each bucket, by expectation-maximisation."""
    weights = np.tile([0.4, 0.5, 0.1], (BUCKETS, 1))
    weights[0] = [0.0, 0.9, 0.1]
    code, n = seen["code"].to_numpy(), seen["n"].to_numpy(dtype=float)
    share = lambda s: np.where(s < 500, 2.0 ** (-s / STEPS), 0.0)
    bucket, p2, p1 = code // 512**2, share(code // 512 % 512), share(code % 512)
    estimates = np.stack([p2, p1, np.full(len(code), 1 / (distinct + 1))], axis=1)
    totals = np.bincount(bucket, weights=n, minlength=BUCKETS)
    for _ in range(steps):
        mixed = estimates * weights[bucket]
        mixed *= (n / mixed.sum(axis=1))[:, None]
        for k in range(3):
            new = np.bincount(bucket, weights=mixed[:, k], minlength=BUCKETS)
            weights[:, k] = np.where(totals > 0, (new + 1e-3) / (totals + 3e-3), weights[:, k])
    weights[0, 0] = 0.0
    return weights / weights.sum(axis=1, keepdims=True)


def log_probability(counts: Counts, weights: np.ndarray, pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    w = weights[bucket_of(before)]
    p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(counts.total, 1) + w[:, 2] / (counts.distinct + 1)
    return np.log10(p)


def base_log(counts: Counts, word: np.ndarray) -> np.ndarray:
    """Log probability of each word when one is added to every count."""
    return np.log10((word + 1) / (counts.total + counts.distinct + 1))


SUMS = "key long, doc_id long, held_out boolean, documents long, n_tokens long, n_known long, base_score double, score double"


def local_sums(texts: DataFrame, counts: Counts, weights: np.ndarray) -> DataFrame:
    """Each document with its number of words and the sums over the words that were not sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, SLICE) for b in batches):
            row, _, number, before, _ = unpack(batch, counts)
            total = lambda at, values=None: np.bincount(row[at], weights=values, minlength=batch.num_rows)
            frequent = number >= 0
            local = is_local(counts, number, before)
            b, w = before[local], number[local]
            score = log_probability(counts, weights, counts.pairs[counts.core[b], counts.core[w]], counts.before(b), counts.count[w])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), batch.column("doc_id"), batch.column("held_out"), pa.array(np.ones(batch.num_rows, dtype=np.int64)),
                    pa.array(total(slice(None))), pa.array(total(frequent)),
                    *[pa.array(total(at, x).astype(float)) for at, x in ((frequent, base_log(counts, counts.count[number[frequent]])), (local, score))],
                ],
                [f.split()[0] for f in SUMS.split(", ")],
            )

    return texts.mapInArrow(run, SUMS)


def part_sums(counted: DataFrame, counts: Counts, weights: np.ndarray) -> DataFrame:
    """Sums over the words that were sent, for each document that has some in a part."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                pair, before, word = (from_planes(x, counts.width) for x in (r.pair, r.before, r.word))
                keys = np.cumsum(from_planes(r.keys, 8))
                row = np.repeat(np.arange(len(keys)), from_planes(r.repeats, 4))
                total = lambda values: np.bincount(row, weights=values, minlength=len(keys))
                rare = word * counts.frequent <= counts.total  # other words are known and in the base score already
                yield pd.DataFrame({
                    "key": keys, "n_known": total(rare & (word > 0)).astype(np.int64), "base_score": total(rare * base_log(counts, word)),
                    "score": total(log_probability(counts, weights, pair, before, word)),
                })

    sums = counted.select("keys", "repeats", "pair", "before", "word").mapInPandas(
        run, "key long, n_known long, base_score double, score double"
    )
    none = {"doc_id": "long", "held_out": "boolean"}
    return sums.select(
        "key", *[F.lit(None).cast(t).alias(c) for c, t in none.items()], F.lit(0).cast("long").alias("documents"),
        F.lit(0).cast("long").alias("n_tokens"), "n_known", "base_score", "score",
    )


def score_texts(docs: DataFrame, part_words: int = 500_000, turns: int = 2) -> DataFrame:
    """Log10 probability of every text under the mixture and under add-one word counts.

    Texts whose id has CRC-32 modulo 7 equal to 2 teach nothing (``held_out``).
    Words are in lower case (A-Z); each text ends with an end that counts as a
    word, so NULL and empty texts have one.  Repeated rows are scored alike.  An
    empty table gives an empty result; other columns are ignored.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    texts = text_words(docs)
    counts, parts, contexts = count_words(texts, part_words)
    # The words lie on disk twice while they are counted, so the parts take turns.
    counted = reduce(DataFrame.union, [
        saved(count_parts(send_words(texts, counts, parts, turn, turns), contexts.where(F.col("part") % turns == turn), counts, parts), "counted-words")
        for turn in range(turns)
    ])
    place = np.append(np.flatnonzero(counts.core[:-1] >= 0), len(counts.words))
    a, b = np.nonzero(counts.pairs * (counts.before(place) > 1)[:, None])
    core = histogram(counts, counts.pairs[a, b], counts.before(place[a]), counts.before(place[b]), counts.pairs[a, b])
    n = counts.by_count["n"].to_numpy(dtype=np.int64)
    alone = histogram(counts, np.ones(len(n)), np.zeros(len(n)), n, n * counts.by_count["count"].to_numpy(dtype=np.int64))
    spread = counted.select(F.explode(F.arrays_zip("code", "n")).alias("s")).groupBy("s.code").agg(F.sum("s.n").alias("n")).toPandas()
    seen = pd.concat([core, alone, spread]).groupby("code", as_index=False)["n"].sum()
    weights = learn_weights(seen, counts.distinct)
    sums = local_sums(texts, counts, weights).union(part_sums(counted, counts, weights))
    by_text = sums.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        *[F.sum(c).alias(c) for c in ("documents", "n_tokens", "n_known", "base_score", "score")],
    )
    # Rows that agree in id and text share a key: divide their sums and return each of them.
    each: list[Column] = [(F.col(c) / F.col("documents")).cast("long").alias(c) for c in ("n_tokens", "n_known")]
    return by_text.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("documents")))).select(
        "doc_id", "held_out", *each, F.lit(counts.total).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("documents")).alias(c) for c in ("base_score", "score")],
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(documents(spark, data_dir))
