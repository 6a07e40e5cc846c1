"""Near duplicates: a Jaccard join of word shingles along chosen paths.

A text is the set of its five-word shingles, and is represented by the minimum
of each of 128 hash functions over the set.  Two sets agree in each minimum
with a probability equal to their Jaccard similarity.  In every run, a node of
the search samples on average ``1 / similarity`` of these minima and sends each
set to one child per sampled value, so that similar sets are expected to stay
together once.  Nodes with few sets are compared at once, crowded ones are
split further.  Runs are repeated until the wanted recall.

Sets that the search brings together are then compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.arrays import mix, slices
from vintagecard.llm.graph import components
from vintagecard.llm.text import documents, finished, lower_ascii, matching_rows, only, saved, whole, word_hashes

MINIMA = 128
SHINGLE = 5
#: Odd multipliers and offsets of the hash functions, from a fixed seed.
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(words: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of some texts with words, joined, and where each text's begin.

    A text of fewer than five words has one shingle of all its words.
    """
    count = np.maximum(lengths - (SHINGLE - 1), 1)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    start = np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)
    end = np.repeat(begin + lengths, count)
    h = np.zeros(len(start), dtype=np.uint64)
    for k in range(SHINGLE):
        at = start + k
        h = mix(h + np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(k)))
    keys = np.sort(text << np.uint64(32) | h >> np.uint64(32))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    return keys.astype(np.uint32), np.flatnonzero(np.r_[True, np.diff(keys >> np.uint64(32)) > 0])


def minima_of(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over each set; a row per set."""
    out = np.empty((len(begin), MINIMA), dtype=np.uint32)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(shingles * FACTORS[k] + OFFSETS[k], begin)
    return out


def sampled(node: np.ndarray, similarity: float) -> np.ndarray:
    """Which minima each node samples: each with probability ``1 / (similarity * MINIMA)``."""
    draw = mix(node[:, None] * np.uint64(MINIMA) + np.arange(MINIMA, dtype=np.uint64))
    return (draw >> np.uint64(11)) / float(1 << 53) < 1 / (similarity * MINIMA)


def children(node: np.ndarray, minima: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Child nodes of sets: the row of each and the node it goes to."""
    row, k = np.nonzero(sampled(node, similarity))
    return row, mix(mix(node[row] + np.uint64(1)) ^ (np.uint64(MINIMA) * minima[row, k].astype(np.uint64) + k.astype(np.uint64)))


def runs_for(recall: float, depth: int) -> int:
    """Runs after which two sets of just the wanted similarity were met with that probability.

    They have one common child on average, so a run misses them at depth d with
    probability exp(p - 1), p being the miss at depth d - 1.
    """
    miss = 0.0
    for _ in range(depth):
        miss = math.exp(miss - 1)
    return math.ceil(math.log(1 - recall) / math.log(miss))


def describe(docs: DataFrame, similarity: float, runs: int) -> DataFrame:
    """Shingle set, minima and first search nodes of every document with words."""
    roots = mix(np.arange(1, runs + 1, dtype=np.uint64))
    run_of, sampled_minimum = np.nonzero(sampled(roots, similarity))
    seeds = mix(roots[run_of] + np.uint64(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, 1 << 17) for b in batches):
            column = batch.column("words")
            offsets = column.offsets.to_numpy().astype(np.int64)
            words = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
            shingles, begin = shingle_sets(words, offsets[:-1], np.diff(offsets))
            sizes = np.diff(np.r_[begin, len(shingles)])
            minima = minima_of(shingles, begin)
            set_id = (np.add.reduceat(mix(shingles.astype(np.uint64) + np.uint64(7)), begin) + sizes.astype(np.uint64)).view(np.int64)
            value = np.uint64(MINIMA) * minima[:, sampled_minimum].astype(np.uint64) + sampled_minimum.astype(np.uint64)
            nodes = mix(seeds ^ value).view(np.int64)
            ends = np.r_[begin, len(shingles)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(set_id),
                    pa.array([shingles[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.array([m.tobytes() for m in minima.astype(np.uint16)], pa.binary()),
                    pa.array(list(nodes), pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "set_id", "shingles", "minima", "nodes"],
            )

    schema = "doc_id long, text_hash long, set_id long, shingles binary, minima binary, nodes array<long>"
    return docs.where(F.size("words") > 0).mapInArrow(run, schema)


def split_crowded(crowded: DataFrame, similarity: float) -> DataFrame:
    """Send the sets of crowded nodes to their children: (node, set_id)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                minima = np.frombuffer(b"".join(batch["minima"]), dtype=np.uint16).reshape(-1, MINIMA)
                row, node = children(batch["node"].to_numpy().view(np.uint64), minima, similarity)
                yield pd.DataFrame({"node": node.view(np.int64), "set_id": batch["set_id"].to_numpy()[row]})

    return crowded.select("node", "set_id", "minima").mapInPandas(run, "node long, set_id long")


def link_to_leaders(members: DataFrame, cover: float, link: float) -> DataFrame:
    """Compare the sets of each (node, part) with its leaders: edges (a, b), and the leaders.

    A set that no leader covers becomes a leader.  A set belongs with every
    leader that it agrees with in a share ``link`` of the minima, and so brings
    these leaders together.  Two similar sets then end up together, by the
    triangle inequality of Jaccard distance.  A part gives at most two edges per
    set, however similar its sets are.  A row with a = b tells a leader.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, leaders, ids, root, used = None, np.empty((16, MINIMA), dtype=np.uint16), [], np.empty(0, dtype=np.int64), 0
        for batch in batches:
            out = []
            minima = np.frombuffer(b"".join(batch["minima"]), dtype=np.uint16).reshape(-1, MINIMA)
            for node, part, set_id, own in zip(batch["node"], batch["part"], batch["set_id"], minima):
                if (node, part) != at:
                    at, ids, root, used = (node, part), [], np.empty(0, dtype=np.int64), 0
                agree = (leaders[:used] == own).mean(axis=1) if used else np.empty(0)
                near = np.unique(root[agree >= link])
                out += [(node, x, ids[near[0]]) for x in ([set_id, *(ids[r] for r in near[1:])] if len(near) else [])]
                if len(near) > 1:
                    root[np.isin(root, near)] = near[0]
                if not used or agree.max() < cover:
                    if used == len(leaders):
                        leaders = np.concatenate([leaders, np.empty_like(leaders)])
                    leaders[used] = own
                    root = np.append(root, near[0] if len(near) else used)
                    used += 1
                    ids.append(set_id)
                    out.append((node, set_id, set_id))
            yield pd.DataFrame(out, columns=["node", "a", "b"]).astype("int64")

    return (
        members.select("node", "part", "set_id", "minima")
        .repartition("node", "part").sortWithinPartitions("node", "part", "set_id")
        .mapInPandas(run, "node long, a long, b long")
    )


def pairs_of_blocks(leaders: DataFrame, block: int) -> DataFrame:
    """Deal the leaders of each node to blocks; each pair of blocks is a part, so any two leaders meet."""
    sized = leaders.join(leaders.groupBy("node").agg(F.ceil(F.count("*") / block).alias("blocks")), "node")
    met = sized.withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    return met.where("own != other OR blocks = 1").select("node", "set_id", part.alias("part"))


def search(sets: DataFrame, similarity: float, depth: int, crowd: int) -> DataFrame:
    """Edges (a, b) that connect all sets that may be similar, and some that aren't."""
    minima = sets.select("set_id", "minima")
    members = sets.select(F.explode("nodes").alias("node"), "set_id")
    buckets = None
    for level in range(1, depth + 1):
        members = saved(members, "search-nodes")
        sizes = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        shared = saved(members.join(sizes, "node"), "search-shared")
        ready = shared if level == depth else shared.where(F.col("size") <= crowd)
        buckets = ready if buckets is None else buckets.union(ready)
        if level < depth:
            members = split_crowded(shared.where(F.col("size") > crowd).join(minima, "set_id"), similarity)
    # A node that stays crowded is dealt to parts; their leaders are compared afterwards, in parts as well.
    parts = F.ceil(F.col("size") / (4 * crowd))
    dealt = buckets.withColumn("part", F.pmod(F.xxhash64("set_id"), parts)).join(minima, "set_id")
    noise = 0.10  # more than twice the standard error of an agreement of 128 minima
    cover = 0.85
    linked = saved(link_to_leaders(dealt, cover, similarity - (1 - cover) - noise), "search-links")
    split = buckets.where(parts > 1).select("node").distinct()
    leaders = linked.where("a = b").join(split, "node", "left_semi").select("node", F.col("a").alias("set_id"))
    across = pairs_of_blocks(leaders, 2 * crowd).join(minima, "set_id")
    # Leaders of two similar sets are up to two covers further apart, and one more if another leader covers one of them.
    return linked.union(link_to_leaders(across, cover, similarity - 3 * (1 - cover) - noise)).select("a", "b")


def verify(groups: DataFrame, similarity: float, block: int = 1000) -> DataFrame:
    """Compare the whole sets of each group: (a, b, links).

    Groups larger than ``block`` are dealt to blocks, and each pair of blocks is
    one task's work.  ``links`` are the similar sets of a found there, b is the
    least set that a is connected to.
    """
    sized = groups.join(groups.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "group")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = sized.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def run(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        i, j = key[1], key[2]
        table = table.sort_values("set_id")
        own, ids = table["own"].to_numpy(), table["set_id"].to_numpy()
        arrays = [np.frombuffer(s, dtype=np.uint32) for s in table["shingles"]]
        sizes = np.array([len(a) for a in arrays])
        begin = np.cumsum(sizes) - sizes
        terms, place = np.unique(np.concatenate(arrays), return_inverse=True)
        root, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        mark = np.zeros(len(terms), dtype=np.int32)
        for x in np.flatnonzero(own == i):
            mine = place[begin[x] : begin[x] + sizes[x]]
            mark[mine] = 1
            common = np.add.reduceat(mark[place], begin)
            mark[mine] = 0
            near = common >= similarity * (sizes[x] + sizes - common) - 1e-9
            near &= own == j
            near[x] = False
            links[x] += near.sum()
            if i != j:
                links[near] += 1
            joined = np.unique(root[np.r_[x, np.flatnonzero(near)]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return pd.DataFrame({"a": ids, "b": ids[root], "links": links})

    return (
        pairs.select("group", "i", "j", "own", "set_id", "shingles")
        .groupBy("group", "i", "j").applyInPandas(run, "a long, b long, links long")
    )


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999, depth: int = 3, crowd: int = 500
) -> DataFrame:
    """The class of similar texts that each document belongs to.

    Texts are similar when the Jaccard similarity of their five-word shingles,
    A-Z in lower case, reaches ``similarity``; classes are the connected
    components.  Every document gives a row: doc_id, class_id (least doc_id of
    the class), copy_of (least doc_id with the same shingles), n_links (other
    shingle sets that are similar) and text_hash.  Documents without words, NULL
    texts among them, form a class each.  Repeated rows are copies.  An empty
    table gives an empty result; other columns are ignored.
    """
    return finished(lambda: classify(docs, similarity, recall, depth, crowd), "near-duplicates")


def classify(docs: DataFrame, similarity: float, recall: float, depth: int, crowd: int) -> DataFrame:
    """The rows that ``find_near_duplicates`` returns, from stage tables of their own."""
    rows = only(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(whole(F.col("text"))).alias("text_hash"),
        word_hashes(lower_ascii(whole(F.col("text")))).alias("words"),
    )
    described = saved(describe(rows, similarity, runs_for(recall, depth)), "shingle-sets")
    sets = saved(described.select("set_id", "minima", "nodes").dropDuplicates(["set_id"]), "distinct-sets")
    maybe = components(search(sets, similarity, depth, crowd), "maybe-similar")
    groups = maybe.select(F.col("a").alias("set_id"), F.col("b").alias("group"))
    groups = groups.union(groups.select(F.col("group").alias("set_id"), "group").distinct())
    # Both sides are dealt out by set at every size; a broadcast would only help small inputs.
    shingles = described.select("set_id", "shingles").join(groups.hint("merge"), "set_id").dropDuplicates(["set_id"])
    checked = saved(verify(saved(shingles, "groups"), similarity), "verified")
    links = checked.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    classes = components(checked.select("a", "b"), "classes").select(F.col("a").alias("set_id"), F.col("b").alias("class"))
    named = (
        described.groupBy("set_id").agg(F.min("doc_id").alias("copy_of"))
        .join(links, "set_id", "left").join(classes, "set_id", "left")
        .withColumn("class", F.coalesce("class", "set_id"))
    )
    named = saved(named, "named-sets")
    least = named.groupBy("class").agg(F.min("copy_of").alias("class_id"))
    found = named.join(least, "class").select("set_id", "class_id", "copy_of", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    with_words = described.select("doc_id", "text_hash", "set_id").join(found, "set_id")
    columns = ["doc_id", "class_id", "copy_of", "n_links", "text_hash"]
    without = rows.where(F.size("words") == 0).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("copy_of"), F.lit(0).cast("long").alias("n_links"), "text_hash"
    )
    return with_words.select(*columns).union(without)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with its columns as they came.

    The document with the least id stays, and the lower text hash where ids are
    repeated.  Rows that agree in id and text are one document.
    """
    found = find_near_duplicates(docs)
    has_id = found.where(F.col("doc_id").isNotNull())
    stay = has_id.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("stays")).select("stays.*")
    # Classes in which no document has an id: one per text.
    nameless = found.where(F.col("class_id").isNull()).select("doc_id", "text_hash").distinct()
    stay = stay.union(nameless).select("doc_id", F.col("text_hash").alias("own"))
    return matching_rows(docs, stay, lambda doc: F.xxhash64(whole(doc.getField("text"))), once=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return find_near_duplicates(documents(spark, data_dir))
