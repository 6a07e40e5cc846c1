"""Exact duplicates by a tree merge of sorted digest runs.

Documents are dealt to a fixed number of runs by a hash of their id.  A run
holds one entry per distinct text: digest, the row that stays so far, and how
many rows it stands for.  In each round ``fan`` neighbouring runs merge into
one, so a text with millions of copies shrinks to one entry per run at once
and is never gathered in one task.  The runs of a round are spread over tasks
by digest; no round has a single last task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, lower_ascii, matching_rows, only, saved, whole

#: A text is identified by its SHA-256, and verified by a second hash and its length.
IDENTITY = ["text_sha256", "check", "n_bytes"]


def digest_rows(docs: DataFrame, runs: int) -> DataFrame:
    """One narrow row per document: identity of its text, a row number, its run."""
    text = lower_ascii(whole(F.col("text")))
    return docs.select(
        "doc_id",
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.xxhash64(text).alias("check"),
        F.octet_length(text).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("run", F.pmod(F.xxhash64("doc_id", "row"), F.lit(runs)).cast("int"))


def merge_runs(entries: DataFrame, runs: int, fan: int) -> DataFrame:
    """Merge the runs in rounds until one run, spread over tasks by digest, is left."""
    while runs > 1:
        runs = -(-runs // fan)
        entries = (
            entries.withColumn("run", F.floor(F.col("run") / fan).cast("int"))
            .groupBy(*IDENTITY, "run")
            .agg(F.max("stays").alias("stays"), F.sum("group_size").alias("group_size"))
        )
    return entries.drop("run")


def find_duplicates(docs: DataFrame, runs: int = 64, fan: int = 8, keep: str = "largest") -> DataFrame:
    """Which documents have equal texts, and which row of each group stays.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts
    as the empty text.  The row with the largest (or smallest) ``doc_id`` stays;
    among rows that share that id exactly one stays.  A NULL id ranks lowest
    for ``largest`` and highest for ``smallest``.  Every input row gives one
    row: doc_id, keep_id, group_size, kept, text_sha256, n_bytes.  An empty
    table gives an empty result; other columns are ignored.
    """
    rank = F.col("doc_id") if keep == "largest" else -F.col("doc_id")
    rows = saved(digest_rows(only(docs, "doc_id", "text"), runs), "digests")
    entry = F.struct(rank.alias("rank"), F.col("row"), F.col("doc_id"))
    first = rows.groupBy(*IDENTITY, "run").agg(F.max(entry).alias("stays"), F.count("*").alias("group_size"))
    merged = merge_runs(first, runs, fan)
    # Back down the tree: an entry per text and run, so that a hot text stays split by run.
    per_run = first.select(*IDENTITY, "run").join(merged, IDENTITY)
    return rows.join(per_run, [*IDENTITY, "run"]).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
        F.col("n_bytes").cast("long").alias("n_bytes"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without exact duplicates, all columns as they came.

    Rows that agree in both id and text are one document; one of them stays.
    """
    stay = find_duplicates(docs).where("kept").select("doc_id", F.col("text_sha256").alias("own"))
    return matching_rows(docs, stay, lambda doc: F.sha2(lower_ascii(whole(doc.getField("text"))).cast("binary"), 256), once=True)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the duplicate group of its text; the largest id stays."""
    return find_duplicates(documents(spark, data_dir))
