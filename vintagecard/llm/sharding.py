"""Balanced shards by vector bin packing.

Every group of equal texts has a size in three dimensions: bytes, words and
rows.  Large groups are placed one by one, in descending order; small ones are
first gathered into bundles by hash.  Each goes to the shard where the dot
product of its size with the shard's residual capacity is highest.  The number
of large groups and of bundles is bounded by the number of shards, not by the
data, so the plan that the driver makes is always small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, only, saved, whole, words

ROW_BYTES = 8


def place(sizes: np.ndarray, shards: int, weights: tuple[float, float, float]) -> np.ndarray:
    """Shard of each unit: the highest dot product of its size with residual capacity.

    ``sizes`` has a row per unit, in placing order.  Capacities are equal
    shares of the totals.  A shard without room for the unit's bytes is taken
    only when none has room; ties go to the lowest shard.
    """
    total = np.maximum(sizes.sum(axis=0), 1e-9)
    need = sizes / total * shards * np.array(weights)
    share = sizes / total * shards
    left = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), dtype=np.int32)
    for i in range(len(sizes)):
        score = left @ need[i]
        room = left[:, 0] >= share[i, 0]
        if room.any():
            score = np.where(room, score, -np.inf)
        else:
            score = left[:, 0]
        out[i] = int(score.argmax())
        left[out[i]] -= share[i]
    return out


def plan_slots(counts: pd.DataFrame, shards: int, weights: tuple[float, float, float]) -> pd.DataFrame:
    """Place every (unit, part), largest first, and give each of its slices its first slot."""
    sizes = counts.groupby(["unit", "part"], as_index=False)[["bytes", "words", "rows"]].sum()
    sizes = sizes.sort_values(["bytes", "unit", "part"], ascending=[False, True, True])
    sizes["shard"] = place(sizes[["bytes", "words", "rows"]].to_numpy(dtype=float), shards, weights)
    plan = counts.merge(sizes[["unit", "part", "shard"]], on=["unit", "part"])
    plan = plan.sort_values(["shard", "unit", "part", "slice"])
    plan["first_slot"] = plan.groupby("shard")["rows"].cumsum() - plan["rows"]
    return plan


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    bundles_per_shard: int = 500,
    whole_share: float = 0.25,
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
) -> DataFrame:
    """Shard and slot of every document, with near-equal bytes per shard.

    A document's size is the UTF-8 length of its text plus 8 (NULL: 8).  Equal
    texts stay in one shard unless their group exceeds ``whole_share`` of a
    shard; such a group is split into parts of about that size.  ``weights``
    rate bytes, words and rows.  Slots number the rows of a shard from 0
    without gaps.  Repeated rows are documents of their own.
    """
    text = whole(F.col("text"))
    rows = saved(
        only(docs, "doc_id", "text").select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.size(words(F.col("text"))).cast("long").alias("words"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    part_bytes = max(total * whole_share / shards, 1.0)
    bundles = shards * bundles_per_shard
    slice_bytes = max(total / bundles, 1.0)
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    # Fewer than ``bundles`` groups can be larger than a slice, so this table is small.
    large = groups.where(F.col("bytes") > slice_bytes).select(
        "group",
        F.ceil(F.col("bytes") / slice_bytes).cast("long").alias("slices"),
        F.ceil(F.col("bytes") / part_bytes).cast("long").alias("parts"),
    )
    in_slice = F.pmod(F.xxhash64("row"), F.col("slices"))
    sliced = rows.join(F.broadcast(large), "group", "left").select(
        *rows.columns,
        F.coalesce(F.floor(in_slice * F.col("parts") / F.col("slices")), F.lit(-1)).cast("long").alias("part"),
        F.coalesce(in_slice, F.lit(-1)).cast("long").alias("slice"),
        F.when(F.col("slices").isNull(), F.pmod(F.xxhash64("group"), F.lit(bundles)))
        .otherwise(F.col("group")).alias("unit"),
    )
    key = ["unit", "part", "slice"]
    counts = sliced.groupBy(*key).agg(
        F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")
    ).toPandas()
    plan = plan_slots(counts, shards, weights)
    table = docs.sparkSession.createDataFrame(
        list(zip(*[plan[c].tolist() for c in [*key, "shard", "first_slot"]])),
        "unit long, part long, slice long, shard int, first_slot long",
    )
    return (
        sliced.withColumn("nth", F.row_number().over(Window.partitionBy(*key).orderBy("row")))
        .join(F.broadcast(table), key)
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("first_slot") + F.col("nth") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"), "words",
        )
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return assign_shards(documents(spark, data_dir))
