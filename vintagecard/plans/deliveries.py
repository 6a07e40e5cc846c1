"""Deliveries of text lines: a load that takes all files or none, and merges into the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import typing
from vintagecard.plans import loading, stages
from vintagecard.session import cut_lineage, read_input
from vintagecard.sources import feed
from vintagecard.sources.catalog import publish
from vintagecard.sources.tables import save_table, write_table

KEY = ["loan_id", "period_month"]


def load_strictly(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Store a delivery as the loan and panel tables, unless any of its lines is malformed.

    Returns a row per file: its malformed lines, whether it was loaded, held
    back or has a bad layout, and the records stored from it.
    """
    files = cut_lineage(feed.check_layout(lines))  # one row per file
    complete = files.where(~F.col("ok")).isEmpty()
    if complete:
        records, _ = feed.parse_feed_lines(lines)
        panel = loading.write_panel_files(spark, typing.type_performance(feed.records_table(records, "perf")))
        loans = write_table(spark, typing.type_loans(feed.records_table(records, "orig")), "loans", loading.LOAN_ORDER)
        publish(spark, {"performance": [panel], "loans": [loans]})  # both tables change or neither does
    status = F.lit("loaded") if complete else F.when(F.col("ok"), "held back").otherwise("bad layout")
    return files.select(
        "file_name", "bad_lines", status.alias("status"), (F.col("rows") if complete else F.lit(0).cast("bigint")).alias("loaded_rows")
    )


def load_feed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's delivered lines only if every file has the right layout."""
    return load_strictly(spark, read_input(spark, data_dir, "feed_lines"))


def merge_delivery(spark: SparkSession, panel: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace or add the loan months of a delivery: the merged panel, and what each month became.

    Of several lines for one loan month, the last line counts.  Rows of other
    loan months stay as they are.  Malformed lines go to a quarantine table.
    """
    records, quarantine = feed.parse_feed_lines(lines)
    save_table(spark, quarantine, "quarantine")
    fields = [F.get("fields", i).alias(n) for i, n in enumerate(feed.PERF_FIELDS)]
    raw = records.where(F.col("kind") == "perf").select("line_no", "file_name", *fields)
    latest = (
        typing.type_performance(raw, "line_no", "file_name").groupBy(*KEY)
        .agg(
            F.max_by(F.struct(*[c for c in typing.PANEL_COLUMNS if c not in KEY]), F.struct("line_no", "file_name")).alias("row"),
            F.count("*").alias("versions"),
        )
        .select(*KEY, "row.*", "versions")
    )
    latest = save_table(spark, latest, "delivered_months")
    known = panel.select(*KEY).join(latest.select(*KEY), KEY, "left_semi").distinct().withColumn("known", F.lit(True))
    others = panel.join(latest.select(*KEY), KEY, "left_anti").select(*typing.PANEL_COLUMNS)
    merged = loading.write_panel(spark, others.unionByName(latest.select(*typing.PANEL_COLUMNS)))
    action = F.when(F.col("known"), "replaced").otherwise("inserted")
    return merged, latest.join(known, KEY, "left").withColumn("action", action)


def merge_panel_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered performance lines into the panel: each delivered loan month with its values."""
    _, changes = merge_delivery(spark, stages.panel(spark, data_dir), read_input(spark, data_dir, "feed_lines"))
    return changes.select(
        *KEY, "current_upb", "dq_status_raw", "dq_months", "loan_age", "zero_balance_code", "servicer_name", "versions", "action"
    )
