"""Quarterly refresh of the stored portfolio: panel, outcomes and scores.

A refresh knows the stored tables and the model by name only, and gets the new
loan months.  These become a further part of the stored panel; earlier months
are neither written nor read again, as the outcome events of each loan are
stored too and only those of the new months are added.  Loans, events and
outcomes are stored in equal buckets by loan, so joining them needs no shuffle.
All tables switch to their new versions in one step, so
a refresh that fails midway changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import features, labels
from vintagecard.operators.features import TARGET
from vintagecard.operators.scorecard import Scorecard
from vintagecard.operators.typing import PANEL_COLUMNS
from vintagecard.plans import loading, stages
from vintagecard.sources.catalog import places_of, publish, stored_table
from vintagecard.sources.tables import buckets_of, read_bucketed, write_bucketed, write_table

BY_ROLE = ["sample_role", "orig_year"]
MODEL = "portfolio_model"


def panel_of(spark: SparkSession, places: list[str], schema) -> DataFrame:
    """The parts of a stored panel as one table."""
    return reduce(DataFrame.union, [spark.read.schema(schema).parquet(place).select(*PANEL_COLUMNS) for place in places])


def store_portfolio(spark: SparkSession, loans: DataFrame, panel: DataFrame, as_of: DataFrame, card: Scorecard) -> None:
    """Store loans, panel, outcomes as judged in the month ``as_of`` (one row) and the scorecard, each under its name."""
    stages.store_model(spark, card, MODEL)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = {
        "loans": [write_bucketed(spark, loans, "loans", "loan_id", buckets)],
        "performance": [loading.write_panel_files(spark, panel)],
    }
    events = labels.window_events(panel_of(spark, places["performance"], panel.schema))
    publish(spark, places | label(spark, places["loans"][0], events, as_of))


def label(spark: SparkSession, loans: str, events: DataFrame, as_of: DataFrame) -> dict[str, list[str]]:
    """Write the events and outcomes of the loans stored at a place, in the same buckets; returns their places."""
    stored = write_bucketed(spark, events, "loan_events", *buckets_of(loans))
    outcomes = labels.label_from_events(read_bucketed(spark, loans), read_bucketed(spark, stored), as_of)
    return {"loan_events": [stored], "loan_outcomes": [write_bucketed(spark, outcomes, "loan_outcomes", *buckets_of(loans))]}


def changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loans whose role or target differs between two labellings.

    Rows of one loan differ at most in their first payment date, so loan id and
    that date tell which rows belong together.
    """
    old = before.select(
        F.col("loan_id").alias("_id"), F.col("first_payment_date").alias("_first"),
        F.col("sample_role").alias("role_before"), F.col(TARGET).alias("target_before"),
    ).distinct()
    new = after.select("loan_id", "first_payment_date", "sample_role", TARGET, "months_to_default").distinct()
    same_loan = (F.col("loan_id") == F.col("_id")) & F.col("first_payment_date").eqNullSafe(F.col("_first"))
    unchanged = F.col("sample_role").eqNullSafe(F.col("role_before")) & F.col(TARGET).eqNullSafe(F.col("target_before"))
    return new.join(old, same_loan).where(~unchanged).drop("_id", "_first")


def refresh(spark: SparkSession, months: DataFrame) -> DataFrame:
    """Bring the stored portfolio up to date with new typed loan months.

    Returns a row for each loan row whose role or target changed, with its new
    score.  The stored model scores; nothing is fitted.
    """
    before, card = stored_table(spark, "loan_outcomes"), stages.stored_model(spark, MODEL)
    places = {"performance": [*places_of(spark, "performance"), loading.write_panel_files(spark, months)]}
    new_months = panel_of(spark, places["performance"][-1:], months.schema)
    known = read_bucketed(spark, *places_of(spark, "loan_events"))
    events = labels.merge_events(known, labels.window_events(new_months))
    # Months are folders of the stored panel, so the latest one is found without reading rows.
    as_of = labels.as_of_month(panel_of(spark, places["performance"], months.schema))
    places |= label(spark, *places_of(spark, "loans"), events, as_of)
    loans, outcomes = read_bucketed(spark, *places_of(spark, "loans")), read_bucketed(spark, *places["loan_outcomes"])
    scores = card.score(features.prepare(features.model_base(loans, outcomes)))
    places["scores"] = [write_table(spark, scores, "scores", BY_ROLE)]
    publish(spark, places)

    changed = changed_labels(before, outcomes).withColumnsRenamed({"loan_id": "_id", "first_payment_date": "_first"})
    same_loan = (F.col("loan_id") == F.col("_id")) & F.col("first_payment_date").eqNullSafe(F.col("_first"))
    rows = features.prepare(features.loan_features(loans, "first_payment_date")).join(changed, same_loan)
    columns = ["loan_id", "orig_year", "role_before", "target_before", "sample_role", TARGET, "months_to_default"]
    return card.score(rows, columns).select(*columns, "score", "pd")


def quarterly_refresh(spark: SparkSession, data_dir: str, months_back: int = 3) -> DataFrame:
    """Replay the last quarter: store the portfolio as it stood before it, then refresh it with the quarter's months."""
    loans, panel = stages.loans(spark, data_dir), stages.panel(spark, data_dir)
    cut = labels.as_of_month(panel).select(F.add_months("as_of_month", -months_back).alias("as_of_month"))
    month = cut.first()["as_of_month"]
    store_portfolio(spark, loans, panel.where(F.col("period_month") <= F.lit(month)), cut, stages.given_card(spark, data_dir))
    return refresh(spark, panel.where(F.col("period_month") > F.lit(month)))
