"""Reports on the running portfolio over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagecard.operators import calibration, features, histories, portfolio, typing
from vintagecard.plans import stages
from vintagecard.plans.scoring import calibrated
from vintagecard.plans.stages import Portfolio
from vintagecard.session import read_input


def monthly_portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, exits and prepayment speed of the whole portfolio per month."""
    return portfolio.monthly_report(stages.panel(spark, data_dir))


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss on active loans whose outcome isn't known yet."""
    severity = histories.loss_severity(typing.type_terminations(read_input(spark, data_dir, "perf_records")))
    return portfolio.expected_loss(calibrated(Portfolio(spark, data_dir)), stages.panel(spark, data_dir), severity)


def seller_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers whose loans default more often than their scores and years explain."""
    card = stages.given_card(spark, data_dir)
    loans, outcomes = features.loan_features(stages.loans(spark, data_dir), "seller_name"), stages.outcomes(spark, data_dir)
    rows = features.prepare(loans.join(outcomes.select("loan_id", features.TARGET), "loan_id"))
    scores = card.score(rows, ["loan_id", "orig_year", features.TARGET, "seller_name"])
    pd_pit = calibration.pit_pd(scores["pd"], card.calib_a, card.calib_b)
    return portfolio.seller_watchlist(scores.withColumn("pd_pit", pd_pit))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that cost each scored loan the most points."""
    shared = Portfolio(spark, data_dir)
    return portfolio.score_reasons(shared.scores, shared.card)
