"""Payment history reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagecard.operators import histories, labels, typing
from vintagecard.plans import stages
from vintagecard.session import read_input


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transitions between delinquency states per origination year."""
    return histories.roll_rates(stages.panel(spark, data_dir))


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of seriously late loans that are current again within a year."""
    return histories.cure_rates(stages.panel(spark, data_dir))


def loss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net loss over defaulted balance per origination year and credit event."""
    return histories.loss_severity(typing.type_terminations(read_input(spark, data_dir, "perf_records")))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default rate of each vintage by loan age."""
    return labels.vintage_default_curves(stages.outcomes(spark, data_dir))
