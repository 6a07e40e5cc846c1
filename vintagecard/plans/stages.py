"""The stage DataFrames of a scorecard run over one data folder.

Each function declares its stage lazily from the delivered tables; Catalyst
prunes the raw columns each stage does not use and pushes filters into the
Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import features, labels, scorecard, typing
from vintagecard.operators.scorecard import Scorecard
from vintagecard.session import fresh_path, read_input, table_path
from vintagecard.sources.catalog import places_of, publish


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans of the folder (lazy)."""
    return typing.type_loans(read_input(spark, data_dir, "orig_records"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loan-month panel of the folder (lazy)."""
    return typing.type_performance(read_input(spark, data_dir, "perf_records"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome labels of every loan row (lazy)."""
    return labels.label_outcomes(loans(spark, data_dir), panel(spark, data_dir))


def model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table (lazy)."""
    ln = loans(spark, data_dir)
    return features.model_base(ln, labels.label_outcomes(ln, panel(spark, data_dir)))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training rows of the modelling table."""
    return labels.select_sample(features.prepare(model_base(spark, data_dir)), "train")


def spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's bin specification table."""
    return read_input(spark, data_dir, "score_spec")


def given_card(spark: SparkSession, data_dir: str) -> Scorecard:
    """The scorecard described by the folder's bin specification."""
    return scorecard.scorecard_from_spec(spec(spark, data_dir))


def scores(spark: SparkSession, data_dir: str, card: Scorecard | None = None) -> DataFrame:
    """The modelling table scored with ``card`` (default: the given scorecard)."""
    card = card or given_card(spark, data_dir)
    return scorecard.score_portfolio(model_base(spark, data_dir), card)


class Portfolio:
    """What the reports of one job share: the panel is labelled once, then read from files.

    With ``by_loan`` the outcomes of the loan rows are written first, and the
    modelling table is built from them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, by_loan: bool = False):
        self.spark, self.data_dir, self.by_loan = spark, data_dir, by_loan

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def card(self) -> Scorecard:
        return given_card(self.spark, self.data_dir)

    @cached_property
    def outcomes(self) -> DataFrame:
        lazy = outcomes(self.spark, self.data_dir)
        return self._written(lazy, "outcomes") if self.by_loan else lazy

    @cached_property
    def base(self) -> DataFrame:
        """The modelling table with the channel prepared."""
        table = features.model_base(loans(self.spark, self.data_dir), self.outcomes)
        return self._written(features.prepare(table), "model-base")

    @property
    def scores(self) -> DataFrame:
        """The modelling table scored with the given scorecard: a projection of the written rows."""
        return self.card.score(self.base)

    @property
    def train(self) -> DataFrame:
        return self.base.where(F.col("sample_role") == "train")


def store_model(spark: SparkSession, card: Scorecard, name: str) -> None:
    """Save a model document that later sessions find by name."""
    path = table_path(spark, name)
    scorecard.save_model(card, spark, path)
    publish(spark, {name: [path]})


def stored_model(spark: SparkSession, name: str) -> Scorecard:
    """The scorecard last stored under a name."""
    return scorecard.load_model(spark, *places_of(spark, name))
