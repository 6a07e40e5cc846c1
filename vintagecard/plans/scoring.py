"""Jobs of a given scorecard: WoE analysis, fit checks, scoring, validation,
calibration and monitoring, each over one data folder.

The scorecard comes from the folder's bin specification table; the scored
portfolio is written once per job and read back, so every report below it
starts from a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import calibration, features, logit, scorecard, validation, woe
from vintagecard.operators.features import TARGET
from vintagecard.operators.scorecard import Scorecard
from vintagecard.plans import stages
from vintagecard.plans.stages import Portfolio
from vintagecard.session import cut_lineage, table_path
from vintagecard.sources.catalog import places_of
from vintagecard.sources.tables import save_table


# -- WoE analysis of the given scorecard --------------------------------------------
def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE and IV per bin of the given scorecard on the training loans."""
    return woe.woe_table(stages.train_rows(spark, data_dir), stages.given_card(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV per feature of the given scorecard with its strength label."""
    card = stages.given_card(spark, data_dir)
    table = woe.woe_table(stages.train_rows(spark, data_dir), card)
    return woe.information_value(table, woe.kinds_of(stages.spec(spark, data_dir)))


def feature_stability_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median yearly CSI of each scorecard feature within the training sample."""
    return woe.stability_screen(stages.train_rows(spark, data_dir), stages.given_card(spark, data_dir))


def _train_woe(spark: SparkSession, data_dir: str, card: Scorecard) -> tuple[DataFrame, DataFrame]:
    """WoE table of the labelled training rows, and these rows with each feature as the WoE of its bin.

    The training rows are checkpointed once, so the panel is labelled once
    however often both results are used.
    """
    train = stages.train_rows(spark, data_dir).where(F.col(TARGET).isNotNull())
    train = cut_lineage(train.select("orig_year", TARGET, *card.names))
    table = woe.woe_table(train, card)
    return table, woe.woe_frame(train, card, table).select(TARGET, *card.names)


def woe_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson| between every pair of training WoE columns."""
    card = stages.given_card(spark, data_dir)
    return woe.woe_correlation(_train_woe(spark, data_dir, card)[1], card.names)


def correlation_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy pruning of correlated features in descending IV order."""
    card = stages.given_card(spark, data_dir)
    table, train = _train_woe(spark, data_dir, card)
    iv = woe.information_value(table, woe.kinds_of(stages.spec(spark, data_dir)))
    corr = woe.woe_correlation(train, card.names)
    return woe.correlation_prune(iv, corr, card.names)


def _patterns(train: DataFrame, card: Scorecard) -> DataFrame:
    """Distinct WoE patterns of the training rows with counts, checkpointed.

    The pattern table is bounded by the product of the bin counts, stays
    distributed, and is reused by every Newton step.
    """
    return cut_lineage(logit.group_patterns(train, card.names, TARGET))


def fit_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic fit of the target on the training WoE columns (NULL for aliased terms)."""
    card = stages.given_card(spark, data_dir)
    fit = logit.fit_grouped_logit(_patterns(_train_woe(spark, data_dir, card)[1], card), card.names, drop_aliased=True)
    return fit.to_frame(spark)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of each training WoE column against the others."""
    card = stages.given_card(spark, data_dir)
    _, _, cov = logit.weighted_moments(_patterns(_train_woe(spark, data_dir, card)[1], card), card.names)
    v = logit.vif_from_cov(cov, card.names)
    return spark.createDataFrame([(f, float(v[f])) for f in card.names], "feature string, vif double")


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with IV and VIF attached; written as the coefficient table."""
    card = stages.given_card(spark, data_dir)
    table, train = _train_woe(spark, data_dir, card)
    patterns = _patterns(train, card)
    fit = logit.fit_grouped_logit(patterns, card.names, drop_aliased=True)
    _, _, cov = logit.weighted_moments(patterns, card.names)
    v = logit.vif_from_cov(cov, card.names)
    vifs = spark.createDataFrame([(f, float(v[f])) for f in card.names], "feature string, vif double")
    iv = woe.information_value(table, woe.kinds_of(stages.spec(spark, data_dir)))
    out = (
        fit.to_frame(spark)
        .join(F.broadcast(iv.select(F.col("feature").alias("term"), "iv")), "term", "left")
        .join(F.broadcast(vifs.withColumnRenamed("feature", "term")), "term", "left")
        .select("term", "coef", "std_err", "z", "p_value", "iv", "vif")
    )
    return save_table(spark, out, "model_coefficients")


# -- points and scoring -------------------------------------------------------------
def scale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per bin of the given scorecard, written as the points table."""
    return save_table(spark, scorecard.scale_points(stages.spec(spark, data_dir)), "scorecard_points")


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row scored with the given scorecard; written as ``scores``."""
    return save_table(spark, stages.scores(spark, data_dir), "scores", ["sample_role", "orig_year"])


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored portfolio, from a modelling table that is written once for the job."""
    return Portfolio(spark, data_dir).scores


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and median score of the scored portfolio."""
    return scorecard.score_summary(stages.scores(spark, data_dir))


def export_model_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the scorecard as a JSON model document, reload it and check it.

    The check scores the portfolio with the original and the reloaded model
    in one projection and fails if any row differs.
    """
    card = stages.given_card(spark, data_dir)
    stages.store_model(spark, card, "model_document")
    reloaded = stages.stored_model(spark, "model_document")
    base = features.prepare(stages.model_base(spark, data_dir))
    if card.disagreements(reloaded, base):
        raise RuntimeError("reloaded model document scores differently from the original")
    return spark.read.schema(scorecard.DOCUMENT_SCHEMA).json(places_of(spark, "model_document"))


# -- validation ---------------------------------------------------------------------
def discrimination_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrimination per role and per year; written as the metrics table."""
    return save_table(spark, validation.discrimination_metrics(scored(spark, data_dir)), "validation_metrics")


def challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard against both bureau scores, on the same loans of each sample role."""
    return validation.challenger_comparison(scored(spark, data_dir))


def assign_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored loan with its train-decile band and score range."""
    return validation.assign_score_bands(scored(spark, data_dir))


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role and band: volumes, bad rate and share of role; written."""
    banded = validation.with_bands(scored(spark, data_dir))
    return save_table(spark, validation.score_bands(banded), "score_bands")


def band_bad_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band x role matrix of bad rates."""
    banded = validation.with_bands(scored(spark, data_dir))
    return validation.band_bad_rate_matrix(validation.score_bands(banded))


def psi_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-band PSI of each vintage against training; written."""
    banded = validation.with_bands(scored(spark, data_dir))
    return save_table(spark, validation.psi_by_vintage(banded), "psi_by_vintage")


def csi_of(portfolio: Portfolio) -> DataFrame:
    return validation.csi_by_vintage(portfolio.scores, portfolio.card.names)


def csi_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-mix CSI of each feature per vintage against training; written."""
    return save_table(spark, csi_of(Portfolio(spark, data_dir)), "csi_by_vintage")


def top_csi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest feature-by-vintage CSI values."""
    return validation.top_shifts(csi_of(Portfolio(spark, data_dir)))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation summary, also written as a JSON document."""
    card = stages.given_card(spark, data_dir)
    s = scored(spark, data_dir)
    metrics = validation.discrimination_metrics(s)
    psi = validation.psi_by_vintage(validation.with_bands(s))
    out = validation.validation_summary(s, metrics, psi, card.names)
    path = table_path(spark, "validation_summary")
    out.coalesce(1).write.mode("overwrite").json(path)
    return out


# -- calibration --------------------------------------------------------------------
def calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (a, b) on the out-of-time sample and store them in the model document."""
    fit = calibration.calibration_fit(scored(spark, data_dir))
    row = fit.first()
    card = stages.given_card(spark, data_dir).with_calibration(row["a"], row["b"])
    stages.store_model(spark, card, "model_document")
    return fit


def calibrated(portfolio: Portfolio) -> DataFrame:
    """The scored portfolio with its point-in-time PD from the given calibration terms."""
    return calibration.apply_calibration(portfolio.scores, portfolio.card.calib_a, portfolio.card.calib_b)


def apply_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored loan with its point-in-time PD from the given calibration terms."""
    return calibrated(Portfolio(spark, data_dir))


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role and PD type: actual against predicted bads, z and light; written."""
    return save_table(spark, calibration.calibration_summary(calibrated(Portfolio(spark, data_dir))), "calibration_summary")


def calibrated_bands(portfolio: Portfolio) -> DataFrame:
    card, banded = portfolio.card, validation.with_bands(portfolio.scores)
    with_pit = banded.withColumn("pd_pit", calibration.pit_pd(F.col("pd"), card.calib_a, card.calib_b))
    return calibration.calibration_bands(with_pit)


def calibration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation role and band: PIT PD against actual bads, z and light; written."""
    return save_table(spark, calibrated_bands(Portfolio(spark, data_dir)), "calibration_bands")


def traffic_light_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band x role matrix of calibration lights."""
    return calibration.traffic_light_matrix(calibrated_bands(Portfolio(spark, data_dir)))


def score_to_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """TTC and PIT PD of every integer score in the scored range; written."""
    card = stages.given_card(spark, data_dir)
    summary = scorecard.score_summary(scored(spark, data_dir))
    lookup = calibration.score_to_pd(summary, card.offset, card.factor, card.calib_a, card.calib_b)
    return save_table(spark, lookup, "score_to_pd")


# -- monitoring ---------------------------------------------------------------------
def monitor_new_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-band mix of each unlabelled origination quarter against training."""
    s = scored(spark, data_dir)
    banded = validation.with_bands(s)
    mon = banded.where(F.col("sample_role") == "monitor")
    actual = mon.groupBy("orig_year", "orig_quarter", F.col("band").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    expected = banded.where(F.col("sample_role") == "train").groupBy(F.col("band").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    psi = validation.psi_from_counts(actual, expected, ["orig_year", "orig_quarter"])
    info = mon.groupBy("orig_year", "orig_quarter").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("score").alias("avg_score"), F.avg("pd").alias("mean_pd")
    )
    from vintagecard.functions.stats import psi_flag

    return info.join(psi, ["orig_year", "orig_quarter"], "left").select(
        "orig_year", "orig_quarter", "loans", "avg_score", "mean_pd", "psi", psi_flag(F.col("psi")).alias("status")
    )
