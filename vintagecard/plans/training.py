"""Scorecard training: bin, screen, select, fit, scale and score.

The estimator works on histograms and moment sums: every pass over the
training loans is a Spark aggregate, and the driver only sees per-bin counts,
k x k matrices and the final model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.functions.stats import iv_strength
from vintagecard.operators import binning, features, logit, scorecard, selection, woe
from vintagecard.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from vintagecard.operators.scorecard import Scorecard
from vintagecard.plans import stages
from vintagecard.session import cut_lineage
from vintagecard.sources.catalog import stored_table
from vintagecard.sources.tables import save_table

IV_MIN = 0.02
CSI_MAX = 1.0
CORR_MAX = 0.70
# Rows below which a bin's WoE is 0, at every size; numeric bins also have a minimum share.
MIN_BIN_N = 10


@dataclass
class TrainedModel:
    card: Scorecard
    feature_iv: DataFrame
    woe: DataFrame
    coefficients: DataFrame
    min_bin_n: int


def fit_bins(train: DataFrame, min_bin_n: int) -> tuple[dict[str, scorecard.FeatureBins], DataFrame, DataFrame]:
    """Fit numeric and categorical bins; returns (bins, woe table, trends)."""
    hist = cut_lineage(binning.numeric_histogram(train, NUMERIC_FEATURES))
    edges = binning.fine_edges(hist)
    trends_df = binning.risk_trend(hist)
    trends = {r["feature"]: r["trend"] for r in trends_df.collect()}
    edge_rows = edges.collect()
    by_feature: dict[str, list[float]] = {f: [] for f in NUMERIC_FEATURES}
    for r in sorted(edge_rows, key=lambda r: (r["feature"], r["edge_no"])):
        by_feature[r["feature"]].append(float(r["upper_edge"]))
    fine = binning.fine_bin_counts(hist, edges).collect()
    fits = binning.merge_numeric(fine, by_feature, trends)

    levels = binning.categorical_levels(train, CATEGORICAL_FEATURES).collect()
    provisional = {
        **binning.numeric_bins(fits, {}, set(NUMERIC_FEATURES)),
        **binning.categorical_bins(levels, {}),
    }
    card = Scorecard(tuple(provisional[f] for f in NUMERIC_FEATURES + CATEGORICAL_FEATURES if f in provisional), 0.0)
    table = woe.woe_table(train, card, min_bin_n)
    woe_rows = table.collect()
    woe_by_bin = {(r["feature"], r["bin"]): float(r["woe"]) for r in woe_rows}
    observed_missing = {r["feature"] for r in woe_rows if r["bin"] == scorecard.MISSING}
    bins = {
        **binning.numeric_bins(fits, woe_by_bin, observed_missing),
        **binning.categorical_bins(levels, woe_by_bin),
    }
    return bins, table, trends_df


def _ordered_bins(bins: dict[str, scorecard.FeatureBins], names: list[str]) -> Scorecard:
    return Scorecard(tuple(bins[f] for f in names), 0.0)


def select_features(
    spark: SparkSession, train: DataFrame, bins: dict, table: DataFrame, trends: DataFrame,
) -> tuple[logit.LogitFit, DataFrame]:
    """Screen, prune and eliminate the candidates: the final fit and the report on each of them."""
    names = [f for f in NUMERIC_FEATURES + CATEGORICAL_FEATURES if f in bins]
    card = _ordered_bins(bins, names)
    types = spark.createDataFrame([(f, bins[f].kind) for f in names], "feature string, type string")
    measures = (
        types.join(woe.information_value(table, types).select("feature", "n_bins", "iv"), "feature", "left")
        .join(trends.select("feature", "trend"), "feature", "left")
        .join(woe.stability_screen(train, card).select("feature", "median_yearly_csi"), "feature", "left")
    )
    report = cut_lineage(selection.screen(measures, IV_MIN, CSI_MAX))
    passed = report.where(F.col("reason").isNull())
    candidates = [f for f in names if f in {r["feature"] for r in passed.select("feature").collect()}]
    woe_rows = card.woe_columns(train.where(F.col(TARGET).isNotNull())).select(TARGET, *names)
    corr = woe.woe_correlation(woe_rows, candidates).collect()
    pruned = woe.correlation_prune(passed, spark.createDataFrame(corr, "feature_a string, feature_b string, abs_corr double"), names, CORR_MAX)
    strength = {(r["feature_a"], r["feature_b"]): r["abs_corr"] for r in corr}
    exits, kept = {}, []
    for r in pruned.collect():
        if r["kept"]:
            kept.append(r["feature"])
        else:
            exits[r["feature"]] = selection.Exit("correlated", strength[r["feature"], r["clash"]], r["clash"])
    fit, later = selection.eliminate(cut_lineage(logit.group_patterns(woe_rows, kept, TARGET)), kept)
    if fit is None:
        raise logit.FitError("no feature has a clear effect on its own")
    left = spark.createDataFrame(
        [(f, e.reason, e.figure, e.rival) for f, e in (exits | later).items()],
        "feature string, later_reason string, later_figure double, rival string",
    )
    return fit, report.join(left, "feature", "left").select(
        "feature", "type", "n_bins", "iv", "trend", iv_strength(F.col("iv")).alias("strength"), "median_yearly_csi",
        F.col("feature").isin(fit.terms[1:]).alias("selected"),
        F.coalesce("reason", "later_reason").alias("reason"), F.coalesce("figure", "later_figure").alias("figure"), "rival",
    )


def train(spark: SparkSession, base: DataFrame, min_bin_n: int = MIN_BIN_N) -> TrainedModel:
    """Fit a scorecard on the prepared training rows of a modelling table."""
    train_rows = features.prepare(base).where(F.col("sample_role") == "train")
    train_rows = cut_lineage(train_rows.select(
        "orig_year", TARGET, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    ).where(F.col(TARGET).isNotNull()))
    bins, table, trends = fit_bins(train_rows, min_bin_n)
    fit, report = select_features(spark, train_rows, bins, table, trends)
    selected = fit.terms[1:]
    feats = tuple(
        scorecard.FeatureBins(
            b.name, b.kind, b.bins, b.woe, edges=b.edges, levels=b.levels, coef=fit.coefficient(b.name)
        )
        for b in (bins[f] for f in selected)
    )
    card = Scorecard(feats, fit.coefficient("const"))
    patterns = logit.group_patterns(card.woe_columns(train_rows), selected, TARGET)
    _, _, cov = logit.weighted_moments(patterns, selected)
    vifs = logit.vif_from_cov(cov, selected)
    ivs = {r["feature"]: r["iv"] for r in report.collect()}
    coef_rows = [
        (t, float(c), float(s), float(z), float(p), ivs.get(t), vifs.get(t))
        for t, c, s, z, p in zip(fit.terms, fit.coef, fit.std_err, fit.z, fit.p_value)
    ]
    coefficients = spark.createDataFrame(
        coef_rows, "term string, coef double, std_err double, z double, p_value double, iv double, vif double"
    )
    return TrainedModel(card, report, table, coefficients, min_bin_n)


# -- jobs over a data folder ---------------------------------------------------------
def fine_classing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine bin edges of each numeric feature from exact training quantiles."""
    hist = binning.numeric_histogram(stages.train_rows(spark, data_dir), NUMERIC_FEATURES)
    return binning.fine_edges(hist)


def approx_fine_classing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine bin edges from quantile sketches, for high-cardinality features."""
    return binning.approx_fine_edges(stages.train_rows(spark, data_dir), NUMERIC_FEATURES)


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman direction of risk for each numeric feature on training loans."""
    hist = binning.numeric_histogram(stages.train_rows(spark, data_dir), NUMERIC_FEATURES)
    return binning.risk_trend(hist, NUMERIC_FEATURES)


def _fitted_bins(spark: SparkSession, data_dir: str):
    train_rows = cut_lineage(stages.train_rows(spark, data_dir).where(F.col(TARGET).isNotNull()))
    return fit_bins(train_rows, MIN_BIN_N)


def bin_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted numeric bins with edges, counts, WoE and IV per bin."""
    bins, table, trends = _fitted_bins(spark, data_dir)
    edge_rows = []
    for f in NUMERIC_FEATURES:
        b = bins[f]
        for i, lab in enumerate(b.bins):
            edge = b.edges[i] if i < len(b.edges) else None
            edge_rows.append((f, i, lab, edge))
    spec = spark.createDataFrame(edge_rows, "feature string, bin_no bigint, bin string, upper_edge double")
    return (
        spec.join(table, ["feature", "bin"], "left")
        .join(trends.select("feature", "trend"), "feature", "left")
        .select("feature", "bin_no", "bin", "upper_edge", "trend", "n", "bads", "goods", "pct_pop", "bad_rate", "woe", "iv")
    )


def bin_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical bins of the training loans: pooled, folded and ordered levels."""
    return binning.categorical_levels(stages.train_rows(spark, data_dir), CATEGORICAL_FEATURES)


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the folder and report every candidate feature's fate."""
    return train(spark, stages.model_base(spark, data_dir)).feature_iv


def backward_eliminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination on the given scorecard's WoE features.

    Refits until every effect is clear; tells what became of each feature.
    """
    card = stages.given_card(spark, data_dir)
    train_rows = stages.train_rows(spark, data_dir).where(F.col(TARGET).isNotNull())
    table = woe.woe_table(train_rows, card)
    woe_rows = woe.woe_frame(train_rows, card, table).select(TARGET, *card.names)
    patterns = cut_lineage(logit.group_patterns(woe_rows, card.names, TARGET))
    fit, exits = selection.eliminate(patterns, card.names)
    kept = {} if fit is None else {t: (float(c), float(p)) for t, c, p in zip(fit.terms, fit.coef, fit.p_value)}
    rows = [
        (f, f in kept, *((e.step, e.reason, e.figure) if (e := exits.get(f)) else (None,) * 3), *kept.get(f, (None, None)))
        for f in card.names
    ]
    return spark.createDataFrame(
        rows, "feature string, kept boolean, dropped_at_step bigint, reason string, z double, coef double, p_value double"
    )


def train_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the folder's loans, save model and tables, return the scorecard points."""
    base = save_table(spark, stages.model_base(spark, data_dir), "model_base", ["sample_role", "orig_year"])
    model = train(spark, base)
    stages.store_model(spark, model.card, "trained_model")
    save_table(spark, model.feature_iv, "feature_iv", csv_copy=True)
    save_table(spark, model.coefficients, "model_coefficients", csv_copy=True)
    save_table(spark, model.card.score(features.prepare(base)), "scores", ["sample_role", "orig_year"])
    rows = []
    for f in model.card.features:
        for lab, w in zip(f.bins, f.woe):
            rows.append((f.name, lab, float(w), model.card.points(f, w)))
        rows.append((f.name, scorecard.NEUTRAL, 0.0, model.card.neutral_points(f)))
    points = spark.createDataFrame(rows, "feature string, bin string, woe double, points bigint")
    card_table = points.join(
        model.woe.select("feature", "bin", "n", "bads", "pct_pop", "bad_rate", "iv"), ["feature", "bin"], "left"
    ).select("feature", "bin", "n", "bads", "pct_pop", "bad_rate", "woe", "iv", "points")
    return save_table(spark, card_table, "scorecard", csv_copy=True)


def score_saved(spark: SparkSession, base: DataFrame, model: str = "trained_model") -> DataFrame:
    """Score a modelling table with the model that an earlier session stored under a name."""
    card = stages.stored_model(spark, model)
    scores = card.score(features.prepare(base)).select(
        "loan_id", "orig_year", "orig_quarter", "sample_role", TARGET, "score", "pd"
    )
    return save_table(spark, scores, "scores", ["sample_role", "orig_year"])


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a model, then score all loans with what can be found by name."""
    base = save_table(spark, stages.model_base(spark, data_dir), "model_base", ["sample_role", "orig_year"])
    stages.store_model(spark, train(spark, base).card, "trained_model")
    return score_saved(spark, stored_table(spark, "model_base"))


def scorecard_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records to reports in one run; returns the row count of every table.

    Loads and types the records, evaluates the integrity rules, labels
    outcomes, trains a scorecard, scores, validates, calibrates and writes
    the dashboard tables.
    """
    from vintagecard.operators import calibration, quality, reporting, validation
    from vintagecard.plans import loading

    written: dict[str, DataFrame] = {}
    loans, panel = loading.write_clean_tables(spark, data_dir)
    load = loading.clean_table_counts(loans, panel)
    written["dq_rules"] = save_table(spark, quality.integrity_rules(loans, panel), "dq_rules")
    from vintagecard.operators import labels

    outcomes = save_table(spark, labels.label_outcomes(loans, panel), "loan_outcomes", ["sample_role", "orig_year"])
    written["loan_outcomes"] = outcomes
    base = save_table(spark, features.model_base(loans, outcomes), "model_base", ["sample_role", "orig_year"])
    written["model_base"] = base
    model = train(spark, base)
    card = model.card
    scores = save_table(spark, card.score(features.prepare(base)), "scores", ["sample_role", "orig_year"])
    written["scores"] = scores
    written["feature_iv"] = save_table(spark, model.feature_iv, "feature_iv")
    written["model_coefficients"] = save_table(spark, model.coefficients, "model_coefficients")
    metrics = save_table(spark, validation.discrimination_metrics(scores), "validation_metrics")
    written["validation_metrics"] = metrics
    banded = validation.with_bands(scores)
    bands = save_table(spark, validation.score_bands(banded), "score_bands")
    written["score_bands"] = bands
    psi = save_table(spark, validation.psi_by_vintage(banded), "psi_by_vintage")
    written["psi_by_vintage"] = psi
    csi = save_table(spark, validation.csi_by_vintage(scores, card.names), "csi_by_vintage")
    written["csi_by_vintage"] = csi
    fit = calibration.calibration_fit(scores).first()
    card = card.with_calibration(fit["a"], fit["b"])
    stages.store_model(spark, card, "trained_model")
    calibrated = calibration.apply_calibration(scores, card.calib_a, card.calib_b)
    written["calibration_summary"] = save_table(spark, calibration.calibration_summary(calibrated), "calibration_summary")
    with_pit = banded.withColumn("pd_pit", calibration.pit_pd(F.col("pd"), card.calib_a, card.calib_b))
    cal_bands = save_table(spark, calibration.calibration_bands(with_pit), "calibration_bands")
    written["calibration_bands"] = cal_bands
    lookup = calibration.score_to_pd(scorecard.score_summary(scores), card.offset, card.factor, card.calib_a, card.calib_b)
    written["score_to_pd"] = save_table(spark, lookup, "score_to_pd")
    ttc = card.pd_of(F.col("score"))
    scores_pit = scores.withColumn("pd_ttc", ttc).withColumn("pd_pit", calibration.pit_pd(ttc, card.calib_a, card.calib_b))
    iv = model.feature_iv.select("feature", "iv", "strength", "median_yearly_csi")
    points_rows = []
    for f in card.features:
        for lab, w in zip(f.bins, f.woe):
            points_rows.append((f.name, lab, card.points(f, w), f.coef))
        points_rows.append((f.name, scorecard.NEUTRAL, card.neutral_points(f), f.coef))
    points = spark.createDataFrame(points_rows, "feature string, bin string, points bigint, coef double")
    train_woe = model.woe.join(F.broadcast(spark.createDataFrame([(f,) for f in card.names], "feature string")), "feature")
    dash = {
        "dash_vintage": reporting.dash_vintage(outcomes, metrics, scores_pit, psi),
        "dash_score_bands": reporting.dash_score_bands(bands, cal_bands),
        "dash_score_distribution": reporting.dash_score_distribution(scores),
        "dash_csi": reporting.dash_csi(csi, iv),
        "dash_scorecard": reporting.dash_scorecard(train_woe, points, iv, iv),
        "dash_state": reporting.dash_state(scores_pit),
    }
    for name, df in dash.items():
        written[name] = save_table(spark, df, name)
    counts = reporting.report_row_counts({"loads": load, **written})
    return counts
