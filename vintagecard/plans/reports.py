"""Dashboard, chart and export jobs of the given scorecard over a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import calibration, reporting, scorecard, validation, woe
from vintagecard.plans import stages
from vintagecard.plans.scoring import calibrated_bands, csi_of
from vintagecard.plans.stages import Portfolio
from vintagecard.session import table_path
from vintagecard.sources.tables import read_report_csv, save_table, write_report_csv

def _with_lookup_pd(s: DataFrame, card) -> DataFrame:
    """Scores with the score-to-PD lookup values (a pure function of the score)."""
    ttc = card.pd_of(F.col("score"))
    return s.withColumn("pd_ttc", ttc).withColumn("pd_pit", calibration.pit_pd(ttc, card.calib_a, card.calib_b))


def vintages(portfolio: Portfolio) -> DataFrame:
    scores = portfolio.scores
    metrics = validation.discrimination_metrics(scores)
    psi = validation.psi_by_vintage(validation.with_bands(scores))
    return reporting.dash_vintage(portfolio.outcomes, metrics, _with_lookup_pd(scores, portfolio.card), psi)


def bands(portfolio: Portfolio) -> DataFrame:
    return reporting.dash_score_bands(validation.score_bands(validation.with_bands(portfolio.scores)), calibrated_bands(portfolio))


def _iv(portfolio: Portfolio) -> tuple[DataFrame, DataFrame]:
    """WoE table of the training rows and the features' information value."""
    table = woe.woe_table(portfolio.train, portfolio.card)
    return table, woe.information_value(table, woe.kinds_of(stages.spec(portfolio.spark, portfolio.data_dir)))


def stability(portfolio: Portfolio) -> DataFrame:
    return reporting.dash_csi(csi_of(portfolio), _iv(portfolio)[1])


def points(portfolio: Portfolio) -> DataFrame:
    table, iv = _iv(portfolio)
    given = scorecard.scale_points(stages.spec(portfolio.spark, portfolio.data_dir))
    return reporting.dash_scorecard(table, given, iv, woe.stability_screen(portfolio.train, portfolio.card))


def states(portfolio: Portfolio) -> DataFrame:
    return reporting.dash_state(_with_lookup_pd(portfolio.scores, portfolio.card))


def distribution(portfolio: Portfolio) -> DataFrame:
    return reporting.dash_score_distribution(portfolio.scores)


def dash_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table per vintage, written (replacing the previous one)."""
    return save_table(spark, vintages(Portfolio(spark, data_dir, by_loan=True)), "dash_vintage")


def dash_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of score bands per role with calibration lights, written."""
    return save_table(spark, bands(Portfolio(spark, data_dir)), "dash_score_bands")


def dash_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of 10-point score buckets per role, written."""
    return save_table(spark, distribution(Portfolio(spark, data_dir)), "dash_score_distribution")


def dash_csi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of feature stability by vintage with IV, written."""
    return save_table(spark, stability(Portfolio(spark, data_dir)), "dash_csi")


def dash_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table of points per observed training bin, written."""
    return save_table(spark, points(Portfolio(spark, data_dir)), "dash_scorecard")


def dash_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table per property state and origination era, written."""
    return save_table(spark, states(Portfolio(spark, data_dir)), "dash_state")


#: The dashboard tables: how each is built, and the columns that its export has.
DASHBOARD = {
    "dash_vintage": vintages,
    "dash_score_bands": bands,
    "dash_score_distribution": distribution,
    "dash_csi": stability,
    "dash_scorecard": points,
    "dash_state": states,
}
EXPORTED = {
    "dash_vintage": (
        "orig_year bigint, loans bigint, labeled_loans bigint, bads bigint, bad_rate double, bad_rate_unadjusted double, "
        "pct_ever_forbearance double, sample_group string, gini double, ks double, auc double, gini_credit_score_only double, "
        "gini_lift_vs_credit_score double, avg_score double, avg_credit_score double, predicted_pd_ttc double, "
        "predicted_pd_pit double, score_psi double, score_psi_status string"
    ),
    "dash_score_bands": (
        "sample_role string, sample_label string, band string, score_range string, loans bigint, pct_of_role double, bads bigint, "
        "bad_rate double, predicted_pd_ttc double, predicted_pd_pit double, calibration_z double, traffic_light string"
    ),
    "dash_score_distribution": "sample_role string, score_bucket bigint, loans bigint, bads bigint, bad_rate double",
    "dash_csi": "feature string, orig_year bigint, csi double, status string, iv double",
    "dash_scorecard": (
        "feature string, bin string, train_loans bigint, pct_pop double, bad_rate double, woe double, points bigint, "
        "feature_iv double, strength string, median_yearly_csi double, model_coefficient double"
    ),
    "dash_state": (
        "property_state string, period string, loans bigint, labeled_loans bigint, bads bigint, bad_rate double, "
        "avg_score double, avg_predicted_pd_pit double"
    ),
}


def dashboard_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build and write the six dashboard tables from one labelling of the panel; returns them read back."""
    portfolio = Portfolio(spark, data_dir, by_loan=True)
    return {name: save_table(spark, build(portfolio), name) for name, build in DASHBOARD.items()}


def report_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six dashboard tables and report the row count of each."""
    return reporting.report_row_counts(dashboard_tables(spark, data_dir))


def viz_tables(dash: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine chart tables from the dashboard tables."""
    return {
        "viz_target_story": reporting.viz_target_story(dash["dash_vintage"]),
        "viz_gini_by_vintage": reporting.viz_gini_by_vintage(dash["dash_vintage"]),
        "viz_score_psi": reporting.viz_score_psi(dash["dash_vintage"]),
        "viz_rank_ordering": reporting.viz_rank_ordering(dash["dash_score_bands"]),
        "viz_calibration": reporting.viz_calibration(dash["dash_score_bands"]),
        "viz_csi": reporting.viz_csi(dash["dash_csi"]),
        "viz_points_range": reporting.viz_points_range(dash["dash_scorecard"]),
        "viz_scorecard": reporting.viz_scorecard(dash["dash_scorecard"]),
        "viz_state": reporting.viz_state(dash["dash_state"]),
    }


def viz_target_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: adjusted and raw bad rate per labelled vintage."""
    return reporting.viz_target_story(vintages(Portfolio(spark, data_dir, by_loan=True)))


def viz_gini_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: scorecard and credit-score Gini per vintage."""
    return reporting.viz_gini_by_vintage(vintages(Portfolio(spark, data_dir, by_loan=True)))


def viz_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: score PSI and its status per vintage."""
    return reporting.viz_score_psi(vintages(Portfolio(spark, data_dir, by_loan=True)))


def viz_rank_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: bad rate per band and sample, for rank ordering."""
    return reporting.viz_rank_ordering(bands(Portfolio(spark, data_dir)))


def viz_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: calibration lights per band and sample."""
    return reporting.viz_calibration(bands(Portfolio(spark, data_dir)))


def viz_csi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: feature stability by vintage with display names."""
    return reporting.viz_csi(stability(Portfolio(spark, data_dir)))


def viz_points_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: points range per feature with IV."""
    return reporting.viz_points_range(points(Portfolio(spark, data_dir)))


def viz_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: points per bin with the feature rank by IV."""
    return reporting.viz_scorecard(points(Portfolio(spark, data_dir)))


def viz_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart table: the twenty worst states of 2005-2015 by bad rate (top-k report)."""
    return reporting.viz_state(states(Portfolio(spark, data_dir)))


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write one folder per table with a CSV file that has a header."""
    for name, df in tables.items():
        write_report_csv(df, f"{out_dir}/{name}")


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard and chart tables as header CSV and count what was written."""
    dash = dashboard_tables(spark, data_dir)
    tables = {**dash, **viz_tables(dash)}
    out_dir = table_path(spark, "report_csv")
    export_csv(tables, out_dir)
    return reporting.report_row_counts({
        name: read_report_csv(spark, f"{out_dir}/{name}", df.schema.toDDL()) for name, df in tables.items()
    })


FIELD_TYPES = {"bigint": "integer", "double": "real", "string": "string"}


def field_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's columns with the workbook's type for them, the table's rows and the filled values."""
    found = []
    for name, df in tables.items():
        column = [
            F.struct(F.lit(c).alias("column_name"), F.lit(FIELD_TYPES[t]).alias("field_type"), F.count(F.col(f"`{c}`")).alias("filled"))
            for c, t in df.dtypes
        ]
        one = df.agg(F.count("*").alias("rows"), F.array(*column).alias("columns")).select("rows", F.explode("columns").alias("c"))
        found.append(one.select(F.lit(name).alias("table_name"), "c.column_name", "c.field_type", "rows", "c.filled"))
    return reduce(DataFrame.union, found)


def charts_of_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build and write the nine chart tables from the exported dashboard files alone.

    A missing file, or one without a needed column, fails with an error that names it.
    """
    dash = {name: read_report_csv(spark, f"{folder}/{name}", columns) for name, columns in EXPORTED.items()}
    return {name: save_table(spark, df, name) for name, df in viz_tables(dash).items()}


def charts_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard, build the charts from its files and tell each chart column's type and fill."""
    folder = table_path(spark, "dashboard_csv")
    export_csv(dashboard_tables(spark, data_dir), folder)
    return field_types(charts_of_exports(spark, folder))
