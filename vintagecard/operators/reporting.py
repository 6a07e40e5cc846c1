"""Dashboard and chart tables built from the model outputs.

All inputs here are already aggregated (per year, band, bin or state), so
joins between them are small-to-small; the only loan-level inputs are the
outcome and score tables, which are aggregated before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagecard.functions.stats import capitalize_first
from vintagecard.operators.features import TARGET

# Sample group of a vintage: the greatest label among its labelled roles.
SAMPLE_GROUPS = {
    "train": "1 Development (2005-15)",
    "test": "1 Development (2005-15)",
    "oot": "2 Out-of-time (2016-19)",
    "covid_holdout": "3 COVID holdout (2020-21)",
    "oot_recent": "4 Recent out-of-time (2022+)",
}
MONITORING_GROUP = "5 Monitoring only"

# Ordered display labels of the sample roles.
SAMPLE_LABELS = {
    "train": "1 Train",
    "test": "2 Test",
    "oot": "3 Out-of-time 2016-19",
    "covid_holdout": "4 COVID 2020-21",
    "oot_recent": "5 Recent 2022+",
}
OTHER_SAMPLE_LABEL = "6 Monitoring"

# Chart display names of features; other names are shown as they are.
DISPLAY_NAMES = {
    "credit_score": "Credit score",
    "orig_dti": "Debt-to-income",
    "orig_ltv": "LTV",
    "num_borrowers": "Number of borrowers",
    "channel": "Origination channel",
    "loan_purpose": "Loan purpose",
    "occupancy_status": "Occupancy",
}

def era(year):
    """Origination era of the state table."""
    return (
        F.when(year <= 2015, F.lit("2005-2015"))
        .when(year <= 2019, F.lit("2016-2019"))
        .when(year <= 2021, F.lit("2020-2021"))
        .otherwise(F.lit("2022-2026"))
    )


def _lookup(mapping: dict[str, str], c, default=None):
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    fallback = F.lit(default) if isinstance(default, str) else (default if default is not None else F.lit(None))
    return expr.otherwise(fallback)


def dash_vintage(
    outcomes: DataFrame, metrics: DataFrame, scores_pit: DataFrame, psi: DataFrame
) -> DataFrame:
    """Per origination year: volumes, bad rates, discrimination, means and PSI.

    ``scores_pit`` carries ``pd_ttc`` and ``pd_pit`` of the score lookup.
    """
    o = outcomes.groupBy("orig_year").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(TARGET).alias("labeled_loans"),
        F.count_if(F.col(TARGET) == 1).alias("bads"),
        F.avg(TARGET).alias("bad_rate"),
        F.avg("target_bad_24m_raw").alias("bad_rate_unadjusted"),
        F.avg(F.when(F.coalesce(F.col("any_forbearance"), F.lit(False)), 1).otherwise(0)).alias("pct_ever_forbearance"),
        F.coalesce(F.max(_lookup(SAMPLE_GROUPS, F.col("sample_role"))), F.lit(MONITORING_GROUP)).alias("sample_group"),
    )
    m = metrics.where(F.col("level") == "orig_year").select(
        F.col("segment").cast("bigint").alias("orig_year"), "gini", "ks", "auc", "gini_credit_score_only",
        (F.col("gini") - F.col("gini_credit_score_only")).alias("gini_lift_vs_credit_score"),
    )
    s = scores_pit.groupBy("orig_year").agg(
        F.avg("score").alias("avg_score"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("pd_ttc").alias("predicted_pd_ttc"),
        F.avg("pd_pit").alias("predicted_pd_pit"),
    )
    p = psi.select("orig_year", F.col("psi").alias("score_psi"), F.col("status").alias("score_psi_status"))
    return (
        o.join(m, "orig_year", "left").join(s, "orig_year", "left").join(p, "orig_year", "left")
        .select(
            "orig_year", "loans", "labeled_loans", "bads", "bad_rate", "bad_rate_unadjusted",
            "pct_ever_forbearance", "sample_group", "gini", "ks", "auc", "gini_credit_score_only",
            "gini_lift_vs_credit_score", "avg_score", "avg_credit_score", "predicted_pd_ttc",
            "predicted_pd_pit", "score_psi", "score_psi_status",
        )
    )


def dash_score_bands(bands: DataFrame, cal_bands: DataFrame) -> DataFrame:
    """Score bands per role with sample label, calibrated PD, z and light."""
    c = cal_bands.select("sample_role", "band", "predicted_pd_pit", F.col("z").alias("calibration_z"), "traffic_light")
    return bands.join(c, ["sample_role", "band"], "left").select(
        "sample_role",
        _lookup(SAMPLE_LABELS, F.col("sample_role"), OTHER_SAMPLE_LABEL).alias("sample_label"),
        "band", "score_range", "loans", "pct_of_role", "bads", "bad_rate",
        F.col("mean_pd").alias("predicted_pd_ttc"), "predicted_pd_pit", "calibration_z", "traffic_light",
    )


def dash_score_distribution(scores: DataFrame) -> DataFrame:
    """Loans, bads and bad rate per role and 10-point score bucket."""
    return scores.groupBy("sample_role", (F.floor(F.col("score") / 10) * 10).cast("bigint").alias("score_bucket")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col(TARGET) == 1).alias("bads"),
        F.avg(TARGET).alias("bad_rate"),
    )


def dash_csi(csi: DataFrame, iv: DataFrame) -> DataFrame:
    """CSI per feature and year with the feature's information value."""
    return csi.join(F.broadcast(iv.select("feature", "iv")), "feature", "left").select(
        "feature", "orig_year", "csi", "status", "iv"
    )


def dash_scorecard(woe: DataFrame, points: DataFrame, iv: DataFrame, stability: DataFrame) -> DataFrame:
    """Points per observed train bin with IV, strength, median CSI and coefficient.

    ``points`` has (feature, bin, points, coef) including a neutral row per
    feature used for bins the scorecard does not list.
    """
    pts = points.where(F.col("bin") != "__NEUTRAL__").groupBy("feature", "bin").agg(F.first("points").alias("points"))
    neutral = points.where(F.col("bin") == "__NEUTRAL__").select(
        "feature", F.col("points").alias("_neutral"), F.col("coef").alias("model_coefficient")
    )
    return (
        woe.join(pts, ["feature", "bin"], "left")
        .join(neutral, "feature", "left")
        .join(iv.select("feature", F.col("iv").alias("feature_iv"), "strength"), "feature", "left")
        .join(stability.select("feature", "median_yearly_csi"), "feature", "left")
        .select(
            "feature", "bin", F.col("n").alias("train_loans"), "pct_pop", "bad_rate", "woe",
            F.coalesce("points", "_neutral").alias("points"), "feature_iv", "strength",
            "median_yearly_csi", "model_coefficient",
        )
    )


def dash_state(scores_pit: DataFrame) -> DataFrame:
    """Per state x era: loans, labelled, bads, bad rate, mean score, mean PIT PD."""
    return (
        scores_pit.where(F.col("property_state").isNotNull())
        .groupBy("property_state", era(F.col("orig_year")).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(TARGET).alias("labeled_loans"),
            F.count_if(F.col(TARGET) == 1).alias("bads"),
            F.avg(TARGET).alias("bad_rate"),
            F.avg("score").alias("avg_score"),
            F.avg("pd_pit").alias("avg_predicted_pd_pit"),
        )
    )


def report_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def viz_target_story(vintage: DataFrame) -> DataFrame:
    """Adjusted and raw bad rate per labelled year as two series."""
    v = vintage.where(F.col("bad_rate").isNotNull())
    return v.select(
        "orig_year",
        F.explode(F.array(
            F.struct(F.lit("Adjusted (forbearance excluded)").alias("series"), F.col("bad_rate").alias("bad_rate")),
            F.struct(F.lit("Unadjusted (raw 90+ days past due)").alias("series"), F.col("bad_rate_unadjusted").alias("bad_rate")),
        )).alias("_s"),
    ).select("orig_year", "_s.series", "_s.bad_rate")


def viz_gini_by_vintage(vintage: DataFrame) -> DataFrame:
    """Scorecard and credit-score Gini per year, group without its sort prefix."""
    v = vintage.where(F.col("gini").isNotNull())
    return v.select(
        "orig_year",
        F.explode(F.array(
            F.struct(F.lit("Scorecard").alias("model"), F.col("gini").alias("gini")),
            F.struct(F.lit("Credit score alone").alias("model"), F.col("gini_credit_score_only").alias("gini")),
        )).alias("_s"),
        F.substring(F.col("sample_group"), 3, 1000).alias("sample_group"),
    ).select("orig_year", "_s.model", "_s.gini", "sample_group")


def viz_score_psi(vintage: DataFrame) -> DataFrame:
    """Score PSI, its status and the sample group per vintage."""
    return vintage.select("orig_year", "score_psi", F.col("score_psi_status").alias("status"), "sample_group")


def viz_rank_ordering(dash_bands: DataFrame) -> DataFrame:
    """Bands that have a bad rate, per sample label."""
    return dash_bands.where(F.col("bad_rate").isNotNull()).select(
        F.col("sample_label").alias("sample"), "band", "score_range", "loans", "pct_of_role", "bad_rate"
    )


def viz_calibration(dash_bands: DataFrame) -> DataFrame:
    """Bands that have a light, with the light capitalised."""
    return dash_bands.where(F.col("traffic_light").isNotNull()).select(
        F.col("sample_label").alias("sample"), "band",
        capitalize_first(F.col("traffic_light")).alias("traffic_light"), "bad_rate", "predicted_pd_pit",
    )


def viz_csi(dash_csi_table: DataFrame) -> DataFrame:
    """CSI rows with display names, a two-digit year label and capitalised status."""
    return dash_csi_table.select(
        _lookup(DISPLAY_NAMES, F.col("feature"), F.col("feature")).alias("feature"),
        "orig_year",
        F.concat(F.lit("'"), F.lpad(F.pmod(F.col("orig_year"), F.lit(100)).cast("string"), 2, "0")).alias("year"),
        "csi",
        capitalize_first(F.col("status")).alias("status"),
    )


def viz_points_range(dash_card: DataFrame) -> DataFrame:
    """Lowest, highest and spread of points per feature, with IV."""
    return dash_card.groupBy("feature").agg(
        (F.max("points") - F.min("points")).alias("points_range"),
        F.min("points").alias("min_points"),
        F.max("points").alias("max_points"),
        F.first("feature_iv", ignorenulls=True).alias("feature_iv"),
    )


def viz_scorecard(dash_card: DataFrame) -> DataFrame:
    """Points table with a dense rank of features by descending IV.

    The rank is computed on the per-feature IV table (one row per feature)
    and joined back, so no window spans the whole points table.
    """
    ivs = dash_card.select(F.col("feature_iv").alias("_iv")).distinct()
    ranked = ivs.select(
        "_iv", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("_iv"))).cast("bigint").alias("feature_rank")
    )
    return dash_card.join(F.broadcast(ranked), dash_card["feature_iv"].eqNullSafe(ranked["_iv"]), "left").select(
        "feature", "bin", "points", "pct_pop", "bad_rate", "feature_iv", "feature_rank"
    )


def viz_state(state: DataFrame, min_labeled: int = 300, k: int = 20, period: str = "2005-2015") -> DataFrame:
    """The ``k`` states with the highest bad rate in ``period`` (top-k report)."""
    return (
        state.where((F.col("period") == period) & (F.col("labeled_loans") >= min_labeled))
        .orderBy(F.desc("bad_rate"), "property_state")
        .limit(k)
        .select("property_state", "period", "loans", "labeled_loans", "bad_rate", "avg_score")
    )


# -- reference SQL (DuckDB) for the scorecard given as a bin specification -----------
def _distribution_sql() -> str:
    from vintagecard.operators.scorecard import SCORE_PORTFOLIO_SQL

    return f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL})
SELECT sample_role, (floor(score / 10) * 10)::BIGINT AS score_bucket, count(*) AS loans,
  count(*) FILTER (WHERE target_bad_24m = 1) AS bads, avg(target_bad_24m) AS bad_rate
FROM sp GROUP BY ALL
"""


DASH_SCORE_DISTRIBUTION_SQL = _distribution_sql()


def _dash_sqls() -> dict[str, str]:
    from vintagecard.operators.calibration import CALIBRATION_BANDS_SQL, SCORE_TO_PD_SQL
    from vintagecard.operators.labels import LABEL_OUTCOMES_SQL
    from vintagecard.operators.scorecard import SCALE_POINTS_SQL, SCORE_PORTFOLIO_SQL
    from vintagecard.operators.validation import (
        CSI_BY_VINTAGE_SQL,
        DISCRIMINATION_METRICS_SQL,
        PSI_BY_VINTAGE_SQL,
        SCORE_BANDS_SQL,
    )
    from vintagecard.operators.woe import FEATURE_STABILITY_SCREEN_SQL, INFORMATION_VALUE_SQL, WOE_TABLE_SQL

    def case(mapping: dict[str, str], col: str, default: str) -> str:
        whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
        return f"CASE {whens} ELSE {default} END"

    state = f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}), lk AS ({SCORE_TO_PD_SQL})
SELECT property_state,
  CASE WHEN orig_year <= 2015 THEN '2005-2015' WHEN orig_year <= 2019 THEN '2016-2019'
       WHEN orig_year <= 2021 THEN '2020-2021' ELSE '2022-2026' END AS period,
  count(*) AS loans, count(target_bad_24m) AS labeled_loans,
  count(*) FILTER (WHERE target_bad_24m = 1) AS bads, avg(target_bad_24m) AS bad_rate,
  avg(sp.score) AS avg_score, avg(lk.pd_pit) AS avg_predicted_pd_pit
FROM sp LEFT JOIN lk USING (score) WHERE property_state IS NOT NULL GROUP BY ALL
"""
    bands = f"""
WITH b AS ({SCORE_BANDS_SQL}), c AS ({CALIBRATION_BANDS_SQL})
SELECT b.sample_role, {case(SAMPLE_LABELS, "b.sample_role", repr(OTHER_SAMPLE_LABEL))} AS sample_label,
  b.band, b.score_range, b.loans, b.pct_of_role, b.bads, b.bad_rate, b.mean_pd AS predicted_pd_ttc,
  c.predicted_pd_pit, c.z AS calibration_z, c.traffic_light
FROM b LEFT JOIN c USING (sample_role, band)
"""
    csi = f"""
WITH c AS ({CSI_BY_VINTAGE_SQL}), iv AS ({INFORMATION_VALUE_SQL})
SELECT c.feature, c.orig_year, c.csi, c.status, iv.iv FROM c LEFT JOIN iv USING (feature)
"""
    card = f"""
WITH w AS ({WOE_TABLE_SQL}), p AS ({SCALE_POINTS_SQL}), iv AS ({INFORMATION_VALUE_SQL}),
st AS ({FEATURE_STABILITY_SCREEN_SQL})
SELECT w.feature, w.bin, w.n AS train_loans, w.pct_pop, w.bad_rate, w.woe,
  coalesce((SELECT first(points) FROM p WHERE p.feature = w.feature AND p.bin = w.bin AND p.bin <> '__NEUTRAL__'),
           (SELECT first(points) FROM p WHERE p.feature = w.feature AND p.bin = '__NEUTRAL__')) AS points,
  iv.iv AS feature_iv, iv.strength, st.median_yearly_csi,
  (SELECT first(coef) FROM p WHERE p.feature = w.feature) AS model_coefficient
FROM w LEFT JOIN iv USING (feature) LEFT JOIN st USING (feature)
"""
    groups = case(SAMPLE_GROUPS, "sample_role", "NULL")
    vintage = f"""
WITH o AS ({LABEL_OUTCOMES_SQL}), m AS ({DISCRIMINATION_METRICS_SQL}), sp AS ({SCORE_PORTFOLIO_SQL}),
lk AS ({SCORE_TO_PD_SQL}), ps AS ({PSI_BY_VINTAGE_SQL}),
oa AS (SELECT orig_year, count(*) AS loans, count(target_bad_24m) AS labeled_loans,
         count(*) FILTER (WHERE target_bad_24m = 1) AS bads, avg(target_bad_24m) AS bad_rate,
         avg(target_bad_24m_raw) AS bad_rate_unadjusted,
         avg(CASE WHEN coalesce(any_forbearance, false) THEN 1 ELSE 0 END) AS pct_ever_forbearance,
         coalesce(max({groups}), '{MONITORING_GROUP}') AS sample_group
       FROM o GROUP BY orig_year),
mm AS (SELECT segment::BIGINT AS orig_year, gini, ks, auc, gini_credit_score_only,
         gini - gini_credit_score_only AS gini_lift_vs_credit_score FROM m WHERE level = 'orig_year'),
sa AS (SELECT sp.orig_year, avg(sp.score) AS avg_score, avg(sp.credit_score) AS avg_credit_score,
         avg(lk.pd_ttc) AS predicted_pd_ttc, avg(lk.pd_pit) AS predicted_pd_pit
       FROM sp LEFT JOIN lk USING (score) GROUP BY sp.orig_year)
SELECT oa.orig_year, oa.loans, labeled_loans, bads, bad_rate, bad_rate_unadjusted, pct_ever_forbearance, sample_group,
  gini, ks, auc, gini_credit_score_only, gini_lift_vs_credit_score, avg_score, avg_credit_score,
  predicted_pd_ttc, predicted_pd_pit, ps.psi AS score_psi, ps.status AS score_psi_status
FROM oa LEFT JOIN mm ON oa.orig_year IS NOT DISTINCT FROM mm.orig_year
LEFT JOIN sa ON oa.orig_year IS NOT DISTINCT FROM sa.orig_year
LEFT JOIN ps ON oa.orig_year IS NOT DISTINCT FROM ps.orig_year
"""
    return {"state": state, "bands": bands, "csi": csi, "card": card, "vintage": vintage}


DASH_STATE_SQL = _dash_sqls()["state"]
DASH_SCORE_BANDS_SQL = _dash_sqls()["bands"]
DASH_CSI_SQL = _dash_sqls()["csi"]
DASH_SCORECARD_SQL = _dash_sqls()["card"]
DASH_VINTAGE_SQL = _dash_sqls()["vintage"]


def _viz_sqls() -> dict[str, str]:
    def case(mapping: dict[str, str], col: str, default: str) -> str:
        whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
        return f"CASE {whens} ELSE {default} END"

    def cap(col: str) -> str:
        return f"upper(substr({col}, 1, 1)) || substr({col}, 2)"

    return {
        "target": f"""
WITH v AS ({DASH_VINTAGE_SQL})
SELECT orig_year, 'Adjusted (forbearance excluded)' AS series, bad_rate FROM v WHERE bad_rate IS NOT NULL
UNION ALL
SELECT orig_year, 'Unadjusted (raw 90+ days past due)', bad_rate_unadjusted FROM v WHERE bad_rate IS NOT NULL
""",
        "gini": f"""
WITH v AS ({DASH_VINTAGE_SQL})
SELECT orig_year, 'Scorecard' AS model, gini, substr(sample_group, 3) AS sample_group FROM v WHERE gini IS NOT NULL
UNION ALL
SELECT orig_year, 'Credit score alone', gini_credit_score_only, substr(sample_group, 3) FROM v WHERE gini IS NOT NULL
""",
        "psi": f"WITH v AS ({DASH_VINTAGE_SQL}) SELECT orig_year, score_psi, score_psi_status AS status, sample_group FROM v",
        "rank": f"""
WITH b AS ({DASH_SCORE_BANDS_SQL})
SELECT sample_label AS sample, band, score_range, loans, pct_of_role, bad_rate FROM b WHERE bad_rate IS NOT NULL
""",
        "calibration": f"""
WITH b AS ({DASH_SCORE_BANDS_SQL})
SELECT sample_label AS sample, band, {cap('traffic_light')} AS traffic_light, bad_rate, predicted_pd_pit
FROM b WHERE traffic_light IS NOT NULL
""",
        "csi": f"""
WITH c AS ({DASH_CSI_SQL})
SELECT {case(DISPLAY_NAMES, 'feature', 'feature')} AS feature, orig_year,
  '''' || lpad((orig_year % 100)::VARCHAR, 2, '0') AS year, csi, {cap('status')} AS status
FROM c
""",
        "points": f"""
WITH d AS ({DASH_SCORECARD_SQL})
SELECT feature, max(points) - min(points) AS points_range, min(points) AS min_points, max(points) AS max_points,
  first(feature_iv) AS feature_iv
FROM d GROUP BY feature
""",
        "card": f"""
WITH d AS ({DASH_SCORECARD_SQL})
SELECT feature, bin, points, pct_pop, bad_rate, feature_iv, dense_rank() OVER (ORDER BY feature_iv DESC) AS feature_rank
FROM d
""",
        "state": f"""
WITH s AS ({DASH_STATE_SQL})
SELECT property_state, period, loans, labeled_loans, bad_rate, avg_score FROM s
WHERE period = '2005-2015' AND labeled_loans >= 300 ORDER BY bad_rate DESC, property_state LIMIT 20
""",
    }


VIZ_TARGET_STORY_SQL = _viz_sqls()["target"]
VIZ_GINI_BY_VINTAGE_SQL = _viz_sqls()["gini"]
VIZ_SCORE_PSI_SQL = _viz_sqls()["psi"]
VIZ_RANK_ORDERING_SQL = _viz_sqls()["rank"]
VIZ_CALIBRATION_SQL = _viz_sqls()["calibration"]
VIZ_CSI_SQL = _viz_sqls()["csi"]
VIZ_POINTS_RANGE_SQL = _viz_sqls()["points"]
VIZ_SCORECARD_SQL = _viz_sqls()["card"]
VIZ_STATE_SQL = _viz_sqls()["state"]


def _count_sqls() -> dict[str, str]:
    dash = {
        "dash_vintage": DASH_VINTAGE_SQL,
        "dash_score_bands": DASH_SCORE_BANDS_SQL,
        "dash_score_distribution": DASH_SCORE_DISTRIBUTION_SQL,
        "dash_csi": DASH_CSI_SQL,
        "dash_scorecard": DASH_SCORECARD_SQL,
        "dash_state": DASH_STATE_SQL,
    }
    viz = {
        "viz_target_story": VIZ_TARGET_STORY_SQL,
        "viz_gini_by_vintage": VIZ_GINI_BY_VINTAGE_SQL,
        "viz_score_psi": VIZ_SCORE_PSI_SQL,
        "viz_rank_ordering": VIZ_RANK_ORDERING_SQL,
        "viz_calibration": VIZ_CALIBRATION_SQL,
        "viz_csi": VIZ_CSI_SQL,
        "viz_points_range": VIZ_POINTS_RANGE_SQL,
        "viz_scorecard": VIZ_SCORECARD_SQL,
        "viz_state": VIZ_STATE_SQL,
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in dash.items()
    )
    exported = "\nUNION ALL\n".join(
        [f"SELECT '{name}' AS table_name, least(count(*), 100000) AS rows FROM ({sql})" for name, sql in dash.items()]
        + [f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in viz.items()]
    )
    return {"counts": counts, "exported": exported}


REPORT_ROW_COUNTS_SQL = _count_sqls()["counts"]
EXPORT_REPORT_CSV_SQL = _count_sqls()["exported"]
