"""Point-in-time calibration of scorecard PDs and its checks.

``logit(PD_pit) = a + b·logit(PD_ttc)``: a shifts the default level, b the
spread between low and high scores.  It is fitted on grouped PD values of
the out-of-time sample and checked per role and per score band with a
normal-approximation binomial z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagecard.functions.stats import logit, sigmoid, traffic_light
from vintagecard.operators.features import TARGET
from vintagecard.operators.logit import fit_grouped_logit

CALIBRATION_ROLE = "oot"
EVALUATION_ROLES = ["oot", "covid_holdout", "oot_recent"]


def calibration_fit(scores: DataFrame, role: str = CALIBRATION_ROLE) -> DataFrame:
    """Fit (a, b) on labelled ``role`` loans; one row with a, b, n and bads.

    Rows are grouped by their (6 dp) PD first, so the Newton steps run on a
    few hundred rows whatever the portfolio size.
    """
    rows = scores.where((F.col("sample_role") == role) & F.col(TARGET).isNotNull())
    grouped = rows.groupBy(logit(F.col("pd")).alias("logit_pd")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(TARGET).cast("double").alias("bads")
    ).cache()
    try:
        fit = fit_grouped_logit(grouped, ["logit_pd"])
        totals = grouped.agg(F.sum("n").cast("bigint").alias("n"), F.sum("bads").cast("bigint").alias("bads"))
        return totals.select(
            F.lit(fit.coefficient("const")).alias("a"), F.lit(fit.coefficient("logit_pd")).alias("b"),
            "n", "bads",
        )
    finally:
        grouped.unpersist()


def pit_pd(pd: Column, a: float | Column, b: float | Column) -> Column:
    """Calibrated point-in-time PD (unrounded)."""
    a_c = a if isinstance(a, Column) else F.lit(float(a))
    b_c = b if isinstance(b, Column) else F.lit(float(b))
    return sigmoid(a_c + b_c * logit(pd))


def apply_calibration(scores: DataFrame, a: float, b: float) -> DataFrame:
    """Every scored loan with its point-in-time PD."""
    return scores.select(
        "loan_id", "sample_role", "orig_year", TARGET, "score", "pd",
        pit_pd(F.col("pd"), a, b).alias("pd_pit"),
    )


def _z(bads: Column, expected: Column, variance: Column) -> Column:
    return F.when(variance > 0, (bads - expected) / F.sqrt(variance))


def calibration_summary(calibrated: DataFrame) -> DataFrame:
    """Per role x PD type (``ttc``/``pit``): actual vs predicted bads, z, light."""
    rows = calibrated.where(F.col(TARGET).isNotNull())
    long = rows.select(
        "sample_role", TARGET,
        F.explode(F.array(
            F.struct(F.lit("ttc").alias("pd_type"), F.col("pd").alias("p")),
            F.struct(F.lit("pit").alias("pd_type"), F.col("pd_pit").alias("p")),
        )).alias("_x"),
    ).select("sample_role", TARGET, "_x.pd_type", "_x.p")
    agg = long.groupBy("sample_role", "pd_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(TARGET).cast("bigint").alias("bads"),
        F.sum("p").alias("_exp"),
        F.sum(F.col("p") * (1 - F.col("p"))).alias("_var"),
    )
    z = _z(F.col("bads"), F.col("_exp"), F.col("_var"))
    return agg.select(
        "sample_role", "pd_type", "loans", "bads",
        (F.col("bads") / F.col("loans")).alias("actual_bad_rate"),
        (F.col("_exp") / F.col("loans")).alias("predicted_bad_rate"),
        F.when(F.col("_exp") != 0, F.col("bads") / F.col("_exp")).alias("ratio_actual_to_predicted"),
        z.alias("z"),
        traffic_light(z).alias("traffic_light"),
    )


def calibration_bands(banded_calibrated: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Per evaluation role x band: calibrated PD against actual bads, z, light."""
    roles = roles or EVALUATION_ROLES
    rows = banded_calibrated.where(F.col(TARGET).isNotNull() & F.col("sample_role").isin(*roles))
    agg = rows.groupBy("sample_role", "band").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(TARGET).cast("bigint").alias("bads"),
        F.sum("pd_pit").alias("_exp"),
        F.sum(F.col("pd_pit") * (1 - F.col("pd_pit"))).alias("_var"),
        F.avg("pd").alias("predicted_pd_ttc"),
    )
    z = _z(F.col("bads"), F.col("_exp"), F.col("_var"))
    return agg.select(
        "sample_role", "band", "loans", "bads",
        (F.col("bads") / F.col("loans")).alias("actual_bad_rate"),
        (F.col("_exp") / F.col("loans")).alias("predicted_pd_pit"),
        "predicted_pd_ttc",
        z.alias("z"),
        traffic_light(z).alias("traffic_light"),
    )


def traffic_light_matrix(bands: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Band x role pivot of the calibration lights."""
    roles = roles or EVALUATION_ROLES
    return bands.groupBy("band").pivot("sample_role", roles).agg(F.first("traffic_light"))


def score_to_pd(summary: DataFrame, offset: float, factor: float, a: float, b: float) -> DataFrame:
    """TTC and PIT PD for every integer score from the lowest to the highest.

    The span is bounded by the points scale (a few hundred integers).
    """
    scores = summary.select(F.explode(F.sequence("min_score", "max_score")).alias("score"))
    ttc = 1.0 / (1.0 + F.exp((F.col("score") - F.lit(offset)) / F.lit(factor)))
    return scores.select(
        F.col("score").cast("bigint").alias("score"), ttc.alias("pd_ttc"),
        pit_pd(ttc, a, b).alias("pd_pit"),
    )


# -- reference SQL (DuckDB) for the scorecard given as a bin specification -----------
def _logit_sql(p: str) -> str:
    q = f"least(greatest({p}, 1e-6), 1 - 1e-6)"
    return f"ln({q} / (1 - {q}))"


def _calibration_sql() -> dict[str, str]:
    from vintagecard.operators.scorecard import SCORE_PORTFOLIO_SQL, SCORE_SUMMARY_SQL, scaling

    factor, offset = scaling()
    terms = """ab AS (SELECT (SELECT first(coef) FROM score_spec WHERE feature = 'calib_a') AS a,
                      (SELECT first(coef) FROM score_spec WHERE feature = 'calib_b') AS b)"""
    apply = f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}), {terms}
SELECT loan_id, sample_role, orig_year, target_bad_24m, score, pd,
  1 / (1 + exp(-(ab.a + ab.b * {_logit_sql('pd')}))) AS pd_pit
FROM sp, ab
"""
    summary = f"""
WITH c AS ({apply}),
l AS (SELECT sample_role, target_bad_24m AS y, unnest(['ttc', 'pit']) AS pd_type, unnest([pd, pd_pit]) AS p
      FROM c WHERE target_bad_24m IS NOT NULL),
g AS (SELECT sample_role, pd_type, count(*) AS loans, sum(y)::BIGINT AS bads, sum(p) AS e, sum(p * (1 - p)) AS v
      FROM l GROUP BY ALL),
z AS (SELECT *, CASE WHEN v > 0 THEN (bads - e) / sqrt(v) END AS z FROM g)
SELECT sample_role, pd_type, loans, bads, bads / loans AS actual_bad_rate, e / loans AS predicted_bad_rate,
  CASE WHEN e <> 0 THEN bads / e END AS ratio_actual_to_predicted, z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light
FROM z
"""
    lookup = f"""
WITH s AS ({SCORE_SUMMARY_SQL}), {terms},
r AS (SELECT unnest(generate_series(s.min_score, s.max_score)) AS score FROM s),
t AS (SELECT score::BIGINT AS score, 1 / (1 + exp((score - {offset!r}) / {factor!r})) AS pd_ttc FROM r)
SELECT score, pd_ttc, 1 / (1 + exp(-(ab.a + ab.b * {_logit_sql('pd_ttc')}))) AS pd_pit FROM t, ab
"""
    return {"apply": apply, "summary": summary, "lookup": lookup}


APPLY_CALIBRATION_SQL = _calibration_sql()["apply"]
CALIBRATION_SUMMARY_SQL = _calibration_sql()["summary"]
SCORE_TO_PD_SQL = _calibration_sql()["lookup"]


def _band_calibration_sql() -> dict[str, str]:
    from vintagecard.operators.validation import banded_ctes

    roles = ", ".join(f"'{r}'" for r in EVALUATION_ROLES)
    bands = f"""
WITH {banded_ctes()},
ab AS (SELECT (SELECT first(coef) FROM score_spec WHERE feature = 'calib_a') AS a,
              (SELECT first(coef) FROM score_spec WHERE feature = 'calib_b') AS b),
c AS (SELECT bd.*, 1 / (1 + exp(-(ab.a + ab.b * {_logit_sql('pd')}))) AS pd_pit FROM bd, ab),
g AS (SELECT sample_role, band, count(*) AS loans, sum(target_bad_24m)::BIGINT AS bads, sum(pd_pit) AS e,
        sum(pd_pit * (1 - pd_pit)) AS v, avg(pd) AS predicted_pd_ttc
      FROM c WHERE target_bad_24m IS NOT NULL AND sample_role IN ({roles}) GROUP BY ALL),
z AS (SELECT *, CASE WHEN v > 0 THEN (bads - e) / sqrt(v) END AS z FROM g)
SELECT sample_role, band, loans, bads, bads / loans AS actual_bad_rate, e / loans AS predicted_pd_pit,
  predicted_pd_ttc, z,
  CASE WHEN z IS NULL THEN 'n/a' WHEN abs(z) < 1.96 THEN 'green' WHEN abs(z) < 2.58 THEN 'amber' ELSE 'red' END
    AS traffic_light
FROM z
"""
    matrix = f"""
WITH b AS ({bands})
SELECT band, {", ".join(f"first(traffic_light) FILTER (WHERE sample_role = '{r}') AS {r}" for r in EVALUATION_ROLES)}
FROM b GROUP BY band
"""
    return {"bands": bands, "matrix": matrix}


CALIBRATION_BANDS_SQL = _band_calibration_sql()["bands"]
TRAFFIC_LIGHT_MATRIX_SQL = _band_calibration_sql()["matrix"]
