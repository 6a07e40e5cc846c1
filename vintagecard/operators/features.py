"""Modelling table: origination features joined to outcome labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagecard.functions.clean import term_bucket

NUMERIC_FEATURES = [
    "credit_score", "orig_ltv", "orig_cltv", "orig_dti", "orig_interest_rate",
    "rate_spread", "orig_upb", "num_borrowers", "mi_pct",
]
CATEGORICAL_FEATURES = [
    "occupancy_status", "loan_purpose", "channel", "property_type",
    "first_time_homebuyer_flag", "term_bucket", "num_units", "relief_refi_flag",
    "has_secondary_financing",
]
TARGET = "target_bad_24m"

MODEL_BASE_COLUMNS = [
    "loan_id", "orig_year", "orig_quarter", "sample_role", TARGET,
    "credit_score", "orig_ltv", "orig_cltv", "orig_dti", "orig_interest_rate",
    "rate_spread", "orig_upb", "num_borrowers", "mi_pct", "occupancy_status",
    "loan_purpose", "channel", "property_type", "first_time_homebuyer_flag",
    "term_bucket", "num_units", "relief_refi_flag", "has_secondary_financing",
    "vantage_score4", "property_state",
]

COHORT = ["orig_year", "orig_quarter", "term_bucket"]


def cohort_means(loans: DataFrame) -> DataFrame:
    """Mean rate per (year, quarter, term bucket) cohort.

    The key space is bounded by construction (two-digit year x one-character
    quarter x three buckets, at most a few thousand rows), so the result is
    always safe to broadcast back onto the loans.
    """
    rate = F.col("orig_interest_rate").cast("decimal(18,9)")
    return (
        loans.select(*COHORT[:2], term_bucket(F.col("orig_loan_term")).alias("term_bucket"), rate.alias("_r"))
        .groupBy(*COHORT)
        .agg(F.avg("_r").alias("cohort_mean_rate"))
    )


def _with_spread(loans: DataFrame) -> DataFrame:
    """Loans plus term bucket, cohort mean rate and the rounded rate spread."""
    means = cohort_means(loans)
    base = loans.withColumn("term_bucket", term_bucket(F.col("orig_loan_term")))
    cond = [base[c].eqNullSafe(means[c]) for c in COHORT]
    joined = base.join(F.broadcast(means), cond, "left").drop(*[means[c] for c in COHORT])
    spread = F.round(F.col("orig_interest_rate").cast("decimal(18,9)") - F.col("cohort_mean_rate"), 4)
    return joined.withColumn("rate_spread", spread.cast("double"))


def cohort_rate_spread(loans: DataFrame) -> DataFrame:
    """Per loan row: its cohort, rate, cohort mean rate and rate spread."""
    return _with_spread(loans).select(
        "loan_id", "orig_year", "orig_quarter", "term_bucket",
        F.col("orig_interest_rate").cast("double").alias("orig_interest_rate"),
        F.col("cohort_mean_rate").cast("double").alias("cohort_mean_rate"),
        "rate_spread",
    )


def loan_features(loans: DataFrame, *more: str) -> DataFrame:
    """Keys, 18 features and two reporting columns of each loan row, and any ``more`` of its columns."""
    return _with_spread(loans).select(
        "loan_id", "orig_year", "orig_quarter", "credit_score", "orig_ltv", "orig_cltv",
        "orig_dti", F.col("orig_interest_rate").cast("double").alias("orig_interest_rate"),
        "rate_spread", F.col("orig_upb").cast("double").alias("orig_upb"), "num_borrowers",
        "mi_pct", "occupancy_status", "loan_purpose", "channel", "property_type",
        "first_time_homebuyer_flag", "term_bucket",
        F.col("num_units").cast("string").alias("num_units"),
        F.when(F.col("relief_refinance_indicator") == "Y", "Y").otherwise("N").alias("relief_refi_flag"),
        F.when(F.col("orig_cltv") > F.col("orig_ltv"), "Y").otherwise("N").alias("has_secondary_financing"),
        "vantage_score4", "property_state", *more,
    )


def model_base(loans: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Keys, role, target, 18 features and two reporting columns per loan.

    Inner join on ``loan_id`` (sort-merge at scale; AQE splits a skewed key).
    """
    labels = outcomes.select("loan_id", "sample_role", TARGET)
    return loan_features(loans).join(labels, "loan_id", "inner").select(*MODEL_BASE_COLUMNS)


def model_base_summary(base: DataFrame) -> DataFrame:
    """Per sample role: loans, bads, mean rate spread, share with a second score."""
    return base.groupBy("sample_role").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col(TARGET) == 1).alias("bads"),
        F.round(F.avg("rate_spread"), 4).alias("avg_rate_spread"),
        F.round(100 * F.avg(F.col("vantage_score4").isNotNull().cast("int")), 2).alias("pct_with_vantage"),
    )


def map_channel(c):
    """Retail (code R) against every other non-NULL code."""
    return F.when(c == "R", F.lit("RETAIL")).when(c.isNotNull(), F.lit("THIRD_PARTY"))


def prepare(base: DataFrame) -> DataFrame:
    """Feature preparation shared by every sample: channel becomes retail/third party."""
    return base.withColumn("channel", map_channel(F.col("channel")))


# -- reference SQL (DuckDB) over the raw record tables -------------------------------
def _spread_cte() -> str:
    from vintagecard.operators.typing import TYPED_LOANS_SQL

    return f"""loans AS ({TYPED_LOANS_SQL}),
tb AS (SELECT *, CASE WHEN orig_loan_term <= 180 THEN 'TERM_15Y_OR_LESS'
                      WHEN orig_loan_term <= 240 THEN 'TERM_16_20Y' ELSE 'TERM_OVER_20Y' END AS term_bucket
       FROM loans),
cm AS (SELECT orig_year, orig_quarter, term_bucket, avg(orig_interest_rate::DOUBLE) AS cohort_mean_rate
       FROM tb GROUP BY ALL),
sp AS (SELECT tb.*, cm.cohort_mean_rate,
         round(tb.orig_interest_rate::DOUBLE - cm.cohort_mean_rate, 4) AS rate_spread
       FROM tb LEFT JOIN cm ON tb.orig_year IS NOT DISTINCT FROM cm.orig_year
         AND tb.orig_quarter IS NOT DISTINCT FROM cm.orig_quarter AND tb.term_bucket = cm.term_bucket)"""


COHORT_RATE_SPREAD_SQL = f"""
WITH {_spread_cte()}
SELECT loan_id, orig_year, orig_quarter, term_bucket, orig_interest_rate::DOUBLE AS orig_interest_rate,
  cohort_mean_rate, rate_spread FROM sp
"""


def _model_base_sql() -> str:
    from vintagecard.operators.labels import LABEL_OUTCOMES_SQL

    return f"""
WITH {_spread_cte()}, o AS ({LABEL_OUTCOMES_SQL})
SELECT sp.loan_id, sp.orig_year, sp.orig_quarter, o.sample_role, o.target_bad_24m,
  sp.credit_score, sp.orig_ltv, sp.orig_cltv, sp.orig_dti, sp.orig_interest_rate::DOUBLE AS orig_interest_rate,
  sp.rate_spread, sp.orig_upb::DOUBLE AS orig_upb, sp.num_borrowers, sp.mi_pct, sp.occupancy_status,
  sp.loan_purpose, sp.channel, sp.property_type, sp.first_time_homebuyer_flag, sp.term_bucket,
  sp.num_units::VARCHAR AS num_units,
  CASE WHEN sp.relief_refinance_indicator = 'Y' THEN 'Y' ELSE 'N' END AS relief_refi_flag,
  CASE WHEN sp.orig_cltv > sp.orig_ltv THEN 'Y' ELSE 'N' END AS has_secondary_financing,
  sp.vantage_score4, sp.property_state
FROM sp JOIN o USING (loan_id)
"""


MODEL_BASE_SQL = _model_base_sql()

MODEL_BASE_SUMMARY_SQL = f"""
WITH mb AS ({MODEL_BASE_SQL})
SELECT sample_role, count(*) AS loans, count(*) FILTER (WHERE target_bad_24m = 1) AS bads,
  round(avg(rate_spread), 4) AS avg_rate_spread,
  round(100 * avg(CASE WHEN vantage_score4 IS NOT NULL THEN 1 ELSE 0 END), 2) AS pct_with_vantage
FROM mb GROUP BY sample_role
"""
