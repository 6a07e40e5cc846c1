"""Data-quality profiles and integrity rules over typed loans and panel.

Profiles unpivot the fields once (an ``Expand`` in the plan) and aggregate
everything in a single pass; integrity rules take one aggregate per table
plus key aggregates and anti joins, never one scan per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagecard.operators.binning import exact_quantiles

NUMERIC_PROFILE_FIELDS = [
    "credit_score", "vantage_score4", "orig_ltv", "orig_cltv", "orig_dti",
    "orig_interest_rate", "orig_upb", "mi_pct", "num_units", "num_borrowers",
    "orig_loan_term",
]

CATEGORY_PROFILE_FIELDS = [
    "first_time_homebuyer_flag", "occupancy_status", "channel", "loan_purpose",
    "property_type", "property_state", "relief_refinance_indicator",
    "special_eligibility_program",
]

MISSING_VALUE = "<MISSING>"

# Integrity rules: id -> (table, short description).
RULES = {
    "L01": ("loans", "surplus loan rows (rows - distinct loan ids)"),
    "L02": ("loans", "loans with no performance history"),
    "L03": ("loans", "credit score missing or out of range"),
    "L04": ("loans", "DTI missing"),
    "L05": ("loans", "DTI above 65"),
    "L06": ("loans", "CLTV below LTV"),
    "L07": ("loans", "interest rate <= 0 or > 15"),
    "L08": ("loans", "first payment date missing"),
    "L09": ("loans", "maturity before first payment"),
    "P01": ("performance", "duplicated (loan, month) keys"),
    "P02": ("performance", "panel loan ids without an origination record"),
    "P03": ("performance", "status XX (not yet reported)"),
    "P04": ("performance", "status not numeric, RA or XX"),
    "P05": ("performance", "negative loan age"),
}


def vintage_sanity(loans: DataFrame) -> DataFrame:
    """Per origination year: loans, mean score, missing score/DTI shares, mean rate."""
    return loans.groupBy("orig_year").agg(
        F.count(F.lit(1)).alias("loans"),
        F.round(F.avg("credit_score"), 0).cast("double").alias("avg_credit_score"),
        F.round(100 * F.avg(F.col("credit_score").isNull().cast("int")), 2).cast("double").alias("pct_score_missing"),
        F.round(100 * F.avg(F.col("orig_dti").isNull().cast("int")), 2).cast("double").alias("pct_dti_missing"),
        F.round(F.avg("orig_interest_rate"), 2).cast("double").alias("avg_rate"),
    )


def panel_coverage(panel: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Rows, distinct loans, first and last month and rows without a month.

    ``approximate`` swaps the exact distinct count (a shuffle of every
    distinct loan id) for a HyperLogLog++ sketch with relative error ``rsd``.
    """
    loans = (
        F.approx_count_distinct("loan_id", rsd=rsd) if approximate else F.count_distinct("loan_id")
    )
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        loans.cast("bigint").alias("loans"),
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
        F.count_if(F.col("period_month").isNull()).alias("null_months"),
    )


def _long_numeric(loans: DataFrame, fields: list[str], by: str) -> DataFrame:
    """(by, field, value) with every field as double; NULL values kept."""
    cast = loans.select(by, *[F.col(f).cast("double").alias(f) for f in fields])
    return cast.unpivot([by], fields, "field", "value")


def numeric_profile(
    loans: DataFrame,
    fields: list[str] | None = None,
    by: str = "orig_year",
    exact: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per ``by`` x field: counts, missing share, min, p01/p50/p99, max, mean.

    The default percentiles are ``percentile_approx`` (a mergeable sketch
    whose rank error is 1/``accuracy``); ``exact`` switches to linearly
    interpolated exact percentiles, rounded to 6 dp, for audits.
    """
    fields = fields or NUMERIC_PROFILE_FIELDS
    long = _long_numeric(loans, fields, by).withColumn("feature", F.struct(by, "field"))
    probs = [0.01, 0.5, 0.99]
    sketch = [] if exact else [F.percentile_approx(F.col("value"), probs, accuracy).alias("_q")]
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("_mean"),
        *sketch,
    )
    if exact:
        values = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        quantiles = exact_quantiles(values, probs).groupBy("feature").agg(
            F.array_sort(F.collect_list(F.struct("p", F.round("value", 6).alias("value"))))["value"].alias("_q")
        )
        agg = agg.join(quantiles, "feature", "left")
    return agg.select(
        "feature.*", "n", "n_missing",
        F.round(100 * F.col("n_missing") / F.col("n"), 2).alias("pct_missing"),
        "min_value", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p01", "p50", "p99"])], "max_value",
        F.round("_mean", 3).alias("mean_value"),
    )


def category_profile(
    loans: DataFrame, fields: list[str] | None = None, by: str = "orig_year"
) -> DataFrame:
    """Per ``by`` x field x value: count and share, NULL shown as ``<MISSING>``.

    Shares are taken over the counts, one row for each value, so no task has to
    hold a whole year of loans.
    """
    fields = fields or CATEGORY_PROFILE_FIELDS
    long = loans.select(by, *[F.col(f).cast("string") for f in fields]).unpivot(
        [by], fields, "field", "value"
    )
    counts = long.groupBy(by, "field", F.coalesce("value", F.lit(MISSING_VALUE)).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy(by, "field"))
    return counts.select(by, "field", "value", "n", F.round(100 * F.col("n") / total, 2).alias("pct"))


def integrity_rules(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """The fourteen loan and panel rules with failing and checked counts.

    Both tables are read once: each is reduced to counts per loan id, the counts
    meet in one join and are added up.  A NULL comparison never fails.
    """
    status, n = F.col("dq_status_raw"), F.count(F.lit(1))
    # A month's re-sent rows are counted first, so that a hot loan is reduced before it moves.
    months = panel.groupBy("loan_id", "period_month").agg(
        n.alias("rows"),
        F.count_if(status == "XX").alias("P03"),
        F.count_if(status.isNotNull() & F.col("dq_months").isNull() & ~status.isin("RA", "XX")).alias("P04"),
        F.count_if(F.col("loan_age") < 0).alias("P05"),
    )
    histories = months.groupBy("loan_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "P03", "P04", "P05")], F.count_if(F.col("rows") > 1).alias("P01")
    )
    by_loan = loans.groupBy("loan_id").agg(
        n.alias("loan_rows"),
        F.count_if(F.col("credit_score").isNull()).alias("L03"),
        F.count_if(F.col("orig_dti").isNull()).alias("L04"),
        F.count_if(F.col("orig_dti") > 65).alias("L05"),
        F.count("orig_dti").alias("with_dti"),
        F.count_if(F.col("orig_cltv") < F.col("orig_ltv")).alias("L06"),
        F.count_if(F.col("orig_cltv").isNotNull() & F.col("orig_ltv").isNotNull()).alias("with_ltvs"),
        F.count_if((F.col("orig_interest_rate") <= 0) | (F.col("orig_interest_rate") > 15)).alias("L07"),
        F.count_if(F.col("first_payment_date").isNull()).alias("L08"),
        F.count_if(F.col("maturity_date") < F.col("first_payment_date")).alias("L09"),
    )
    joined = by_loan.withColumnRenamed("loan_id", "_loan").join(histories, F.col("_loan") == F.col("loan_id"), "full")
    is_loan, has_history = F.col("loan_rows").isNotNull(), F.col("rows").isNotNull()
    added = [c for df in (by_loan, histories) for c in df.columns if c != "loan_id"]
    total = joined.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in added],
        F.count("_loan").alias("loan_ids"),
        F.coalesce(F.sum(F.when(is_loan & ~has_history, F.col("loan_rows"))), F.lit(0)).alias("L02"),
        F.count_if(has_history).alias("panel_ids"),
        F.count_if(has_history & ~is_loan).alias("P02"),
    ).withColumn("L01", F.col("loan_rows") - F.col("loan_ids"))
    checked = {"L05": "with_dti", "L06": "with_ltvs", "P02": "panel_ids"}
    rules = F.array(*[
        F.struct(
            F.lit(rule_id).alias("rule_id"), F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.col(rule_id).cast("bigint").alias("failing"),
            F.col(checked.get(rule_id, "loan_rows" if rule_id[0] == "L" else "rows")).cast("bigint").alias("checked"),
        )
        for rule_id, (table, rule, *_) in RULES.items()
    ])
    return total.select(F.inline(rules)).withColumn(
        "pct_failing", F.round(100 * F.try_divide(F.col("failing"), F.col("checked")), 3)
    )


def missing_explained(
    loans: DataFrame,
    field: str = "orig_dti",
    cause: str = "relief_refinance_indicator",
    first_year: int = 2008,
    last_year: int = 2016,
) -> DataFrame:
    """Per year in a span: missing ``field`` rows and how many have ``cause`` = Y."""
    missing = F.col(field).isNull()
    return (
        loans.where(F.col("orig_year").between(first_year, last_year))
        .groupBy("orig_year")
        .agg(
            F.count_if(missing).alias("missing_dti"),
            F.count_if(missing & (F.col(cause) == "Y")).alias("relief_refi_missing"),
        )
        .withColumn(
            "pct_relief",
            F.round(100 * F.try_divide(F.col("relief_refi_missing"), F.col("missing_dti")), 1),
        )
    )


# -- reference SQL (DuckDB) over the raw record tables -------------------------------
def _loans_cte() -> str:
    from vintagecard.operators.typing import TYPED_LOANS_SQL

    return f"loans AS ({TYPED_LOANS_SQL})"


def _panel_cte() -> str:
    from vintagecard.operators.typing import TYPED_PANEL_SQL

    return f"panel AS ({TYPED_PANEL_SQL})"


VINTAGE_SANITY_SQL = f"""
WITH {_loans_cte()}
SELECT orig_year, count(*) AS loans,
  round(avg(credit_score), 0)::DOUBLE AS avg_credit_score,
  round(100 * avg(CASE WHEN credit_score IS NULL THEN 1 ELSE 0 END), 2)::DOUBLE AS pct_score_missing,
  round(100 * avg(CASE WHEN orig_dti IS NULL THEN 1 ELSE 0 END), 2)::DOUBLE AS pct_dti_missing,
  round(avg(orig_interest_rate), 2)::DOUBLE AS avg_rate
FROM loans GROUP BY orig_year
"""

PANEL_COVERAGE_SQL = f"""
WITH {_panel_cte()}
SELECT count(*) AS rows, count(DISTINCT loan_id) AS loans, min(period_month) AS first_month,
  max(period_month) AS last_month, count(*) FILTER (WHERE period_month IS NULL) AS null_months
FROM panel
"""

NUMERIC_PROFILE_EXACT_SQL = f"""
WITH {_loans_cte()},
long AS (
  SELECT orig_year, unnest([{", ".join(f"'{f}'" for f in NUMERIC_PROFILE_FIELDS)}]) AS field,
    unnest([{", ".join(f"{f}::DOUBLE" for f in NUMERIC_PROFILE_FIELDS)}]) AS value
  FROM loans
)
SELECT orig_year, field, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS n_missing,
  round(100 * count(*) FILTER (WHERE value IS NULL) / count(*), 2) AS pct_missing,
  min(value) AS min_value,
  round(quantile_cont(value, 0.01), 6) AS p01,
  round(quantile_cont(value, 0.5), 6) AS p50,
  round(quantile_cont(value, 0.99), 6) AS p99,
  max(value) AS max_value, round(avg(value), 3) AS mean_value
FROM long GROUP BY orig_year, field
"""

CATEGORY_PROFILE_SQL = f"""
WITH {_loans_cte()},
long AS (
  SELECT orig_year, unnest([{", ".join(f"'{f}'" for f in CATEGORY_PROFILE_FIELDS)}]) AS field,
    unnest([{", ".join(f"{f}::VARCHAR" for f in CATEGORY_PROFILE_FIELDS)}]) AS value
  FROM loans
),
c AS (SELECT orig_year, field, coalesce(value, '<MISSING>') AS value, count(*) AS n FROM long GROUP BY ALL)
SELECT orig_year, field, value, n, round(100 * n / sum(n) OVER (PARTITION BY orig_year, field), 2) AS pct FROM c
"""

MISSING_DTI_EXPLAINED_SQL = f"""
WITH {_loans_cte()}
SELECT orig_year,
  count(*) FILTER (WHERE orig_dti IS NULL) AS missing_dti,
  count(*) FILTER (WHERE orig_dti IS NULL AND relief_refinance_indicator = 'Y') AS relief_refi_missing,
  round(100 * (count(*) FILTER (WHERE orig_dti IS NULL AND relief_refinance_indicator = 'Y'))
        / nullif(count(*) FILTER (WHERE orig_dti IS NULL), 0), 1) AS pct_relief
FROM loans WHERE orig_year BETWEEN 2008 AND 2016 GROUP BY orig_year
"""

INTEGRITY_RULES_SQL = f"""
WITH {_loans_cte()}, {_panel_cte()},
ls AS (SELECT count(*) AS n, count(DISTINCT loan_id) AS d,
  count(*) FILTER (WHERE credit_score IS NULL) AS l03,
  count(*) FILTER (WHERE orig_dti IS NULL) AS l04,
  count(*) FILTER (WHERE orig_dti > 65) AS l05, count(orig_dti) AS l05c,
  count(*) FILTER (WHERE orig_cltv < orig_ltv) AS l06,
  count(*) FILTER (WHERE orig_cltv IS NOT NULL AND orig_ltv IS NOT NULL) AS l06c,
  count(*) FILTER (WHERE orig_interest_rate <= 0 OR orig_interest_rate > 15) AS l07,
  count(*) FILTER (WHERE first_payment_date IS NULL) AS l08,
  count(*) FILTER (WHERE maturity_date < first_payment_date) AS l09 FROM loans),
ps AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE dq_status_raw = 'XX') AS p03,
  count(*) FILTER (WHERE dq_status_raw IS NOT NULL AND dq_months IS NULL
                   AND dq_status_raw NOT IN ('RA', 'XX')) AS p04,
  count(*) FILTER (WHERE loan_age < 0) AS p05 FROM panel),
pid AS (SELECT DISTINCT loan_id FROM panel),
k AS (SELECT
  (SELECT count(*) FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM pid)) AS l02,
  (SELECT count(*) FROM (SELECT loan_id, period_month FROM panel GROUP BY ALL HAVING count(*) > 1)) AS p01,
  (SELECT count(*) FROM pid WHERE loan_id NOT IN (SELECT loan_id FROM loans)) AS p02,
  (SELECT count(*) FROM pid) AS pidn),
r AS (
  SELECT 'L01' AS rule_id, 'loans' AS table_name, ls.n - ls.d AS failing, ls.n AS checked FROM ls
  UNION ALL SELECT 'L02', 'loans', k.l02, ls.n FROM ls, k
  UNION ALL SELECT 'L03', 'loans', l03, n FROM ls
  UNION ALL SELECT 'L04', 'loans', l04, n FROM ls
  UNION ALL SELECT 'L05', 'loans', l05, l05c FROM ls
  UNION ALL SELECT 'L06', 'loans', l06, l06c FROM ls
  UNION ALL SELECT 'L07', 'loans', l07, n FROM ls
  UNION ALL SELECT 'L08', 'loans', l08, n FROM ls
  UNION ALL SELECT 'L09', 'loans', l09, n FROM ls
  UNION ALL SELECT 'P01', 'performance', k.p01, ps.n FROM ps, k
  UNION ALL SELECT 'P02', 'performance', k.p02, k.pidn FROM k
  UNION ALL SELECT 'P03', 'performance', p03, n FROM ps
  UNION ALL SELECT 'P04', 'performance', p04, n FROM ps
  UNION ALL SELECT 'P05', 'performance', p05, n FROM ps
)
SELECT r.rule_id, r.table_name, t.rule, failing::BIGINT AS failing, checked::BIGINT AS checked,
  round(100 * failing / nullif(checked, 0), 3) AS pct_failing
FROM r JOIN (VALUES {", ".join(f"('{k}', '{v[1]}')" for k, v in RULES.items())}) t(rule_id, rule) USING (rule_id)
"""

LOAD_CLEAN_TABLES_SQL = f"""
WITH {_loans_cte()}, {_panel_cte()}
SELECT 'loans' AS table_name, count(*) AS rows, count(DISTINCT loan_id) AS distinct_loans FROM loans
UNION ALL
SELECT 'performance', count(*), count(DISTINCT loan_id) FROM panel
"""
