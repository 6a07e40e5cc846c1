"""Outcome labelling: 24-month default windows, targets and sample roles.

The panel is cut to one row per loan (filter on loan age, then a partial and
final hash aggregate on ``loan_id``) before it meets the loan table, so the
only large join is one-row-per-loan on the right side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagecard.functions.clean import md5_bucket

HORIZON_MONTHS = 24
CREDIT_EVENT_CODES = ["02", "03", "09", "15"]
PREPAID_CODE = "01"

# Sample roles in reporting order.
ROLES = ["train", "test", "oot", "covid_holdout", "oot_recent", "monitor"]

EVENT_FLAGS = [
    "ever_90dpd_raw", "ever_90dpd", "ever_reo", "credit_termination", "left_pool",
    "prepaid", "any_forbearance", "dq90_while_in_forbearance", "any_disaster_dq",
    "any_modification",
]

OUTCOME_COLUMNS = [
    "loan_id", "orig_year", "first_payment_date", "max_age_observed", "window_complete",
    *EVENT_FLAGS, "months_to_default", "target_bad_24m", "target_bad_24m_raw",
    "sample_role", "as_of_month",
]


def as_of_month(panel: DataFrame) -> DataFrame:
    """One row: the latest reporting month of the whole panel."""
    return panel.agg(F.max("period_month").alias("as_of_month"))


def _event_tests() -> dict[str, Column]:
    """Per-row tests; each may be NULL (three-valued, as in SQL)."""
    dq90 = F.col("dq_months") >= 3
    not_relief = (F.coalesce(F.col("borrower_assistance_code"), F.lit("")) != "F") & (
        F.coalesce(F.col("dq_due_to_disaster"), F.lit("")) != "Y"
    )
    code = F.col("zero_balance_code")
    return {
        "ever_90dpd_raw": dq90,
        "ever_90dpd": dq90 & not_relief,
        "ever_reo": F.col("is_reo"),
        "credit_termination": code.isin(*CREDIT_EVENT_CODES),
        "left_pool": code.isNotNull(),
        "prepaid": code == PREPAID_CODE,
        "any_forbearance": F.col("borrower_assistance_code") == "F",
        "dq90_while_in_forbearance": dq90 & (F.col("borrower_assistance_code") == "F"),
        "any_disaster_dq": F.col("dq_due_to_disaster") == "Y",
        "any_modification": F.col("modification_flag").isin("Y", "P"),
    }


def window_event_aggregates(horizon: int = HORIZON_MONTHS) -> list[Column]:
    """Aggregate expressions of the outcome window (rows must be pre-filtered).

    ``bool_or`` gives true if any row passes, false if rows only fail and NULL
    if every test is NULL.  All of them combine partially on the map side, so
    a loan with a huge history never lands whole in one task.
    """
    tests = _event_tests()
    default_test = tests["ever_90dpd"] | tests["ever_reo"] | tests["credit_termination"]
    aggs = [F.max("loan_age").alias("max_age_observed")]
    aggs += [F.bool_or(tests[name]).alias(name) for name in EVENT_FLAGS]
    aggs.append(F.min(F.when(default_test, F.col("loan_age"))).alias("months_to_default"))
    return aggs


def window_events(panel: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Per loan, the events of loan ages 0..horizon inclusive.

    One row per loan id present in that window (orphans included).
    """
    return (
        panel.where(F.col("loan_age").between(0, horizon))
        .groupBy("loan_id")
        .agg(*window_event_aggregates(horizon))
    )


def merge_events(known: DataFrame, new: DataFrame) -> DataFrame:
    """Window events of all loan months from those of two parts of the months.

    Each event is a maximum, a minimum or an "or" over the months, NULL where
    no month says anything, so the parts can be merged in any order and a month
    may be in both.
    """
    def both(pick, name: str) -> Column:
        return pick(F.col(f"known.{name}"), F.col(f"new.{name}")).alias(name)

    joined = known.alias("known").join(new.alias("new"), F.col("known.loan_id") == F.col("new.loan_id"), "full")
    return joined.select(
        both(F.coalesce, "loan_id"),
        both(F.greatest, "max_age_observed"),
        *[both(F.greatest, name) for name in EVENT_FLAGS],
        both(F.least, "months_to_default"),
    )


def sample_role(window_complete: Column, orig_year: Column, loan_id: Column) -> Column:
    """First match: immature window, COVID years, 2016-19, 2022+, hash split."""
    return (
        F.when(~F.coalesce(window_complete, F.lit(False)), F.lit("monitor"))
        .when(orig_year.between(2020, 2021), F.lit("covid_holdout"))
        .when(orig_year.between(2016, 2019), F.lit("oot"))
        .when(orig_year >= 2022, F.lit("oot_recent"))
        .when(md5_bucket(loan_id, 10) < 7, F.lit("train"))
        .otherwise(F.lit("test"))
    )


def label_from_events(
    loans: DataFrame, events: DataFrame, as_of: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Join loans to their window events and the as-of month and label them.

    ``as_of`` is a one-row, one-column DataFrame used as a scalar subquery:
    Spark evaluates it once and ships the single value to every task.
    """
    joined = loans.select("loan_id", "orig_year", "first_payment_date").join(
        events, "loan_id", "left"
    ).withColumn("as_of_month", as_of.scalar())
    window_complete = F.add_months(F.col("first_payment_date"), horizon - 1) <= F.col("as_of_month")
    bad = F.coalesce(F.col("ever_90dpd") | F.col("ever_reo") | F.col("credit_termination"), F.lit(False))
    bad_raw = F.coalesce(
        F.col("ever_90dpd_raw") | F.col("ever_reo") | F.col("credit_termination"), F.lit(False)
    )
    labelled = joined.withColumn("window_complete", window_complete)
    labelled = labelled.select(
        "loan_id", "orig_year", "first_payment_date", "max_age_observed", "window_complete",
        *EVENT_FLAGS, "months_to_default",
        F.when(F.col("window_complete"), bad.cast("bigint")).alias("target_bad_24m"),
        F.when(F.col("window_complete"), bad_raw.cast("bigint")).alias("target_bad_24m_raw"),
        sample_role(F.col("window_complete"), F.col("orig_year"), F.col("loan_id")).alias("sample_role"),
        "as_of_month",
    )
    return labelled


def label_outcomes(loans: DataFrame, panel: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Every loan row with its 24-month outcome, raw outcome and sample role."""
    return label_from_events(loans, window_events(panel, horizon), as_of_month(panel), horizon)


def select_sample(df: DataFrame, roles: str | list[str], labeled_only: bool = False) -> DataFrame:
    """Rows of the given sample role(s), optionally only those with a target."""
    roles = [roles] if isinstance(roles, str) else list(roles)
    out = df.where(F.col("sample_role").isin(*roles))
    return out.where(F.col("target_bad_24m").isNotNull()) if labeled_only else out


def vintage_default_rates(outcomes: DataFrame) -> DataFrame:
    """Per origination year: roles, volumes, raw and adjusted bad rates."""
    return (
        outcomes.groupBy("orig_year")
        .agg(
            F.array_join(F.sort_array(F.collect_set("sample_role")), ",").alias("roles"),
            F.count(F.lit(1)).alias("loans"),
            F.count("target_bad_24m").alias("labeled"),
            F.count_if(F.col("target_bad_24m") == 1).alias("bads"),
            F.round(100 * F.avg("target_bad_24m_raw"), 3).alias("bad_rate_raw_pct"),
            F.round(100 * F.avg("target_bad_24m"), 3).alias("bad_rate_pct"),
            F.round(
                100 * F.avg(F.when(F.coalesce(F.col("any_forbearance"), F.lit(False)), 1).otherwise(0)), 2
            ).alias("pct_ever_forbearance"),
        )
    )


def vintage_default_curves(outcomes: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Per vintage and loan age: defaults at that age, up to it, and their share of labelled loans."""
    at_age = [F.count_if((F.col("target_bad_24m") == 1) & (F.col("months_to_default") == a)) for a in range(horizon + 1)]
    years = (
        outcomes.where(F.col("target_bad_24m").isNotNull())
        .groupBy("orig_year").agg(F.count("*").alias("loans"), F.array(*at_age).alias("by_age"))
    )
    so_far = F.aggregate(F.slice("by_age", 1, F.col("age") + 1), F.lit(0).cast("bigint"), lambda total, n: total + n)
    return years.select("*", F.posexplode("by_age").alias("age", "defaults")).select(
        "orig_year", F.col("age").cast("bigint").alias("loan_age"), "loans", "defaults",
        so_far.alias("cumulative_defaults"), (so_far / F.col("loans")).alias("cumulative_rate"),
    )


def sample_summary(outcomes: DataFrame) -> DataFrame:
    """Per sample role: loans, bads, bad rate and the span of vintages."""
    return outcomes.groupBy("sample_role").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("target_bad_24m") == 1).alias("bads"),
        F.round(100 * F.avg("target_bad_24m"), 3).alias("bad_rate_pct"),
        F.min("orig_year").alias("first_year"),
        F.max("orig_year").alias("last_year"),
    )


# -- reference SQL (DuckDB) over the raw record tables -------------------------------
def _typed_ctes() -> str:
    from vintagecard.operators.typing import TYPED_LOANS_SQL, TYPED_PANEL_SQL

    return f"loans AS ({TYPED_LOANS_SQL}), panel AS ({TYPED_PANEL_SQL})"


AS_OF_MONTH_SQL = f"WITH {_typed_ctes()} SELECT max(period_month) AS as_of_month FROM panel"

WINDOW_EVENTS_BODY_SQL = """
SELECT loan_id,
  max(loan_age) AS max_age_observed,
  bool_or(dq_months >= 3) AS ever_90dpd_raw,
  bool_or(dq_months >= 3 AND coalesce(borrower_assistance_code, '') <> 'F'
          AND coalesce(dq_due_to_disaster, '') <> 'Y') AS ever_90dpd,
  bool_or(is_reo) AS ever_reo,
  bool_or(zero_balance_code IN ('02', '03', '09', '15')) AS credit_termination,
  bool_or(zero_balance_code IS NOT NULL) AS left_pool,
  bool_or(zero_balance_code = '01') AS prepaid,
  bool_or(borrower_assistance_code = 'F') AS any_forbearance,
  bool_or(dq_months >= 3 AND borrower_assistance_code = 'F') AS dq90_while_in_forbearance,
  bool_or(dq_due_to_disaster = 'Y') AS any_disaster_dq,
  bool_or(modification_flag IN ('Y', 'P')) AS any_modification,
  min(CASE WHEN (dq_months >= 3 AND coalesce(borrower_assistance_code, '') <> 'F'
                 AND coalesce(dq_due_to_disaster, '') <> 'Y')
             OR is_reo OR zero_balance_code IN ('02', '03', '09', '15')
           THEN loan_age END) AS months_to_default
FROM panel WHERE loan_age BETWEEN 0 AND 24 GROUP BY loan_id
"""

WINDOW_EVENTS_SQL = f"WITH {_typed_ctes()} {WINDOW_EVENTS_BODY_SQL}"

LABEL_OUTCOMES_SQL = f"""
WITH {_typed_ctes()},
events AS ({WINDOW_EVENTS_BODY_SQL}),
latest AS (SELECT max(period_month) AS as_of_month FROM panel),
j AS (
  SELECT l.loan_id, l.orig_year, l.first_payment_date, e.max_age_observed,
    (l.first_payment_date + INTERVAL 23 MONTH)::DATE <= a.as_of_month AS window_complete,
    e.ever_90dpd_raw, e.ever_90dpd, e.ever_reo, e.credit_termination, e.left_pool, e.prepaid,
    e.any_forbearance, e.dq90_while_in_forbearance, e.any_disaster_dq, e.any_modification,
    e.months_to_default, a.as_of_month,
    coalesce(e.ever_90dpd OR e.ever_reo OR e.credit_termination, false) AS bad,
    coalesce(e.ever_90dpd_raw OR e.ever_reo OR e.credit_termination, false) AS bad_raw
  FROM loans l LEFT JOIN events e USING (loan_id) CROSS JOIN latest a
)
SELECT loan_id, orig_year, first_payment_date, max_age_observed, window_complete,
  ever_90dpd_raw, ever_90dpd, ever_reo, credit_termination, left_pool, prepaid, any_forbearance,
  dq90_while_in_forbearance, any_disaster_dq, any_modification, months_to_default,
  CASE WHEN window_complete THEN CASE WHEN bad THEN 1 ELSE 0 END END::BIGINT AS target_bad_24m,
  CASE WHEN window_complete THEN CASE WHEN bad_raw THEN 1 ELSE 0 END END::BIGINT AS target_bad_24m_raw,
  CASE
    WHEN NOT coalesce(window_complete, false) THEN 'monitor'
    WHEN orig_year BETWEEN 2020 AND 2021 THEN 'covid_holdout'
    WHEN orig_year BETWEEN 2016 AND 2019 THEN 'oot'
    WHEN orig_year >= 2022 THEN 'oot_recent'
    WHEN ('0x' || substr(md5(loan_id), 1, 8))::BIGINT % 10 < 7 THEN 'train'
    ELSE 'test'
  END AS sample_role,
  as_of_month
FROM j
"""

VINTAGE_DEFAULT_RATES_SQL = f"""
WITH o AS ({LABEL_OUTCOMES_SQL})
SELECT orig_year,
  string_agg(DISTINCT sample_role, ',' ORDER BY sample_role) AS roles,
  count(*) AS loans,
  count(target_bad_24m) AS labeled,
  count(*) FILTER (WHERE target_bad_24m = 1) AS bads,
  round(100 * avg(target_bad_24m_raw), 3) AS bad_rate_raw_pct,
  round(100 * avg(target_bad_24m), 3) AS bad_rate_pct,
  round(100 * avg(CASE WHEN coalesce(any_forbearance, false) THEN 1 ELSE 0 END), 2) AS pct_ever_forbearance
FROM o GROUP BY orig_year
"""

SAMPLE_SUMMARY_SQL = f"""
WITH o AS ({LABEL_OUTCOMES_SQL})
SELECT sample_role, count(*) AS loans,
  count(*) FILTER (WHERE target_bad_24m = 1) AS bads,
  round(100 * avg(target_bad_24m), 3) AS bad_rate_pct,
  min(orig_year) AS first_year, max(orig_year) AS last_year
FROM o GROUP BY sample_role
"""
