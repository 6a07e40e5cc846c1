"""Typing of raw origination and performance records.

Both functions are a single projection: no shuffle, filters and column
pruning from later stages reach the Parquet or CSV scan untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagecard.functions.clean import (
    clean,
    in_range,
    month_or_null,
    month_strict,
    null_if_code,
    to_decimal,
    to_long,
)

LOAN_COLUMNS = [
    "loan_id", "orig_year", "orig_quarter", "credit_score", "vantage_score4",
    "first_payment_date", "maturity_date", "first_time_homebuyer_flag", "msa",
    "mi_pct", "num_units", "occupancy_status", "orig_cltv", "orig_dti", "orig_upb",
    "orig_ltv", "orig_interest_rate", "channel", "ppm_flag", "amortization_type",
    "property_state", "property_type", "postal_code_3digit", "loan_purpose",
    "orig_loan_term", "num_borrowers", "seller_name", "super_conforming_flag",
    "special_eligibility_program", "relief_refinance_indicator",
    "property_valuation_method", "interest_only_indicator",
]

PANEL_COLUMNS = [
    "loan_id", "period_month", "current_upb", "dq_status_raw", "dq_months", "is_reo",
    "loan_age", "remaining_months", "modification_flag", "zero_balance_code",
    "zero_balance_date", "current_interest_rate", "estimated_ltv", "payment_deferral",
    "dq_due_to_disaster", "borrower_assistance_code", "actual_loss",
    "mi_cancellation_indicator", "servicer_name",
]


def type_loans(orig: DataFrame) -> DataFrame:
    """Raw origination records (all strings) to one typed loan row each.

    Not-available codes become NULL, bureau scores outside 300-850 are NULL,
    ``YYYYMM`` dates become the first of the month, and numbers that do not
    parse are NULL.  Re-sent records are kept; the pre-relief loan number is
    dropped.
    """
    key = clean("loan_sequence_number")
    return orig.select(
        key.alias("loan_id"),
        (F.lit(2000) + F.substring(key, 2, 2).try_cast("bigint")).alias("orig_year"),
        F.substring(key, 5, 1).try_cast("bigint").alias("orig_quarter"),
        in_range(to_long("credit_score"), 300, 850).alias("credit_score"),
        in_range(to_long("vantage_score4"), 300, 850).alias("vantage_score4"),
        month_or_null("first_payment_date").alias("first_payment_date"),
        month_or_null("maturity_date").alias("maturity_date"),
        null_if_code("first_time_homebuyer_flag", "9").alias("first_time_homebuyer_flag"),
        null_if_code("msa").alias("msa"),
        to_long("mi_pct", "999").alias("mi_pct"),
        to_long("num_units", "99").alias("num_units"),
        null_if_code("occupancy_status", "9").alias("occupancy_status"),
        to_long("orig_cltv", "999").alias("orig_cltv"),
        to_long("orig_dti", "999").alias("orig_dti"),
        to_decimal("orig_upb", 18, 2).alias("orig_upb"),
        to_long("orig_ltv", "999").alias("orig_ltv"),
        to_decimal("orig_interest_rate", 18, 9).alias("orig_interest_rate"),
        null_if_code("channel", "9").alias("channel"),
        null_if_code("ppm_flag").alias("ppm_flag"),
        null_if_code("amortization_type").alias("amortization_type"),
        null_if_code("property_state").alias("property_state"),
        null_if_code("property_type", "99").alias("property_type"),
        null_if_code("postal_code").alias("postal_code_3digit"),
        null_if_code("loan_purpose", "9").alias("loan_purpose"),
        to_long("orig_loan_term").alias("orig_loan_term"),
        to_long("num_borrowers", "99").alias("num_borrowers"),
        null_if_code("seller_name").alias("seller_name"),
        null_if_code("super_conforming_flag").alias("super_conforming_flag"),
        null_if_code("special_eligibility_program").alias("special_eligibility_program"),
        null_if_code("relief_refinance_indicator").alias("relief_refinance_indicator"),
        null_if_code("property_valuation_method", "7").alias("property_valuation_method"),
        null_if_code("interest_only_indicator").alias("interest_only_indicator"),
    )


def type_performance(perf: DataFrame, *keep: str) -> DataFrame:
    """Raw monthly performance records to the 19-column loan-month panel.

    The reporting month is parsed strictly: a value that is not ``YYYYMM``
    fails the job, because every later window is measured from it.  The
    delinquency status splits into the raw code, months late (NULL when not an
    integer) and an REO flag.  Columns named in ``keep`` are passed on.
    """
    status = null_if_code("current_loan_delinquency_status")
    return perf.select(
        clean("loan_sequence_number").alias("loan_id"),
        month_strict("monthly_reporting_period", "monthly_reporting_period").alias("period_month"),
        to_decimal("current_actual_upb", 18, 2).alias("current_upb"),
        status.alias("dq_status_raw"),
        status.try_cast("bigint").alias("dq_months"),
        (status == F.lit("RA")).alias("is_reo"),
        to_long("loan_age").alias("loan_age"),
        to_long("remaining_months_to_maturity").alias("remaining_months"),
        null_if_code("modification_flag").alias("modification_flag"),
        null_if_code("zero_balance_code").alias("zero_balance_code"),
        month_or_null("zero_balance_effective_date").alias("zero_balance_date"),
        to_decimal("current_interest_rate", 18, 9).alias("current_interest_rate"),
        to_long("estimated_ltv", "999").alias("estimated_ltv"),
        null_if_code("payment_deferral").alias("payment_deferral"),
        null_if_code("delinquency_due_to_disaster").alias("dq_due_to_disaster"),
        null_if_code("borrower_assistance_status_code").alias("borrower_assistance_code"),
        to_decimal("actual_loss", 18, 2).alias("actual_loss"),
        null_if_code("mi_cancellation_indicator", "7").alias("mi_cancellation_indicator"),
        null_if_code("servicer_name").alias("servicer_name"),
        *keep,
    )


def type_terminations(perf: DataFrame) -> DataFrame:
    """Month, code, removal balance and loss of the rows that carry a zero-balance code."""
    return perf.select(
        clean("loan_sequence_number").alias("loan_id"),
        month_strict("monthly_reporting_period", "monthly_reporting_period").alias("period_month"),
        null_if_code("zero_balance_code").alias("zero_balance_code"),
        to_decimal("zero_balance_removal_upb", 18, 2).alias("removal_balance"),
        to_decimal("actual_loss", 18, 2).alias("actual_loss"),
    ).where(F.col("zero_balance_code").isNotNull())


# -- reference SQL (DuckDB) over the raw record tables -------------------------------
# Whitespace trimmed from every raw field: space, tab, LF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(13)"


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _s(c: str, code: str = "") -> str:
    extra = f" OR {_t(c)} = '{code}'" if code else ""
    return f"CASE WHEN {_t(c)} = ''{extra} THEN NULL ELSE {_t(c)} END"


def _l(c: str, code: str = "") -> str:
    return f"CASE WHEN regexp_full_match({_s(c, code)}, '[+-]?[0-9]+') THEN TRY_CAST({_s(c, code)} AS BIGINT) END"


def _m(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(c)}, '[0-9]{{6}}') THEN TRY_STRPTIME({_t(c)}, '%Y%m')::DATE END"


def _score(c: str) -> str:
    return f"CASE WHEN {_l(c)} BETWEEN 300 AND 850 THEN {_l(c)} END"


TYPED_LOANS_SQL = f"""
SELECT
  {_t('loan_sequence_number')} AS loan_id,
  2000 + TRY_CAST(substr({_t('loan_sequence_number')}, 2, 2) AS BIGINT) AS orig_year,
  TRY_CAST(substr({_t('loan_sequence_number')}, 5, 1) AS BIGINT) AS orig_quarter,
  {_score('credit_score')} AS credit_score,
  {_score('vantage_score4')} AS vantage_score4,
  {_m('first_payment_date')} AS first_payment_date,
  {_m('maturity_date')} AS maturity_date,
  {_s('first_time_homebuyer_flag', '9')} AS first_time_homebuyer_flag,
  {_s('msa')} AS msa,
  {_l('mi_pct', '999')} AS mi_pct,
  {_l('num_units', '99')} AS num_units,
  {_s('occupancy_status', '9')} AS occupancy_status,
  {_l('orig_cltv', '999')} AS orig_cltv,
  {_l('orig_dti', '999')} AS orig_dti,
  TRY_CAST({_s('orig_upb')} AS DECIMAL(18,2)) AS orig_upb,
  {_l('orig_ltv', '999')} AS orig_ltv,
  TRY_CAST({_s('orig_interest_rate')} AS DECIMAL(18,9)) AS orig_interest_rate,
  {_s('channel', '9')} AS channel,
  {_s('ppm_flag')} AS ppm_flag,
  {_s('amortization_type')} AS amortization_type,
  {_s('property_state')} AS property_state,
  {_s('property_type', '99')} AS property_type,
  {_s('postal_code')} AS postal_code_3digit,
  {_s('loan_purpose', '9')} AS loan_purpose,
  {_l('orig_loan_term')} AS orig_loan_term,
  {_l('num_borrowers', '99')} AS num_borrowers,
  {_s('seller_name')} AS seller_name,
  {_s('super_conforming_flag')} AS super_conforming_flag,
  {_s('special_eligibility_program')} AS special_eligibility_program,
  {_s('relief_refinance_indicator')} AS relief_refinance_indicator,
  {_s('property_valuation_method', '7')} AS property_valuation_method,
  {_s('interest_only_indicator')} AS interest_only_indicator
FROM orig_records
"""

TYPED_PANEL_SQL = f"""
SELECT
  {_t('loan_sequence_number')} AS loan_id,
  {_m('monthly_reporting_period')} AS period_month,
  TRY_CAST({_s('current_actual_upb')} AS DECIMAL(18,2)) AS current_upb,
  {_s('current_loan_delinquency_status')} AS dq_status_raw,
  {_l('current_loan_delinquency_status')} AS dq_months,
  {_s('current_loan_delinquency_status')} = 'RA' AS is_reo,
  {_l('loan_age')} AS loan_age,
  {_l('remaining_months_to_maturity')} AS remaining_months,
  {_s('modification_flag')} AS modification_flag,
  {_s('zero_balance_code')} AS zero_balance_code,
  {_m('zero_balance_effective_date')} AS zero_balance_date,
  TRY_CAST({_s('current_interest_rate')} AS DECIMAL(18,9)) AS current_interest_rate,
  {_l('estimated_ltv', '999')} AS estimated_ltv,
  {_s('payment_deferral')} AS payment_deferral,
  {_s('delinquency_due_to_disaster')} AS dq_due_to_disaster,
  {_s('borrower_assistance_status_code')} AS borrower_assistance_code,
  TRY_CAST({_s('actual_loss')} AS DECIMAL(18,2)) AS actual_loss,
  {_s('mi_cancellation_indicator', '7')} AS mi_cancellation_indicator,
  {_s('servicer_name')} AS servicer_name
FROM perf_records
"""

TERMINATIONS_SQL = f"""
SELECT {_t('loan_sequence_number')} AS loan_id, {_m('monthly_reporting_period')} AS period_month,
  {_s('zero_balance_code')} AS zero_balance_code,
  TRY_CAST({_s('zero_balance_removal_upb')} AS DECIMAL(18,2)) AS removal_balance,
  TRY_CAST({_s('actual_loss')} AS DECIMAL(18,2)) AS actual_loss
FROM perf_records
"""
