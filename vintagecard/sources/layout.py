"""Field layouts of the loan-level disclosure files.

Both files are positional, pipe-delimited text with no header and no quoting.
The names below are the delivered field order (origination: 31 fields,
performance: 35 fields); the raw record tables carry the same names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Origination file fields, in delivered order (the loan number is field 20).
ORIG_FIELDS = [
    "credit_score",
    "first_payment_date",
    "first_time_homebuyer_flag",
    "maturity_date",
    "msa",
    "mi_pct",
    "num_units",
    "occupancy_status",
    "orig_cltv",
    "orig_dti",
    "orig_upb",
    "orig_ltv",
    "orig_interest_rate",
    "channel",
    "ppm_flag",
    "amortization_type",
    "property_state",
    "property_type",
    "postal_code",
    "loan_sequence_number",
    "loan_purpose",
    "orig_loan_term",
    "num_borrowers",
    "seller_name",
    "super_conforming_flag",
    "pre_relief_loan_sequence_number",
    "special_eligibility_program",
    "relief_refinance_indicator",
    "property_valuation_method",
    "interest_only_indicator",
    "vantage_score4",
]

# Monthly performance file fields, in delivered order.
PERF_FIELDS = [
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "loan_age",
    "remaining_months_to_maturity",
    "defect_settlement_date",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
    "current_interest_rate",
    "current_non_interest_bearing_upb",
    "ddlpi",
    "mi_recoveries",
    "net_sale_proceeds",
    "non_mi_recoveries",
    "total_expenses",
    "legal_costs",
    "maintenance_preservation_costs",
    "taxes_insurance",
    "misc_expenses",
    "actual_loss",
    "cumulative_modification_cost",
    "interest_rate_step_indicator",
    "payment_deferral",
    "estimated_ltv",
    "zero_balance_removal_upb",
    "delinquent_accrued_interest",
    "delinquency_due_to_disaster",
    "borrower_assistance_status_code",
    "current_month_modification_cost",
    "interest_bearing_upb",
    "mi_cancellation_indicator",
    "servicer_name",
    "bankruptcy_cramdown_costs",
]

ORIG_FILE_PREFIX = "sample_orig_"
PERF_FILE_PREFIX = "sample_perf_"


def all_string_schema(fields: list[str]) -> T.StructType:
    """Explicit all-string schema: raw fields are typed later, never inferred."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


ORIG_SCHEMA = all_string_schema(ORIG_FIELDS)
PERF_SCHEMA = all_string_schema(PERF_FIELDS)
