"""Load, quality and labelling jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the delivered tables of
that folder and returns its result as a DataFrame.  Jobs that keep a table
write it into the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import features, labels, quality, typing
from vintagecard.plans import stages
from vintagecard.session import read_input, table_path
from vintagecard.sources.catalog import publish
from vintagecard.sources.tables import save_table, write_partitioned


#: How the stored loan table is clustered.
LOAN_ORDER = ["orig_year", "property_state"]


def write_loans(spark: SparkSession, loans: DataFrame) -> DataFrame:
    """Store the loan table, clustered by year and state."""
    return save_table(spark, loans, "loans", LOAN_ORDER)


def write_panel_files(spark: SparkSession, panel: DataFrame) -> str:
    """Write loan months, partitioned by month and clustered by loan, without publishing them yet."""
    path = table_path(spark, "performance")
    write_partitioned(panel, path, "period_month", ["loan_id"])
    return path


def write_panel(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Store the loan-month panel, partitioned by month and clustered by loan."""
    path = write_panel_files(spark, panel)
    publish(spark, {"performance": [path]})
    written = spark.read.schema(panel.schema).parquet(path).select(*typing.PANEL_COLUMNS)
    written.createOrReplaceTempView("performance")
    return written


def type_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loan table, written clustered by year and state."""
    return write_loans(spark, stages.loans(spark, data_dir))


def type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loan-month panel, written partitioned by month, clustered by loan."""
    return write_panel(spark, stages.panel(spark, data_dir))


def write_clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type and write both record tables; returns loans and panel."""
    return type_loans(spark, data_dir), type_performance(spark, data_dir)


def clean_table_counts(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows and distinct loans of both written tables."""
    def stats(name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("loan_id").alias("distinct_loans"))
        return counts.select(F.lit(name).alias("table_name"), "rows", "distinct_loans")

    return stats("loans", loans).unionByName(stats("performance", panel))


def load_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type both record tables, replace the stored tables, report their counts."""
    return clean_table_counts(*write_clean_tables(spark, data_dir))


def vintage_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage: loan count, mean credit score, missing score and DTI shares, mean rate."""
    return quality.vintage_sanity(stages.loans(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel size: rows, distinct loans, first and last month, rows without a month."""
    return quality.panel_coverage(stages.panel(spark, data_dir))


def approx_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel coverage with a HyperLogLog distinct-loan count (about 2% error) for very large panels."""
    return quality.panel_coverage(stages.panel(spark, data_dir), approximate=True)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and numeric field: counts, missing share, min/max/mean and sketch percentiles."""
    return quality.numeric_profile(stages.loans(spark, data_dir))


def numeric_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile with exact, linearly interpolated percentiles (audit variant)."""
    return quality.numeric_profile(stages.loans(spark, data_dir), exact=True)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage and categorical field: count and share of every value, NULL as <MISSING>."""
    return quality.category_profile(stages.loans(spark, data_dir))


def integrity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen integrity rules, written as the rule results table."""
    rules = quality.integrity_rules(stages.loans(spark, data_dir), stages.panel(spark, data_dir))
    return save_table(spark, rules, "dq_rules")


def missing_dti_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """For 2008-2016: missing DTI counts and the share explained by relief refinances."""
    return quality.missing_explained(stages.loans(spark, data_dir))


def as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reporting month of the panel, the date outcome windows are judged at."""
    return labels.as_of_month(stages.panel(spark, data_dir))


def window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: highest age, ten event flags and months to default over ages 0-24."""
    return labels.window_events(stages.panel(spark, data_dir))


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome labels of every loan row, written clustered by role and year."""
    return save_table(spark, stages.outcomes(spark, data_dir), "loan_outcomes", ["sample_role", "orig_year"])


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vintage: roles, volumes, labelled loans, raw and relief-adjusted bad rates."""
    return labels.vintage_default_rates(stages.outcomes(spark, data_dir))


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample role: loans, bads, bad rate and the span of vintages."""
    return labels.sample_summary(stages.outcomes(spark, data_dir))


def model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written clustered by role and year."""
    return save_table(spark, stages.model_base(spark, data_dir), "model_base", ["sample_role", "orig_year"])


def model_base_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample role of the modelling table: loans, bads, mean rate spread, second-score share."""
    return features.model_base_summary(stages.model_base(spark, data_dir))


def cohort_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan row: rate, its (year, quarter, term bucket) cohort mean and the spread."""
    return features.cohort_rate_spread(stages.loans(spark, data_dir))
