"""Credit-risk scorecards on Spark.

Loads loan-level origination records and monthly performance histories, types
and checks them, labels 24-month defaults, bins features by weight of evidence,
fits and scales a logistic points scorecard, scores whole portfolios and
reports discrimination, calibration and population drift.  Every operator is a
DataFrame-in, DataFrame-out function; only model-sized summaries (bin
histograms, k x k moment matrices, a handful of cut points) reach the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
