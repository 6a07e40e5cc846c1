"""Reports on the running portfolio: monthly state, expected losses, sellers and score reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagecard.functions.stats import traffic_light
from vintagecard.operators.features import TARGET
from vintagecard.operators.histories import orig_year, state_rank
from vintagecard.operators.labels import CREDIT_EVENT_CODES, PREPAID_CODE, as_of_month
from vintagecard.operators.scorecard import Scorecard


def monthly_report(panel: DataFrame) -> DataFrame:
    """Per reporting month: active loans and balance, late loans, exits and prepayment speed.

    A loan counts once a month however often its row was sent, and not at all
    after its exit, the first month with a zero-balance code.  ``smm`` is the
    balance that prepaid in a month as a share of the month before, ``cpr`` the
    same speed over a year.
    """
    code = F.col("zero_balance_code")
    months = panel.groupBy("loan_id", "period_month").agg(
        F.min(state_rank(code, F.col("is_reo"), F.col("dq_months"))).alias("state"),
        F.coalesce(F.max("current_upb"), F.lit(0)).cast("decimal(18,2)").alias("balance"),
        F.coalesce(F.bool_or(F.col("borrower_assistance_code") == "F"), F.lit(False)).alias("forbearance"),
        F.coalesce(F.bool_or(code == PREPAID_CODE), F.lit(False)).alias("paid"),
        F.count(code).alias("codes"),
    )
    # After the aggregate a loan has one row a month, so these windows hold a loan's life at most.
    loan = Window.partitionBy("loan_id")
    before = F.lag(F.struct("period_month", "balance")).over(loan.orderBy("period_month"))
    months = months.withColumns({"exit": F.min(F.when(F.col("codes") > 0, F.col("period_month"))).over(loan), "before": before})
    active = F.col("exit").isNull() | (F.col("period_month") < F.col("exit"))
    prepaid = ~active & (F.col("state") > 0) & F.col("paid")
    month_before = F.add_months("period_month", -1)
    paid_balance = F.when(prepaid & (F.col("before.period_month") == month_before), F.col("before.balance"))
    by_month = months.where(active | (F.col("period_month") == F.col("exit"))).groupBy("period_month").agg(
        F.count_if(active).alias("active_loans"),
        F.coalesce(F.sum(F.when(active, F.col("balance"))), F.lit(0)).cast("decimal(28,2)").alias("active_balance"),
        F.count_if(active & (F.col("state") == 5)).alias("dpd_30"),
        F.count_if(active & (F.col("state") == 4)).alias("dpd_60"),
        F.count_if(active & F.col("state").isin(2, 3)).alias("dpd_90"),
        F.count_if(active & F.col("forbearance")).alias("in_forbearance"),
        F.count_if(prepaid).alias("prepaid"),
        F.count_if(~active & (F.col("state") == 0)).alias("credit_events"),
        F.coalesce(F.sum(paid_balance), F.lit(0)).cast("double").alias("paid_balance"),
    )
    # One row per calendar month reaches this window.
    previous = F.lag(F.struct("period_month", "active_balance")).over(Window.partitionBy(F.lit(1)).orderBy("period_month"))
    base = F.when(previous["period_month"] == month_before, previous["active_balance"].cast("double"))
    return by_month.withColumn("smm", F.try_divide("paid_balance", base)).withColumn(
        "cpr", 1 - F.pow(1 - F.col("smm"), 12)
    ).drop("paid_balance")


def expected_loss(calibrated: DataFrame, panel: DataFrame, severity: DataFrame) -> DataFrame:
    """Expected loss on active loans without a known outcome, per origination quarter.

    ``severity`` has defaulted balances and net losses; their totals give one rate
    for all loans.  A loan counts once, at its highest PD and latest balance.
    """
    latest = F.when(F.col("period_month") == as_of_month(panel).scalar(), F.col("current_upb"))
    active = (
        panel.groupBy("loan_id").agg(F.max(latest).alias("balance"), F.count("zero_balance_code").alias("codes"))
        .where("codes = 0 AND balance IS NOT NULL")
    )
    unknown = calibrated.where(F.col("sample_role") == "monitor").groupBy("loan_id").agg(F.max("pd_pit").alias("p"))
    rate = severity.agg(
        F.try_divide(F.sum("net_loss").cast("double"), F.sum("defaulted_balance").cast("double")).alias("severity")
    ).scalar()
    return (
        unknown.join(active, "loan_id")
        .groupBy(orig_year(F.col("loan_id")).alias("orig_year"), F.substring("loan_id", 5, 1).try_cast("bigint").alias("orig_quarter"))
        .agg(
            F.count("*").alias("loans"), F.sum("balance").cast("decimal(28,2)").alias("exposure"),
            F.sum("p").alias("expected_defaults"), F.sum(F.col("p") * F.col("balance").cast("double")).alias("at_risk"),
        )
        .withColumn("severity", rate)
        .withColumn("expected_loss", F.col("at_risk") * F.col("severity"))
        .drop("at_risk")
    )


def seller_watchlist(calibrated: DataFrame) -> DataFrame:
    """Per seller, its defaults against those that scores and origination years lead one to expect.

    PDs are scaled so that each year's expected defaults equal its actual ones; no
    seller is blamed for a bad year.  Names that differ in case or blanks are one
    seller.  Loans are added up per seller and year first, so a large seller is
    never gathered in one task.
    """
    name = F.lower(F.btrim(F.regexp_replace("seller_name", r"[ \t\r\n]+", " ")))
    p = F.col("pd_pit")
    by_year = calibrated.where(F.col(TARGET).isNotNull()).groupBy(F.when(name != "", name).alias("seller"), "orig_year").agg(
        F.count("*").alias("loans"), F.sum(TARGET).alias("bads"), F.sum(p).alias("p"), F.sum(p * p).alias("p2")
    )
    years = by_year.groupBy(F.col("orig_year").alias("year")).agg(F.try_divide(F.sum("bads").cast("double"), F.sum("p")).alias("scale"))
    scale = F.coalesce("scale", F.lit(0.0))
    totals = by_year.join(F.broadcast(years), F.col("orig_year").eqNullSafe(F.col("year"))).groupBy("seller").agg(
        F.sum("loans").alias("loans"), F.sum("bads").cast("bigint").alias("bads"), F.sum(scale * F.col("p")).alias("expected_bads"),
        F.sum(scale * F.col("p") - scale * scale * F.col("p2")).alias("variance"),
    )
    z = F.when(F.col("variance") > 0, (F.col("bads") - F.col("expected_bads")) / F.sqrt("variance"))
    return totals.select("seller", "loans", "bads", "expected_bads", z.alias("z"), traffic_light(z).alias("traffic_light"))


def score_reasons(scores: DataFrame, card: Scorecard, most: int = 4) -> DataFrame:
    """For every scored loan, the features that cost it the most points, and how many.

    Points lost are those between the loan's bin and the feature's best one.  Ties
    are listed by name; a loan at its best everywhere has empty lists.
    """
    best = {f.name: max(card.points(f, w) for w in f.woe) for f in card.features}
    lost = F.array(*[
        F.struct((F.col(f"pts_{name}") - points).cast("bigint").alias("minus"), F.lit(name).alias("feature")) for name, points in best.items()
    ])
    worst = F.slice(F.array_sort(F.filter(lost, lambda x: x["minus"] < 0)), 1, most)
    return scores.select(
        "loan_id", "sample_role", "score", F.transform(worst, lambda x: x["feature"]).alias("reasons"),
        F.transform(worst, lambda x: -x["minus"]).alias("points_lost"),
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------
_EVENTS = ", ".join(f"'{c}'" for c in CREDIT_EVENT_CODES)


def monthly_report_sql(panel: str) -> str:
    """The monthly report by joins of each month with the one before; ``panel`` is the typed panel's query."""
    return f"""
WITH p AS (SELECT * FROM ({panel})),
x AS (SELECT loan_id, min(period_month) AS gone FROM p WHERE zero_balance_code IS NOT NULL GROUP BY loan_id),
m AS (
  SELECT loan_id, period_month, coalesce(max(current_upb), 0) AS bal, bool_or(borrower_assistance_code = 'F') AS f,
    bool_or(zero_balance_code IN ({_EVENTS})) AS event, bool_or(zero_balance_code = '{PREPAID_CODE}') AS paid,
    bool_or(is_reo) AS reo, max(dq_months) AS dq FROM p GROUP BY ALL),
a AS (SELECT m.*, gone FROM m LEFT JOIN x USING (loan_id) WHERE gone IS NULL OR period_month <= gone),
b AS (
  SELECT a.period_month, sum(coalesce(q.bal, 0)) AS paid_balance FROM a LEFT JOIN m q
    ON q.loan_id = a.loan_id AND q.period_month = a.period_month - INTERVAL 1 MONTH
  WHERE a.period_month = gone AND a.paid AND NOT coalesce(a.event, false) GROUP BY ALL),
r AS (
  SELECT period_month, count(*) FILTER (WHERE live) AS active_loans, coalesce(sum(bal) FILTER (WHERE live), 0) AS active_balance,
    count(*) FILTER (WHERE live AND NOT coalesce(reo, false) AND dq = 1) AS dpd_30,
    count(*) FILTER (WHERE live AND NOT coalesce(reo, false) AND dq = 2) AS dpd_60,
    count(*) FILTER (WHERE live AND (coalesce(reo, false) OR dq >= 3)) AS dpd_90,
    count(*) FILTER (WHERE live AND f) AS in_forbearance,
    count(*) FILTER (WHERE NOT live AND paid AND NOT coalesce(event, false)) AS prepaid,
    count(*) FILTER (WHERE NOT live AND event) AS credit_events
  FROM (SELECT *, gone IS NULL OR period_month < gone AS live FROM a) GROUP BY ALL)
SELECT r.*, coalesce(paid_balance, 0)::DOUBLE / nullif(l.active_balance, 0)::DOUBLE AS smm,
  1 - (1 - coalesce(paid_balance, 0)::DOUBLE / nullif(l.active_balance, 0)::DOUBLE) ^ 12 AS cpr
FROM r LEFT JOIN b USING (period_month) LEFT JOIN r l ON l.period_month = r.period_month - INTERVAL 1 MONTH
"""


def expected_loss_sql(calibrated: str, panel: str, severity: str) -> str:
    """Expected losses with the loans' state looked up by subqueries; the arguments are queries."""
    return f"""
WITH p AS (SELECT * FROM ({panel})),
u AS (SELECT loan_id, max(pd_pit) AS pd FROM ({calibrated}) WHERE sample_role = 'monitor' GROUP BY loan_id),
b AS (
  SELECT loan_id, max(current_upb) AS bal FROM p WHERE period_month = (SELECT max(period_month) FROM p) AND current_upb IS NOT NULL
    AND loan_id NOT IN (SELECT loan_id FROM p WHERE zero_balance_code IS NOT NULL) GROUP BY loan_id),
s AS (SELECT sum(net_loss)::DOUBLE / nullif(sum(defaulted_balance), 0)::DOUBLE AS severity FROM ({severity}))
SELECT 2000 + TRY_CAST(substr(loan_id, 2, 2) AS BIGINT) AS orig_year, TRY_CAST(substr(loan_id, 5, 1) AS BIGINT) AS orig_quarter,
  count(*) AS loans, sum(bal) AS exposure, sum(pd) AS expected_defaults, any_value(severity) AS severity,
  sum(pd * bal::DOUBLE * severity) AS expected_loss
FROM u JOIN b USING (loan_id), s GROUP BY 1, 2
"""
