"""Payment histories: delinquency transitions, cures and realised losses.

All three work on the whole loan-month panel.  Each reduces it by partial
aggregates before anything is shuffled, so a loan or month with very many
re-sent rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagecard.operators.labels import CREDIT_EVENT_CODES, as_of_month

#: Delinquency states; the first that fits a loan's month counts.
STATES = ["credit_event", "left_pool", "reo", "dpd_90", "dpd_60", "dpd_30", "current", "unknown"]
#: Months whose steps are counted together: with the month after, their states fill the 64 bits of a bigint.
BLOCK_MONTHS = 64 // len(STATES) - 1
CURE_MONTHS = 12


def orig_year(loan_id: Column) -> Column:
    """Origination year, which the loan id carries."""
    return F.lit(2000) + F.substring(loan_id, 2, 2).try_cast("bigint")


def state_rank(code: Column, is_reo: Column, late: Column) -> Column:
    """Position in ``STATES`` of a row's delinquency state."""
    return (
        F.when(code.isin(*CREDIT_EVENT_CODES), 0)
        .when(code.isNotNull(), 1)
        .when(is_reo, 2)
        .when(late >= 3, 3)
        .when(late == 2, 4)
        .when(late == 1, 5)
        .when(late == 0, 6)
        .otherwise(7)
    )


def state_blocks(panel: DataFrame) -> DataFrame:
    """Per loan and block of ``BLOCK_MONTHS`` months, the states seen in each month and the month after.

    ``seen`` has a bit for each month and state.  The month after is also the next
    block's first, so each step from one month to the next lies in one block.
    """
    number = F.year("period_month") * 12 + F.month("period_month") - 1
    state = state_rank(F.col("zero_balance_code"), F.col("is_reo"), F.col("dq_months"))
    block, place = F.floor(F.col("number") / BLOCK_MONTHS), F.col("number") % BLOCK_MONTHS

    def entry(block: Column, place: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place * len(STATES) + F.col("state"))
        return F.struct(block.alias("block"), bit.alias("seen"))

    own, before = entry(block, place), entry(block - 1, F.lit(BLOCK_MONTHS))
    return (
        panel.select("loan_id", number.alias("number"), state.alias("state"))
        .select("loan_id", F.inline(F.when(place == 0, F.array(own, before)).otherwise(F.array(own))))
        .groupBy("loan_id", "block").agg(F.bit_or("seen").alias("seen"))
    )


def first_state(seen: Column, place: int) -> Column:
    """Rank of the first state that a block has in one of its months; NULL for a month without rows."""
    states = F.call_function("shiftrightunsigned", seen, F.lit(place * len(STATES))).bitwiseAND(2 ** len(STATES) - 1)
    return F.when(states != 0, F.bit_count(states.bitwiseAND(-states) - 1))


def roll_rates(panel: DataFrame) -> DataFrame:
    """Per origination year, how often loans move from one state to another within a month.

    Months are aggregated in blocks, which take a fraction of the memory of a row for
    each month.  A month without rows leaves its steps incomplete, and they drop out.
    """
    seen = F.col("seen")
    months = [F.struct(first_state(seen, m).alias("begin"), first_state(seen, m + 1).alias("end")) for m in range(BLOCK_MONTHS)]
    steps = (
        state_blocks(panel).select("loan_id", F.inline(F.array(*months)))
        .where(F.col("begin").isNotNull() & F.col("end").isNotNull())
    )
    name = lambda rank: F.get(F.array(*map(F.lit, STATES)), F.col(rank))
    counts = (
        steps.groupBy(orig_year(F.col("loan_id")).alias("orig_year"), name("begin").alias("from_state"), name("end").alias("to_state"))
        .agg(F.count("*").alias("transitions"))
    )
    # At most 64 counts per year reach this window.
    leaving = F.sum("transitions").over(Window.partitionBy("orig_year", "from_state"))
    return counts.withColumn("roll_rate", F.col("transitions") / leaving)


def cure_rates(panel: DataFrame, months: int = CURE_MONTHS) -> DataFrame:
    """Per origination year and relief status, the share of seriously late loans that catch up.

    A loan enters in its first month 90 or more days late.  It is cured when it
    is current in one of the ``months`` after that and hasn't left the pool by
    then.  Loans whose ``months`` aren't over yet are entered, not observed.
    """
    month = F.col("period_month")
    relief = (F.col("borrower_assistance_code") == "F") | (F.col("dq_due_to_disaster") == "Y")
    no_relief = F.when(relief, 0).otherwise(1)
    loans = (
        panel.groupBy("loan_id")
        .agg(
            F.min(F.when(F.col("dq_months") >= 3, F.struct(month.alias("month"), no_relief.alias("no_relief")))).alias("entry"),
            F.min(F.when(F.col("zero_balance_code").isNotNull(), month)).alias("exit"),
            F.collect_set(F.when(F.col("dq_months") == 0, month)).alias("current"),
        )
        .where(F.col("entry").isNotNull())
    )
    entry, left = F.col("entry.month"), F.col("exit")
    until = F.add_months(entry, months)
    cures = F.exists("current", lambda m: (m > entry) & (m <= until) & (left.isNull() | (m < left)))
    return (
        loans.select(
            orig_year(F.col("loan_id")).alias("orig_year"),
            (F.col("entry.no_relief") == 0).alias("in_relief"),
            (until <= as_of_month(panel).scalar()).alias("observed"),
            cures.alias("cures"),
        )
        .groupBy("orig_year", "in_relief")
        .agg(
            F.count("*").alias("entered"),
            F.count_if("observed").alias("observed"),
            F.count_if(F.col("observed") & F.col("cures")).alias("cured"),
        )
        .withColumn("cure_rate", F.try_divide(F.col("cured"), F.col("observed")))
    )


def loss_severity(terminations: DataFrame) -> DataFrame:
    """Per origination year and credit event, the net loss as a share of the defaulted balance.

    A loan counts once, in its first month with a credit event.  Amounts are
    summed over loans that have both; delivered losses are negative.
    """
    amounts = ["zero_balance_code", "removal_balance", "actual_loss"]
    first = (
        terminations.where(F.col("zero_balance_code").isin(*CREDIT_EVENT_CODES))
        .groupBy("loan_id", "period_month").agg(*[F.min(c).alias(c) for c in amounts])
        .groupBy("loan_id").agg(F.min(F.struct("period_month", *amounts)).alias("event"))
        .select("loan_id", "event.*")
    )
    settled = F.col("removal_balance").isNotNull() & F.col("actual_loss").isNotNull()
    return (
        first.groupBy(orig_year(F.col("loan_id")).alias("orig_year"), "zero_balance_code")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(settled).alias("settled"),
            F.sum(F.when(settled, F.col("removal_balance"))).cast("decimal(28,2)").alias("defaulted_balance"),
            (-F.sum(F.when(settled, F.col("actual_loss")))).cast("decimal(28,2)").alias("net_loss"),
        )
        .withColumn("severity", F.try_divide(F.col("net_loss").cast("double"), F.col("defaulted_balance").cast("double")))
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------
_EVENTS = ", ".join(f"'{c}'" for c in CREDIT_EVENT_CODES)
_YEAR = "2000 + TRY_CAST(substr(loan_id, 2, 2) AS BIGINT)"


def roll_rates_sql(panel: str) -> str:
    """Transitions by a self-join of consecutive months; ``panel`` is the typed panel's query."""
    return f"""
WITH s AS (
  SELECT loan_id, period_month, min(CASE WHEN zero_balance_code IN ({_EVENTS}) THEN 0
    WHEN zero_balance_code IS NOT NULL THEN 1 WHEN is_reo THEN 2 WHEN dq_months >= 3 THEN 3
    WHEN dq_months = 2 THEN 4 WHEN dq_months = 1 THEN 5 WHEN dq_months = 0 THEN 6 ELSE 7 END) AS st
  FROM ({panel}) GROUP BY ALL),
c AS (
  SELECT {_YEAR.replace('loan_id', 'a.loan_id')} AS orig_year, {STATES}[a.st + 1] AS from_state,
    {STATES}[b.st + 1] AS to_state, count(*) AS transitions
  FROM s a JOIN s b ON a.loan_id = b.loan_id AND b.period_month = a.period_month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY orig_year, from_state) AS roll_rate FROM c
"""


def cure_rates_sql(panel: str) -> str:
    """Cures by correlated lookups of the months after entry."""
    return f"""
WITH p AS (SELECT * FROM ({panel})),
e AS (SELECT loan_id, min(period_month) AS entry FROM p WHERE dq_months >= 3 GROUP BY loan_id),
r AS (
  SELECT e.loan_id, entry, coalesce(bool_or(borrower_assistance_code = 'F' OR dq_due_to_disaster = 'Y'), false) AS in_relief
  FROM e JOIN p ON p.loan_id = e.loan_id AND period_month = entry AND dq_months >= 3 GROUP BY ALL),
x AS (SELECT loan_id, min(period_month) AS gone FROM p WHERE zero_balance_code IS NOT NULL GROUP BY loan_id),
c AS (
  SELECT DISTINCT r.loan_id FROM r JOIN p USING (loan_id) LEFT JOIN x USING (loan_id)
  WHERE dq_months = 0 AND period_month > entry AND period_month <= entry + INTERVAL {CURE_MONTHS} MONTH
    AND (gone IS NULL OR period_month < gone)),
o AS (
  SELECT {_YEAR} AS orig_year, in_relief, loan_id IN (SELECT loan_id FROM c) AS cures,
    entry + INTERVAL {CURE_MONTHS} MONTH <= (SELECT max(period_month) FROM p) AS seen FROM r)
SELECT orig_year, in_relief, count(*) AS entered, count(*) FILTER (WHERE seen) AS observed,
  count(*) FILTER (WHERE seen AND cures) AS cured,
  count(*) FILTER (WHERE seen AND cures) / nullif(count(*) FILTER (WHERE seen), 0) AS cure_rate
FROM o GROUP BY ALL
"""


def loss_severity_sql(terminations: str) -> str:
    """Losses of each loan's first credit event, found by its least month."""
    return f"""
WITH t AS (SELECT * FROM ({terminations}) WHERE zero_balance_code IN ({_EVENTS})),
f AS (SELECT loan_id, min(period_month) AS period_month FROM t GROUP BY loan_id),
l AS (
  SELECT loan_id, min(zero_balance_code) AS zero_balance_code, min(removal_balance) AS bal, min(actual_loss) AS loss
  FROM t JOIN f USING (loan_id, period_month) GROUP BY loan_id)
SELECT {_YEAR} AS orig_year, zero_balance_code, count(*) AS loans, count(bal + loss) AS settled,
  sum(bal) FILTER (WHERE loss IS NOT NULL) AS defaulted_balance,
  -sum(loss) FILTER (WHERE bal IS NOT NULL) AS net_loss,
  -sum(loss) FILTER (WHERE bal IS NOT NULL)::DOUBLE / nullif(sum(bal) FILTER (WHERE loss IS NOT NULL), 0)::DOUBLE AS severity
FROM l GROUP BY ALL
"""
