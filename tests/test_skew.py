"""Outcome windows and rules stay exact when one loan holds a third of the panel."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.conftest import rows
from vintagecard.operators import labels, typing
from vintagecard.sources.layout import PERF_FIELDS


def _panel(spark):
    # made-up panel: loan HOT has a third of all rows (re-sent many times), odd rows included
    rng = np.random.default_rng(17)
    recs = []
    for i in range(200):
        loan = f"F10Q1{i:07d}"
        for age in range(0, 30):
            status = "3" if (i % 9 == 0 and age == 12) else ("RA" if i % 31 == 0 and age == 20 else "0")
            recs.append((loan, f"{2010 + (age + 2) // 12}{(age + 2) % 12 + 1:02d}", status, str(age), "", ""))
    hot = []
    for k in range(len(recs) // 2):
        age = int(rng.integers(-1, 40))
        status = ["0", "03", "XX", "??", " 4 ", ""][k % 6]
        assist = "F" if k % 5 == 0 else ""
        hot.append(("F10Q19999999 ", "201101", status, str(age), assist, ""))
    recs += hot
    cols = {f: [""] * len(recs) for f in PERF_FIELDS}
    for j, (loan, month, status, age, assist, zb) in enumerate(recs):
        cols["loan_sequence_number"][j] = loan
        cols["monthly_reporting_period"][j] = month
        cols["current_loan_delinquency_status"][j] = status
        cols["loan_age"][j] = age
        cols["borrower_assistance_status_code"][j] = assist
        cols["zero_balance_code"][j] = zb
    pdf = pd.DataFrame(cols)
    return spark.createDataFrame(pdf).repartition(8), pdf


def test_window_events_with_a_hot_loan(spark):
    raw, pdf = _panel(spark)
    got = {r["loan_id"]: r for r in rows(labels.window_events(typing.type_performance(raw)))}
    p = pd.DataFrame({
        "loan": pdf["loan_sequence_number"].str.strip(),
        "age": pd.to_numeric(pdf["loan_age"].str.strip(), errors="coerce"),
        "dq": pd.to_numeric(pdf["current_loan_delinquency_status"].str.strip(), errors="coerce"),
        "f": pdf["borrower_assistance_status_code"].str.strip() == "F",
        "reo": pdf["current_loan_delinquency_status"].str.strip() == "RA",
    })
    p = p[(p["age"] >= 0) & (p["age"] <= 24)]
    assert set(got) == set(p["loan"])
    hot_share = (pdf["loan_sequence_number"].str.strip() == "F10Q19999999").mean()
    assert hot_share > 0.3
    for loan, g in p.groupby("loan"):
        r = got[loan]
        assert r["max_age_observed"] == g["age"].max()
        dq90 = g["dq"] >= 3
        assert r["ever_90dpd_raw"] == bool(dq90.any())
        adj = dq90 & ~g["f"]
        assert r["ever_90dpd"] == bool(adj.any())
        bad_ages = g.loc[adj | g["reo"], "age"]
        assert r["months_to_default"] == (None if bad_ages.empty else int(bad_ages.min()))


def test_hot_loan_plan_combines_before_the_shuffle(spark):
    raw, _ = _panel(spark)
    plan = labels.window_events(typing.type_performance(raw))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_min" in plan
