"""Portfolio reports against SQL, hand counts and their laws."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows, duck, rows
from vintagecard.operators import calibration, histories, portfolio, quality, typing
from vintagecard.plans import portfolio as jobs
from vintagecard.plans import scoring, stages

CASES = [
    (jobs.monthly_portfolio_report, portfolio.monthly_report_sql(typing.TYPED_PANEL_SQL), ["period_month"]),
    (
        jobs.expected_loss,
        portfolio.expected_loss_sql(calibration.APPLY_CALIBRATION_SQL, typing.TYPED_PANEL_SQL, histories.loss_severity_sql(typing.TERMINATIONS_SQL)),
        ["orig_year", "orig_quarter"],
    ),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    assert_same_rows(rows(job(spark, data)), duck(data, sql), keys)


def test_sellers_on_hand_counted_loans(spark):
    # Made-up names and loans: 2010 was a bad year for all, "B" is bad in itself.
    loans = [("A  Bank", 2009, 0, 0.1)] * 8 + [(" a\tBANK ", 2010, 1, 0.1)] * 4 + [("B", 2010, 1, 0.1)] * 4 + [(None, 2010, 0, 0.2), ("B", 2010, None, 0.9)]
    got = {r["seller"]: r for r in rows(portfolio.seller_watchlist(
        spark.createDataFrame(loans, "seller_name string, orig_year bigint, target_bad_24m bigint, pd_pit double")
    ))}
    assert {k: (r["loans"], r["bads"]) for k, r in got.items()} == {"a bank": (12, 4), "b": (4, 4), None: (1, 0)}
    scale = 8 / (8 * 0.1 + 0.2)
    assert got["b"]["expected_bads"] == pytest.approx(4 * scale * 0.1)
    assert got["b"]["z"] == pytest.approx((4 - 4 * scale * 0.1) / math.sqrt(4 * scale * 0.1 * (1 - scale * 0.1)))
    assert got[None]["z"] is None and got[None]["traffic_light"] == "n/a"  # an expected share above 1 has no variance


def test_expected_bads_of_sellers_add_up(spark, odd):
    got = rows(jobs.seller_watchlist(spark, odd))
    known = [r for r in rows(scoring.apply_calibration(spark, odd)) if r["target_bad_24m"] is not None]
    assert sum(r["loans"] for r in got) == len(known)
    assert sum(r["expected_bads"] for r in got) == pytest.approx(sum(r["target_bad_24m"] for r in known)) == sum(r["bads"] for r in got)


def test_reasons_are_the_largest_losses(spark, odd):
    card, scores = stages.given_card(spark, odd), stages.scores(spark, odd)
    best = {f.name: max(card.points(f, w) for w in f.woe) for f in card.features}
    want = []
    for r in rows(scores):
        lost = sorted((r[f"pts_{f}"] - most, f) for f, most in best.items() if r[f"pts_{f}"] < most)[:4]
        want.append((r["loan_id"], r["score"], [f for _, f in lost], [-n for n, _ in lost]))
    got = [(r["loan_id"], r["score"], r["reasons"], r["points_lost"]) for r in rows(portfolio.score_reasons(scores, card))]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_integrity_rules_read_each_table_once(spark, odd):
    plan = quality.integrity_rules(stages.loans(spark, odd), stages.panel(spark, odd))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2
