"""Training and selection on made-up loans with a planted effect."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.conftest import rows
from vintagecard.operators import logit, selection, woe
from vintagecard.plans import training


def test_woe_and_iv_of_hand_counts(spark):
    counts = spark.createDataFrame([("f", "a", 100, 10), ("f", "b", 100, 40)], "feature string, bin string, n long, bads long")
    got = {r["bin"]: r for r in rows(woe.woe_from_counts(counts, min_bin_n=50, smooth=0.0))}
    a = math.log((90 / 150) / (10 / 50))
    b = math.log((60 / 150) / (40 / 50))
    assert got["a"]["woe"] == pytest.approx(a, abs=1e-3) and got["b"]["woe"] == pytest.approx(b, abs=1e-3)
    assert got["a"]["iv"] + got["b"]["iv"] == pytest.approx((0.6 - 0.2) * a + (0.4 - 0.8) * b, abs=1e-3)


def test_elimination_keeps_the_planted_effects(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-2, 3, (6000, 3)).astype(float)
    p = 1 / (1 + np.exp(1.5 + 0.8 * x[:, 0] - 0.9 * x[:, 2]))  # the second has no effect, the third the wrong sign
    y = (rng.random(6000) < p).astype(int)
    table = spark.createDataFrame([(*map(float, r), 1.0, int(t)) for r, t in zip(x, y)], "good double, none double, wrong double, flat double, y int")
    names = ["good", "none", "wrong", "flat"]
    fit, exits = selection.eliminate(logit.group_patterns(table, names, "y"), names)
    assert fit.terms[1:] == ["good"] and fit.coefficient("good") == pytest.approx(-0.8, abs=0.2)
    assert exits["flat"].reason == "not_identifiable" and exits["wrong"].reason == exits["none"].reason == "no_clear_effect"
    assert exits["wrong"].figure > 0 and exits["wrong"].step < exits["none"].step


def test_elimination_survives_a_separating_feature(spark):
    # made-up loans: a level of "clean" has no bads, "good" has an ordinary effect
    data = [(g, c, 500.0, 0.0 if c else float(round(60 * math.exp(-0.7 * g)))) for g in (-1.0, 0.0, 1.0) for c in (0.0, 1.0)]
    patterns = spark.createDataFrame(data, "good double, clean double, n double, bads double")
    fit, exits = selection.eliminate(patterns, ["good", "clean"])
    assert fit.terms[1:] == ["good"] and exits["clean"].reason == "separates"


def test_correlated_twin_leaves_by_information_value(spark):
    iv = spark.createDataFrame([("a", 0.3), ("b", 0.5), ("c", 0.1)], "feature string, iv double")
    corr = spark.createDataFrame([("a", "b", 0.9), ("b", "a", 0.9), ("a", "c", 0.1)], "feature_a string, feature_b string, abs_corr double")
    got = {r["feature"]: (r["kept"], r["clash"]) for r in rows(woe.correlation_prune(iv, corr, ["a", "b", "c"]))}
    assert got == {"b": (True, None), "a": (False, "b"), "c": (True, None)}


def test_trained_scorecard_has_clean_effects(spark, sf001):
    report = rows(training.feature_selection_report(spark, sf001))
    assert any(r["selected"] for r in report)
    assert all((r["reason"] is None) == r["selected"] for r in report)
    points = rows(training.train_scorecard(spark, sf001))
    assert {r["feature"] for r in points} == {r["feature"] for r in report if r["selected"]}
    by_feature = {}
    for r in points:
        by_feature.setdefault(r["feature"], []).append((r["woe"], r["points"]))
    assert all(p == sorted(p) for f in by_feature.values() for p in [[x[1] for x in sorted(f)]])  # a better WoE never costs points
