"""Discrimination, bands and stability against brute-force computations."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from tests.conftest import rows
from vintagecard.operators import quality, validation


def _brute_auc(scores, y):
    bads = [s for s, t in zip(scores, y) if t == 1]
    goods = [s for s, t in zip(scores, y) if t == 0]
    tot = 0.0
    for b, g in product(bads, goods):
        tot += 1.0 if b < g else (0.5 if b == g else 0.0)
    return tot / (len(bads) * len(goods))


def _brute_ks(scores, y):
    B = sum(y)
    G = len(y) - B
    best = 0.0
    for s in sorted(set(scores)):
        cb = sum(1 for v, t in zip(scores, y) if t == 1 and v <= s) / B
        cg = sum(1 for v, t in zip(scores, y) if t == 0 and v <= s) / G
        best = max(best, abs(cb - cg))
    return best


def _scores_frame(spark, data):
    schema = "sample_role string, orig_year bigint, target_bad_24m bigint, score bigint, pd double, credit_score bigint"
    return spark.createDataFrame(data, schema)


def test_auc_ks_with_ties_and_one_class_segments(spark):
    rng = np.random.default_rng(11)
    data = []
    for i in range(300):
        role = "train" if i % 3 else "test"
        score = int(rng.integers(500, 520))  # heavy ties
        y = int(rng.random() < (0.6 if score < 508 else 0.2))
        cs = None if i % 17 == 0 else int(rng.integers(600, 640))
        data.append((role, 2010 + i % 2, y, score, 0.1, cs))
    data.append(("oot", 2017, 0, 600, 0.1, 700))  # one-class segment: no row
    data.append(("oot", 2017, None, 610, 0.1, 700))  # unlabelled row is ignored
    got = {(r["level"], r["segment"]): r for r in rows(validation.discrimination_metrics(_scores_frame(spark, data)))}
    assert ("sample_role", "oot") not in got and ("orig_year", "2017") not in got
    for role in ("train", "test"):
        sel = [d for d in data if d[0] == role and d[2] is not None]
        s = [d[3] for d in sel]
        y = [d[2] for d in sel]
        r = got[("sample_role", role)]
        assert r["n"] == len(sel) and r["bads"] == sum(y)
        assert r["auc"] == pytest.approx(_brute_auc(s, y), abs=1e-12)
        assert r["gini"] == pytest.approx(2 * _brute_auc(s, y) - 1, abs=1e-12)
        assert r["ks"] == pytest.approx(_brute_ks(s, y), abs=1e-12)
        cs = [(d[5], d[2]) for d in sel if d[5] is not None]
        assert r["gini_credit_score_only"] == pytest.approx(2 * _brute_auc([c for c, _ in cs], [t for _, t in cs]) - 1, abs=1e-12)


def test_all_tied_scores_give_half_auc_and_zero_ks(spark):
    data = [("train", 2010, i % 2, 600, 0.1, 700) for i in range(10)]
    r = rows(validation.discrimination_metrics(_scores_frame(spark, data)))[0]
    assert r["auc"] == pytest.approx(0.5) and r["ks"] == pytest.approx(0.0)


def _brute_psi(e_counts, a_counts, eps=1e-4):
    e_tot, a_tot = sum(e_counts.values()), sum(a_counts.values())
    out = 0.0
    for b in set(e_counts) | set(a_counts):
        e = max(e_counts.get(b, 0) / e_tot, eps)
        a = max(a_counts.get(b, 0) / a_tot, eps)
        out += (a - e) * math.log(a / e)
    return out


def test_psi_over_bins_seen_on_either_side(spark):
    expected = {"A": 50, "B": 30, "C": 20}
    groups = {1: {"A": 10, "B": 10}, 2: {"A": 5, "D": 5, "C": 1}, 3: dict(expected)}
    act = spark.createDataFrame([(g, b, n) for g, m in groups.items() for b, n in m.items()], "g bigint, bin string, n bigint")
    exp = spark.createDataFrame(list(expected.items()), "bin string, n bigint")
    got = {r["g"]: r["psi"] for r in rows(validation.psi_from_counts(act, exp, ["g"]))}
    for g, m in groups.items():
        assert got[g] == pytest.approx(_brute_psi(expected, m), abs=1e-12)
    assert got[3] == pytest.approx(0.0, abs=1e-15)


def test_bands_are_right_closed_train_deciles(spark):
    train = list(range(500, 600))
    data = [("train", 2010, 0, s, 0.1, None) for s in train] + [("oot", 2017, 1, 550, 0.1, None)]
    scores = _scores_frame(spark, data).withColumn("loan_id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("x"))
    cuts = validation.band_cuts(scores)
    assert cuts == sorted(set(np.quantile(train, [i / 10 for i in range(1, 10)]).tolist()))
    banded = {r["score"]: r for r in rows(validation.assign_score_bands(scores))}
    first_cut = cuts[0]
    assert banded[math.floor(first_cut)]["band"] == "B01"
    assert banded[599]["band"] == "B10" and banded[599]["score_range"].endswith("-max")
    assert banded[500]["score_range"].startswith("min-")


def test_groups_without_a_year_have_shares_stability_and_percentiles(spark):
    # Made-up loans, a third of them without a year.
    data = [("train", None if i % 3 == 0 else 2010, i % 2, 500 + i, 0.1, 600 + i * i % 97) for i in range(90)]
    table = _scores_frame(spark, data)
    banded = table.selectExpr("*", "(score - 500) div 30 AS band")
    psi = {r["orig_year"]: r for r in rows(validation.psi_by_vintage(banded))}
    assert psi[None]["loans"] == 30 and psi[None]["psi"] == pytest.approx(0, abs=1e-9)
    shares = rows(quality.category_profile(table, ["sample_role"]))
    assert {(r["orig_year"], r["pct"]) for r in shares} == {(None, 100.0), (2010, 100.0)}
    profile = {r["orig_year"]: r for r in rows(quality.numeric_profile(table, ["credit_score"], exact=True))}
    for year in (None, 2010):
        want = np.percentile([d[5] for d in data if d[1] == year], [1, 50, 99])
        assert [profile[year][c] for c in ("p01", "p50", "p99")] == pytest.approx(want, abs=1e-6)
