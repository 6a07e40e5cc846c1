"""Scorecard points, scoring laws, model document round trip and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from vintagecard.operators import scorecard
from vintagecard.operators.scorecard import FeatureBins, Scorecard
from vintagecard.plans import stages


def test_scaling_constants_and_points():
    factor, offset = scorecard.scaling()
    assert factor == pytest.approx(28.85390081777927, rel=1e-12)
    assert offset == pytest.approx(487.1228762045055, rel=1e-12)
    f = FeatureBins("credit_score", "numeric", ("00: (-inf, 620]",), (-1.7337495595308534,), edges=(math.inf,),
                    coef=-0.8499089820551619)
    card = Scorecard(tuple([f] + [FeatureBins(f"x{i}", "numeric", ("00: (-inf, inf]",), (0.0,), edges=(math.inf,))
                               for i in range(9)]), intercept=-3.9699930518153437)
    assert card.points(f, f.woe[0]) == 18
    assert card.neutral_points(f) == 60


def test_numeric_bins_are_right_closed_and_unknown_levels_are_neutral(spark):
    num = FeatureBins("v", "numeric", ("00: (-inf, 10]", "01: (10, inf]", "MISSING"), (0.5, -0.5, 0.1),
                      edges=(10.0, math.inf), coef=-1.0)
    cat = FeatureBins("c", "categorical", ("A", "B"), (0.2, -0.2), levels={"A": "A", "B": "B"}, coef=-1.0)
    card = Scorecard((num, cat), intercept=-3.0)
    df = spark.createDataFrame(
        [(10.0, "A"), (10.5, "B"), (None, "Z"), (-5.0, None)], "v double, c string"
    )
    got = rows(df.select(num.label(F.col("v")).alias("bv"), cat.label(F.col("c")).alias("bc")))
    assert [r["bv"] for r in got] == ["00: (-inf, 10]", "01: (10, inf]", "MISSING", "00: (-inf, 10]"]
    assert [r["bc"] for r in got] == ["A", "B", "__UNSEEN__", "__UNSEEN__"]
    pts = rows(df.select(card.points_of(cat, cat.label(F.col("c"))).alias("p")))
    assert pts[2]["p"] == card.neutral_points(cat)


def test_score_is_sum_of_points_and_document_round_trip(spark, sf001):
    card = stages.given_card(spark, sf001)
    scores = stages.scores(spark, sf001, card)
    bad = scores.where(F.col("score") != sum(F.col(f"pts_{n}") for n in card.names)).count()
    assert bad == 0
    reloaded = Scorecard.from_json(card.to_json())
    assert reloaded == card
    path = f"{spark.sparkContext.getCheckpointDir() or '/tmp'}/doc-test"
    scorecard.save_model(card, spark, path)
    again = scorecard.load_model(spark, path)
    s2 = stages.scores(spark, sf001, again)
    assert scores.exceptAll(s2).count() == 0 and s2.exceptAll(scores).count() == 0
    from vintagecard.operators.features import prepare

    base = prepare(stages.model_base(spark, sf001))
    assert card.disagreements(again, base) == 0
    shifted = Scorecard(card.features, card.intercept - 1.0)
    assert card.disagreements(shifted, base) == base.count()


def test_scoring_plan_has_no_shuffle_and_no_python(spark, sf001):
    from vintagecard.operators.features import prepare

    card = stages.given_card(spark, sf001)
    mb = stages.model_base(spark, sf001)
    plan_base = mb._jdf.queryExecution().executedPlan().toString()
    plan = card.score(prepare(mb))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan_base.count("Exchange")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    panel = stages.panel(spark, sf001).where(F.col("loan_id") == "F10Q10000001").select("loan_id", "loan_age")
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    assert "FileScan parquet" in plan
    assert "ReadSchema: struct<loan_sequence_number:string,loan_age:string>" in plan
