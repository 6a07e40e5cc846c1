"""Payment histories, strict loads, merges and later scoring runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows
from vintagecard.operators import histories, labels, scorecard, typing, validation
from vintagecard.plans import deliveries, stages, training
from vintagecard.plans import histories as reports
from vintagecard.session import read_input
from vintagecard.sources import feed
from vintagecard.sources.catalog import places_of, publish, stored_table

CASES = [
    (reports.roll_rates, histories.roll_rates_sql(typing.TYPED_PANEL_SQL), ["orig_year", "from_state", "to_state"]),
    (reports.cure_rates, histories.cure_rates_sql(typing.TYPED_PANEL_SQL), ["orig_year", "in_relief"]),
    (reports.loss_severity, histories.loss_severity_sql(typing.TERMINATIONS_SQL), ["orig_year", "zero_balance_code"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_histories_match_sql(spark, request, folder, job, sql, keys):
    data = request.getfixturevalue(folder)
    assert_same_rows(rows(job(spark, data)), duck(data, sql), keys)


def test_steps_of_a_long_history_need_a_row_for_several_months(spark):
    # made-up loan: 60 months, 30 days late in every tenth, re-sent as left and as current in the last, none in month 25
    months = spark.range(60).where("id <> 25").select(
        F.lit("F10Q10000001").alias("loan_id"), F.expr("add_months(DATE'2010-03-01', int(id))").alias("period_month"),
        F.when(F.col("id") == 59, "01").alias("zero_balance_code"), F.lit(False).alias("is_reo"), F.when(F.col("id") % 10 == 9, 1).otherwise(0).alias("dq_months"),
    )
    panel = months.union(months.withColumns({"zero_balance_code": F.lit(None), "dq_months": F.lit(0)}).where("period_month = DATE'2015-02-01'"))
    assert histories.state_blocks(panel).count() <= 60 // 7 + 2
    got = {(r["from_state"], r["to_state"]): (r["transitions"], r["roll_rate"]) for r in rows(histories.roll_rates(panel))}
    assert got == {
        ("current", "current"): (46, 46 / 52), ("current", "dpd_30"): (5, 5 / 52), ("current", "left_pool"): (1, 1 / 52), ("dpd_30", "current"): (5, 1.0),
    }


def test_default_curves_end_at_the_vintage_rates(spark, odd):
    outcomes = stages.outcomes(spark, odd)
    curves = rows(labels.vintage_default_curves(outcomes))
    bads = {r["orig_year"]: r["n"] for r in rows(outcomes.where("target_bad_24m = 1").groupBy("orig_year").agg(F.count("*").alias("n")))}
    assert {r["orig_year"]: r["cumulative_defaults"] for r in curves if r["loan_age"] == 24 and r["cumulative_defaults"]} == bads
    assert len(curves) == 25 * len({r["orig_year"] for r in curves})


def test_strict_load_takes_all_files_or_none(spark, odd):
    lines = read_input(spark, odd, "feed_lines")
    spark.catalog.dropTempView("loans")
    publish(spark, {"loans": ["old loans"], "performance": ["old months"]})
    stopped = rows(deliveries.load_strictly(spark, lines))
    assert {r["status"] for r in stopped} <= {"bad layout", "held back"} and not any(r["loaded_rows"] for r in stopped)
    assert places_of(spark, "loans") == ["old loans"] and places_of(spark, "performance") == ["old months"]
    good = lines.where(feed.field_count(F.col("line")) == feed.expected_fields(F.col("file_name")))
    loaded = rows(deliveries.load_strictly(spark, good))
    assert {r["status"] for r in loaded} == {"loaded"}
    assert sum(r["loaded_rows"] for r in loaded) == stored_table(spark, "loans").count() + stored_table(spark, "performance").count()


def test_merging_twice_changes_nothing(spark, odd):
    lines, panel = read_input(spark, odd, "feed_lines"), stages.panel(spark, odd)
    once, first = deliveries.merge_delivery(spark, panel, lines)
    twice, second = deliveries.merge_delivery(spark, once, lines)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert first.count() == second.count() and {r["action"] for r in rows(second)} == {"replaced"}


def test_challengers_on_a_hand_counted_sample(spark):
    loans = [("train", 1, 500, 600, 700), ("train", 0, 600, 600, 600), ("train", 0, 700, 500, 650), ("test", 0, 1, 1, 1), ("train", 1, 400, None, 1)]
    scores = spark.createDataFrame(loans, "sample_role string, target_bad_24m int, score long, credit_score long, vantage_score4 long")
    got = rows(validation.challenger_comparison(scores))
    assert [tuple(r.values()) for r in got] == [("train", 3, 1, 1.0, -0.5, -1.0)]


def test_a_saved_model_scores_alike_in_a_later_run(spark, odd, tmp_path):
    card = stages.given_card(spark, odd)
    stages.store_model(spark, card, "kept_model")
    later = training.score_saved(spark.newSession(), stages.model_base(spark, odd), "kept_model")
    now = stages.scores(spark, odd, card).select(*later.columns)
    assert later.exceptAll(now).isEmpty() and now.exceptAll(later).isEmpty() and later.where("score IS NULL").isEmpty()
    spark.createDataFrame([], scorecard.DOCUMENT_SCHEMA).write.json(str(tmp_path / "empty"))
    with pytest.raises(ValueError, match="incomplete"):
        scorecard.load_model(spark, str(tmp_path / "empty"))
