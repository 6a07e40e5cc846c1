"""Stored tables found by name, the quarterly refresh and charts from exported files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from vintagecard.operators import features, labels
from vintagecard.plans import loading, refresh, reports, stages
from vintagecard.sources.catalog import NotStored, places_of, publish, stored_table
from vintagecard.sources.tables import read_bucketed, read_report_csv, save_table, write_report_csv, write_table


def same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_names_lead_later_sessions_to_the_newest_version(spark):
    save_table(spark, spark.range(3), "numbers")
    save_table(spark, spark.range(5), "numbers")
    later = spark.newSession()
    assert stored_table(later, "numbers").count() == 5
    more = write_table(spark, spark.range(5, 9), "numbers")
    publish(later, {"numbers": [*places_of(later, "numbers"), more]})
    assert {r["id"] for r in rows(stored_table(spark, "numbers"))} == set(range(9))
    with pytest.raises(NotStored, match="nobody"):
        stored_table(spark, "nobody")


def test_refresh_equals_labelling_everything_anew(spark, odd, monkeypatch):
    loans, panel = stages.loans(spark, odd), stages.panel(spark, odd)
    month = labels.as_of_month(panel).select(F.add_months("as_of_month", -3).alias("as_of_month"))
    cut = F.lit(month.first()[0])
    refresh.store_portfolio(spark, loans, panel.where(F.col("period_month") <= cut), month, stages.given_card(spark, odd))
    before, names = rows(stored_table(spark, "loan_outcomes")), ["loans", "performance", "loan_outcomes"]
    places = [places_of(spark, n) for n in names]

    with monkeypatch.context() as broken:  # fails after the new months and outcomes were written
        broken.setattr(refresh.features, "model_base", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh(spark, panel.where(F.col("period_month") > cut))
    assert places == [places_of(spark, n) for n in names]

    changes = rows(refresh.refresh(spark.newSession(), panel.where(F.col("period_month") > cut)))
    now = stages.outcomes(spark, odd)
    assert same(stored_table(spark, "loan_outcomes"), now)
    assert same(refresh.panel_of(spark, places_of(spark, "performance"), panel.schema), panel)
    assert places_of(spark, "performance")[0] == places[1][0]  # earlier months were not written again
    key = lambda r: (r["loan_id"], r["first_payment_date"])
    old = {key(r): (r["sample_role"], r["target_bad_24m"]) for r in before}
    want = [(r["loan_id"], *old[key(r)], r["sample_role"], r["target_bad_24m"]) for r in rows(now) if old[key(r)] != (r["sample_role"], r["target_bad_24m"])]
    got = [(r["loan_id"], r["role_before"], r["target_before"], r["sample_role"], r["target_bad_24m"]) for r in changes]
    assert want and sorted(map(str, got)) == sorted(map(str, want))
    scores = {(r["loan_id"], r["score"], r["pd"]) for r in rows(stages.scores(spark, odd))}
    assert {(r["loan_id"], r["score"], r["pd"]) for r in changes} <= scores


def test_stored_loans_join_their_events_without_a_shuffle(spark, odd):
    loans, panel = stages.loans(spark, odd), stages.panel(spark, odd)
    refresh.store_portfolio(spark, loans, panel, labels.as_of_month(panel), stages.given_card(spark, odd))
    later = spark.newSession()
    later.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored = {n: read_bucketed(later, *places_of(later, n)) for n in ("loans", "loan_events", "loan_outcomes")}
    month = later.createDataFrame([(labels.as_of_month(panel).first()[0],)], "as_of_month date")
    outcomes = labels.label_from_events(stored["loans"], stored["loan_events"], month)
    base = features.model_base(stored["loans"], stored["loan_outcomes"])
    assert same(stored_table(spark, "loan_outcomes"), stages.outcomes(spark, odd))
    for table in (outcomes, base.select("loan_id", "target_bad_24m")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning(loan_id" not in plan, plan


def test_events_of_two_parts_merge_to_those_of_all_months(spark, odd):
    panel = stages.panel(spark, odd).where("loan_id IS NOT NULL")
    parts = [panel.where("pmod(hash(loan_id, period_month), 3) < 2"), panel.where("pmod(hash(loan_id, period_month), 3) > 0")]
    assert same(labels.merge_events(*map(labels.window_events, parts)), labels.window_events(panel))


def test_reports_come_back_from_csv_as_they_were(spark, tmp_path):
    # Made-up texts that look like something else, or that need quotes.
    texts = ["007", "2020-01-01", "NULL", "NA", "", None, " a ", 'say "x", y', "two\nlines", "back\\slash", "é", "cr\rx", '"', "\\N"]
    report = spark.createDataFrame([(i, t, None if i % 3 else i / 7) for i, t in enumerate(texts)], "n bigint, t string, `a b` double")
    write_report_csv(report, str(tmp_path / "r"))
    assert same(read_report_csv(spark, str(tmp_path / "r"), "`a b` double, n bigint, t string"), report)
    with pytest.raises(ValueError, match="lost"):
        read_report_csv(spark, str(tmp_path / "r"), "n bigint, lost string")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_report_csv(spark, str(tmp_path / "nowhere"), "n bigint")


def test_charts_from_exported_files_equal_the_charts(spark, odd, tmp_path):
    dash = reports.dashboard_tables(spark, odd)
    assert {n: df.schema.simpleString() for n, df in dash.items()} == {
        n: spark.createDataFrame([], ddl).schema.simpleString() for n, ddl in reports.EXPORTED.items()
    }
    reports.export_csv(dash, str(tmp_path))
    charts = reports.charts_of_exports(spark.newSession(), str(tmp_path))
    for name, chart in reports.viz_tables(dash).items():
        back = spark.createDataFrame(charts[name].collect(), charts[name].schema)
        assert back.dtypes == chart.dtypes and same(back, chart)
    types = rows(reports.field_types({"t": spark.createDataFrame([], "a bigint, b double, c string")}))
    assert [(r["column_name"], r["field_type"], r["rows"], r["filled"]) for r in types] == [("a", "integer", 0, 0), ("b", "real", 0, 0), ("c", "string", 0, 0)]


def test_a_job_labels_the_panel_once(spark, odd):
    portfolio = stages.Portfolio(spark, odd, by_loan=True)
    portfolio.base  # written here
    for build in reports.DASHBOARD.values():
        assert not [f for f in build(portfolio).inputFiles() if "perf_records" in f or "orig_records" in f]
