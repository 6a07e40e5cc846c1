"""Delivered-line parsing, layout checks and staged text on small made-up lines."""

from __future__ import annotations

import pytest

from tests.conftest import rows
from vintagecard.sources import feed
from vintagecard.sources.layout import ORIG_FIELDS, PERF_FIELDS


def _orig_line(key: str) -> str:
    f = ["x"] * len(ORIG_FIELDS)
    f[ORIG_FIELDS.index("loan_sequence_number")] = key
    return "|".join(f)


def _perf_line(key: str) -> str:
    return "|".join([key] + ["0"] * (len(PERF_FIELDS) - 1))


def _lines(spark):
    # made-up delivery lines: good, short, blank, a stray header, a trailing CR
    data = [
        ("sample_orig_2024.txt", 1, _orig_line("F24Q10000001")),
        ("sample_orig_2024.txt", 2, "CREDIT_SCORE|FIRST_PAYMENT_DATE"),
        ("sample_orig_2024.txt", 4, ""),
        ("sample_perf_2024.txt", 1, _perf_line("F24Q10000001")),
        ("sample_perf_2024.txt", 2, _perf_line("F24Q10000001") + "\r"),
        ("sample_perf_2024.txt", 3, _perf_line("F24Q10000001") + "|extra"),
    ]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def test_layout_counts_every_line(spark):
    got = {r["file_name"]: r for r in rows(feed.check_layout(_lines(spark)))}
    o = got["sample_orig_2024.txt"]
    assert (o["expected_fields"], o["rows"], o["min_fields"], o["max_fields"], o["bad_lines"], o["ok"]) == (31, 3, 1, 31, 2, False)
    p = got["sample_perf_2024.txt"]
    assert (p["rows"], p["bad_lines"], p["max_fields"]) == (3, 1, 36)
    with pytest.raises(feed.LayoutError, match="sample_orig_2024.txt"):
        feed.assert_layout(feed.check_layout(_lines(spark)))


def test_parse_splits_records_and_quarantine(spark):
    records, quarantine = feed.parse_feed_lines(_lines(spark))
    recs = rows(records)
    quar = rows(quarantine)
    assert len(recs) + len(quar) == 6
    assert {(r["kind"], r["line_no"]) for r in recs} == {("orig", 1), ("perf", 1), ("perf", 2)}
    assert all(r["loan_sequence_number"] == "F24Q10000001" for r in recs)
    assert {r["line_no"]: r["field_count"] for r in quar if r["file_name"].startswith("sample_orig")} == {2: 2, 4: 1}


def test_staged_text_is_read_by_position(spark, tmp_path):
    folder = str(tmp_path / "staged" / "kind=perf" / "year=2024")
    spark.createDataFrame([(_perf_line("F24Q10000001"),)] * 2, "line string").write.option("compression", "gzip").text(folder)
    staged = feed.read_staged(spark, str(tmp_path / "staged"), "perf")
    assert [r["loan_sequence_number"] for r in rows(staged)] == ["F24Q10000001"] * 2
