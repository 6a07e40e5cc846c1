"""Streaming outcome labels equal the batch labels and survive a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import rows
from vintagecard.operators import labels, typing
from vintagecard.streaming.outcomes import (
    STREAM_COLUMNS, latest_state, outcomes_from_state, run_streaming_outcomes, start_state_stream, streaming_outcome_labels, written_up_to,
)


def _key(r):
    return tuple("" if r[c] is None else str(r[c]) for c in STREAM_COLUMNS)


def test_stream_equals_batch_and_restart_counts_nothing_twice(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    perf = spark.read.parquet(os.path.join(sf001, "perf_records.parquet"))
    loans = typing.type_loans(spark.read.parquet(os.path.join(sf001, "orig_records.parquet")))
    # split the panel into three delivery files; the third re-sends rows of the first
    a, b = perf.randomSplit([0.5, 0.5], seed=3)

    def deliver(df, name):
        df.toPandas().to_parquet(os.path.join(src, name), index=False)

    deliver(a, "perf_records_1.parquet")
    first = run_streaming_outcomes(spark, src, "perf_records*.parquet", loans, os.path.join(work, "w"))
    partial_batch = labels.label_outcomes(loans, typing.type_performance(spark.read.parquet(os.path.join(src, "perf_records_1.parquet"))))
    assert sorted(map(_key, rows(first))) == sorted(map(_key, rows(partial_batch.select(*STREAM_COLUMNS))))
    # new deliveries after a stop: the rest of the panel plus re-sent copies
    deliver(b, "perf_records_2.parquet")
    deliver(a.limit(500), "perf_records_3.parquet")
    second = run_streaming_outcomes(spark, src, "perf_records*.parquet", loans, os.path.join(work, "w"))
    full = labels.label_outcomes(loans, typing.type_performance(perf)).select(*STREAM_COLUMNS)
    assert sorted(map(_key, rows(second))) == sorted(map(_key, rows(full)))
    # a rerun with nothing new changes nothing
    third = run_streaming_outcomes(spark, src, "perf_records*.parquet", loans, os.path.join(work, "w"))
    assert sorted(map(_key, rows(third))) == sorted(map(_key, rows(full)))
    assert third.where(F.col("loan_id").isNull()).count() == 0
    state = latest_state(spark, os.path.join(work, "w", "state"))
    assert len({os.path.dirname(f) for f in state.inputFiles()}) == 1  # one merged table, no earlier batches
    assert state.where("max_age_observed > 24 AND loan_id IS NOT NULL").isEmpty()
    shutil.rmtree(src)
    shutil.rmtree(work)


def test_panel_stored_as_a_folder_of_files(spark, sf001):
    data = tempfile.mkdtemp(prefix="stream-data-")
    loans = spark.read.parquet(os.path.join(sf001, "orig_records.parquet"))
    perf = spark.read.parquet(os.path.join(sf001, "perf_records.parquet"))
    loans.write.parquet(os.path.join(data, "orig_records.parquet"))
    perf.repartition(3).write.parquet(os.path.join(data, "perf_records.parquet"))
    batch = labels.label_outcomes(typing.type_loans(loans), typing.type_performance(perf)).select(*STREAM_COLUMNS)
    assert sorted(map(_key, rows(streaming_outcome_labels(spark, data)))) == sorted(map(_key, rows(batch)))


def test_waiting_files_share_a_batch_up_to_its_size(spark, sf001):
    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    loans = typing.type_loans(spark.read.parquet(os.path.join(sf001, "orig_records.parquet")))
    perf = spark.read.parquet(os.path.join(sf001, "perf_records.parquet"))
    perf.repartition(4).write.mode("overwrite").parquet(src)
    together = run_streaming_outcomes(spark, src, "*.parquet", loans, f"{work}/together")
    assert written_up_to(spark, f"{work}/together/state", "batch") == [0]
    start_state_stream(spark, src, "*.parquet", f"{work}/single/state", f"{work}/single/checkpoint", max_batch_bytes=1).awaitTermination()
    assert written_up_to(spark, f"{work}/single/state", "batch") == [0, 1, 2, 3]
    single = outcomes_from_state(loans, latest_state(spark, f"{work}/single/state"))
    batch = labels.label_outcomes(loans, typing.type_performance(perf)).select(*STREAM_COLUMNS)
    assert sorted(map(_key, rows(together))) == sorted(map(_key, rows(single))) == sorted(map(_key, rows(batch)))


def test_missing_panel_is_an_error(spark, sf001):
    data = tempfile.mkdtemp(prefix="stream-data-")
    spark.read.parquet(os.path.join(sf001, "orig_records.parquet")).write.parquet(os.path.join(data, "orig_records.parquet"))
    with pytest.raises(AnalysisException):
        streaming_outcome_labels(spark, data)
