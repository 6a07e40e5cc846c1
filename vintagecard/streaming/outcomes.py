"""Outcome labels kept current while performance records stream in.

Monthly performance records are read with Structured Streaming and typed as
in the batch job.  A stateful aggregation keeps the outcome-window events of each
loan; rows beyond the window share one row of state, which only knows the latest
month.  Every aggregate is a max/min/or, so a re-sent record changes nothing.
A micro-batch takes as many waiting files as fit ``BATCH_BYTES``: each one visits the
state of its loans, so a batch per file would cost more the more files a panel has.
It writes the loans it updated into a folder named after its
batch id (overwritten if the batch is replayed after a failure), and the
query's checkpoint keeps source offsets and state, so a restart neither loses
nor double-counts a record.  After a run the batches are merged into one table of
the latest state, from which the next run goes on.  The outcome table joins it to
the static loan table and labels it exactly as the batch job does.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.operators import labels, typing
from vintagecard.operators.labels import EVENT_FLAGS, HORIZON_MONTHS
from vintagecard.session import work_dir
from vintagecard.sources.layout import PERF_FIELDS, PERF_SCHEMA

STREAM_COLUMNS = [
    "loan_id", "orig_year", "window_complete", "months_to_default", "target_bad_24m",
    "target_bad_24m_raw", "sample_role", "as_of_month",
]

#: Size of the record files that one micro-batch reads, and repeats after a failure.
BATCH_BYTES = 8 << 30


def running_events(panel: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Per loan the window events and the latest month seen.

    Rows outside the window come together under a NULL loan, of which only the
    month means anything: state grows with the loans, not with their ages.
    """
    in_window = F.col("loan_age").between(0, horizon)
    return panel.groupBy(F.when(in_window, F.col("loan_id")).alias("loan_id")).agg(
        F.max("period_month").alias("latest_month"), *labels.window_event_aggregates(horizon)
    )


def start_state_stream(
    spark: SparkSession, source_dir: str, glob: str, state_dir: str, checkpoint_dir: str,
    max_batch_bytes: int = BATCH_BYTES,
):
    """Start the stateful stream; returns the running query (available-now trigger)."""
    raw = (
        spark.readStream.schema(PERF_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(source_dir)
    )
    state = running_events(typing.type_performance(raw.select(*PERF_FIELDS)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/batch-{batch_id}")

    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


STATE_SCHEMA = (
    "loan_id string, latest_month date, max_age_observed bigint, "
    + ", ".join(f"{f} boolean" for f in EVENT_FLAGS)
    + ", months_to_default bigint"
)


def written_up_to(spark: SparkSession, state_dir: str, kind: str) -> list[int]:
    """Numbers of the complete tables ``<kind>-<number>`` in the folder, ascending."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(state_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [f.getPath().getName() for f in files.listStatus(path)]
    return sorted(
        int(n.removeprefix(f"{kind}-")) for n in names
        if n.startswith(f"{kind}-") and files.exists(hadoop.Path(f"{state_dir}/{n}/_SUCCESS"))
    )


def latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest state of every loan, as one table that holds all batches so far.

    Reads the last such table and the batches written since, and no others.
    """
    merged = written_up_to(spark, state_dir, "merged")[-1:]
    new = [b for b in written_up_to(spark, state_dir, "batch") if b > max(merged, default=-1)]
    if new:
        parts = [(b, f"{state_dir}/merged-{b}") for b in merged] + [(b, f"{state_dir}/batch-{b}") for b in new]
        read = spark.read.schema(STATE_SCHEMA)
        rows = reduce(DataFrame.union, [read.parquet(path).withColumn("batch", F.lit(b)) for b, path in parts])
        state = F.struct(*[c for c in rows.columns if c not in ("loan_id", "batch")])
        newest = rows.groupBy("loan_id").agg(F.max_by(state, "batch").alias("state")).select("loan_id", "state.*")
        newest.write.mode("overwrite").parquet(f"{state_dir}/merged-{new[-1]}")
        merged = new[-1:]
    if not merged:  # no batch has been written yet
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/merged-{merged[0]}")


def outcomes_from_state(loans: DataFrame, state: DataFrame) -> DataFrame:
    """Label loans from the streamed state (same rules as the batch labels)."""
    as_of = state.agg(F.max("latest_month").alias("as_of_month"))
    events = state.drop("latest_month")
    return labels.label_from_events(loans, events, as_of).select(*STREAM_COLUMNS)


def run_streaming_outcomes(
    spark: SparkSession, perf_dir: str, perf_glob: str, loans: DataFrame, work: str,
) -> DataFrame:
    """Drain the available records through the stream and write the outcome table.

    Re-running with the same ``work`` folder resumes from the saved progress.
    """
    query = start_state_stream(spark, perf_dir, perf_glob, f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    out = outcomes_from_state(loans, latest_state(spark, f"{work}/state"))
    out.write.mode("overwrite").parquet(f"{work}/outcomes")
    return spark.read.parquet(f"{work}/outcomes")


def panel_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the panel's files: the table may be one file or a folder of them."""
    table = os.path.join(data_dir, "perf_records.parquet")
    files = spark.read.schema(PERF_SCHEMA).parquet(table).inputFiles()
    if not files:
        raise FileNotFoundError(f"{table} holds no files")
    is_file = all(os.path.basename(f) == "perf_records.parquet" for f in files)
    return (data_dir, "perf_records.parquet") if is_file else (table, "*.parquet")


def streaming_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's performance records into outcome labels."""
    loans = typing.type_loans(spark.read.parquet(os.path.join(data_dir, "orig_records.parquet")))
    folder = hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    source, files = panel_files(spark, data_dir)
    return run_streaming_outcomes(spark, source, files, loans, f"{work_dir(spark)}/streams/outcomes-{folder}")


def _streaming_sql() -> str:
    from vintagecard.operators.labels import LABEL_OUTCOMES_SQL

    return f"WITH o AS ({LABEL_OUTCOMES_SQL}) SELECT {', '.join(STREAM_COLUMNS)} FROM o"


# Reference SQL (DuckDB): the stream's final table equals the batch labels.
STREAMING_OUTCOME_LABELS_SQL = _streaming_sql()
