"""Delivered text feeds: layout checks and record parsing.

There is one origination and one performance text file per year; each line is
one positional, ``|``-separated record with no quoting and no header.  Every
line is checked, not just the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.session import read_input, table_path
from vintagecard.sources.layout import ORIG_FIELDS, ORIG_FILE_PREFIX, PERF_FIELDS, PERF_FILE_PREFIX

ORIG_KEY_POSITION = ORIG_FIELDS.index("loan_sequence_number")
PERF_KEY_POSITION = PERF_FIELDS.index("loan_sequence_number")


class LayoutError(RuntimeError):
    """Delivered files whose lines do not carry the expected field count."""


def field_count(line) -> F.Column:
    """Number of ``|``-separated fields; empty fields count, a blank line has 1."""
    return F.size(F.split(line, r"\|", -1))


def expected_fields(file_name) -> F.Column:
    """Field count a delivered file must have: 31 (origination), 35 (performance), else NULL."""
    return (
        F.when(file_name.startswith(ORIG_FILE_PREFIX), F.lit(len(ORIG_FIELDS)))
        .when(file_name.startswith(PERF_FILE_PREFIX), F.lit(len(PERF_FIELDS)))
        .cast("bigint")
    )


def check_layout(lines: DataFrame) -> DataFrame:
    """Per file: expected and observed field counts, lines and bad lines.

    ``lines`` has ``file_name`` and ``line``.  One aggregate over every line.
    """
    fc = field_count(F.col("line"))
    exp = expected_fields(F.col("file_name"))
    return (
        lines.select("file_name", fc.alias("fields"), exp.alias("expected_fields"))
        .groupBy("file_name")
        .agg(
            F.first("expected_fields").alias("expected_fields"),
            F.count(F.lit(1)).alias("rows"),
            F.min("fields").cast("bigint").alias("min_fields"),
            F.max("fields").cast("bigint").alias("max_fields"),
            F.count_if(F.col("expected_fields").isNull() | (F.col("fields") != F.col("expected_fields"))).alias("bad_lines"),
        )
        .withColumn("ok", F.col("bad_lines") == 0)
    )


def assert_layout(layout: DataFrame) -> None:
    """Gate: stop the load when any file is not ok, naming those files."""
    bad = [r["file_name"] for r in layout.where(~F.col("ok")).select("file_name").orderBy("file_name").collect()]
    if bad:
        raise LayoutError(f"files with lines of the wrong field count: {', '.join(bad)}")


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into well-formed records and a quarantine.

    Returns ``(records, quarantine)``: records have kind, file_name, line_no,
    loan_sequence_number (raw field) and the field array; the quarantine keeps
    file_name, line_no, line and its field count.  Together they hold every
    line exactly once.
    """
    parts = F.split(F.col("line"), r"\|", -1)
    exp = expected_fields(F.col("file_name"))
    kind = F.when(F.col("file_name").startswith(ORIG_FILE_PREFIX), F.lit("orig")).when(
        F.col("file_name").startswith(PERF_FILE_PREFIX), F.lit("perf")
    )
    tagged = lines.select(
        "file_name", "line_no", "line", parts.alias("fields"), F.size(parts).alias("field_count"),
        exp.alias("_exp"), kind.alias("kind"),
    )
    good = F.coalesce(F.col("field_count") == F.col("_exp"), F.lit(False))
    key = F.when(F.col("kind") == "orig", F.get(F.col("fields"), ORIG_KEY_POSITION)).otherwise(
        F.get(F.col("fields"), PERF_KEY_POSITION)
    )
    records = tagged.where(good).select(
        "kind", "file_name", F.col("line_no").cast("bigint").alias("line_no"), key.alias("loan_sequence_number"), "fields"
    )
    quarantine = tagged.where(~good).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "line", F.col("field_count").cast("bigint").alias("field_count")
    )
    return records, quarantine


def records_table(records: DataFrame, kind: str) -> DataFrame:
    """Named raw record columns (all strings, untrimmed) of one kind."""
    names = ORIG_FIELDS if kind == "orig" else PERF_FIELDS
    rows = records.where(F.col("kind") == kind)
    return rows.select(*[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)])


def ingest_feed_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse, write the quarantine and both record tables, return the records."""
    records, quarantine = parse_feed_lines(lines)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    written = spark.read.parquet(f"{out_dir}/records")
    records_table(written, "orig").write.mode("overwrite").parquet(f"{out_dir}/orig_records")
    records_table(written, "perf").write.mode("overwrite").parquet(f"{out_dir}/perf_records")
    return written


def read_staged(spark: SparkSession, staged_dir: str, kind: str) -> DataFrame:
    """Raw records of one kind from staged gzip text: explicit all-string schema."""
    from vintagecard.sources.layout import ORIG_SCHEMA, PERF_SCHEMA

    schema = ORIG_SCHEMA if kind == "orig" else PERF_SCHEMA
    return spark.read.schema(schema).options(sep="|", quote="", header=False, mode="PERMISSIVE").csv(
        f"{staged_dir}/kind={kind}"
    )


# -- jobs over a data folder ---------------------------------------------------------
def check_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field and line counts of every delivered file."""
    return check_layout(read_input(spark, data_dir, "feed_lines"))


def ingest_feed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered lines; quarantine and record tables go to the work folder."""
    return ingest_feed_lines(spark, read_input(spark, data_dir, "feed_lines"), table_path(spark, "feed"))


# -- reference SQL (DuckDB) over the delivered lines ---------------------------------
_EXPECTED_SQL = (
    f"CASE WHEN starts_with(file_name, '{ORIG_FILE_PREFIX}') THEN {len(ORIG_FIELDS)} "
    f"WHEN starts_with(file_name, '{PERF_FILE_PREFIX}') THEN {len(PERF_FIELDS)} END"
)

CHECK_LAYOUT_SQL = f"""
WITH l AS (SELECT file_name, len(string_split(line, '|')) AS nf, ({_EXPECTED_SQL})::BIGINT AS exp FROM feed_lines),
g AS (SELECT file_name, first(exp) AS expected_fields, count(*) AS rows, min(nf)::BIGINT AS min_fields,
        max(nf)::BIGINT AS max_fields, count(*) FILTER (WHERE exp IS NULL OR nf <> exp) AS bad_lines
      FROM l GROUP BY file_name)
SELECT *, bad_lines = 0 AS ok FROM g
"""

INGEST_FEED_FILES_SQL = f"""
WITH l AS (SELECT file_name, line_no, string_split(line, '|') AS fields, ({_EXPECTED_SQL}) AS exp FROM feed_lines)
SELECT CASE WHEN starts_with(file_name, '{ORIG_FILE_PREFIX}') THEN 'orig' ELSE 'perf' END AS kind,
  file_name, line_no::BIGINT AS line_no,
  CASE WHEN starts_with(file_name, '{ORIG_FILE_PREFIX}') THEN fields[{ORIG_KEY_POSITION + 1}]
       ELSE fields[{PERF_KEY_POSITION + 1}] END AS loan_sequence_number,
  fields
FROM l WHERE len(fields) = exp
"""
