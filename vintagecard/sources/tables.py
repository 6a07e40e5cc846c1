"""Reading delivered tables and writing stage tables.

Stage tables are written as Parquet and read back, which cuts the lineage
at every stage end: a lost executor recomputes from the written files, not
from the raw records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagecard.session import table_path
from vintagecard.sources.catalog import publish


def write_clustered(df: DataFrame, path: str, cluster_by: list[str]) -> None:
    """Replace the table at ``path``, rows sorted by ``cluster_by`` within files.

    Sorting inside each task (no shuffle) makes Parquet min/max statistics
    selective on the clustering keys without sending a hot key to one task.
    """
    df.sortWithinPartitions(*cluster_by).write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str, cluster_by: list[str]) -> None:
    """Replace a table partitioned by ``partition_by`` (e.g. reporting month).

    Rows are range-partitioned on (partition value, clustering keys): each
    task holds a contiguous run of months, so it writes few folders, and a
    busy month is split across tasks by the clustering key instead of landing
    in one.  The output file count stays near tasks + months.
    """
    (
        df.repartitionByRange(F.col(partition_by), *[F.col(c) for c in cluster_by])
        .sortWithinPartitions(partition_by, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_table(spark: SparkSession, df: DataFrame, name: str, cluster_by: list[str] | None = None) -> str:
    """Write a table to a place of its own, without publishing its name yet."""
    path = table_path(spark, name)
    if cluster_by:
        write_clustered(df, path, cluster_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def write_bucketed(spark: SparkSession, df: DataFrame, name: str, key: str, buckets: int) -> str:
    """Write a table in ``buckets`` by a hash of ``key``, without publishing its name yet.

    Tables with equal buckets are joined and aggregated on the key without a
    shuffle when ``read_bucketed`` reads them.  All rows of a key share a bucket: a
    table in which one key has a large part of the rows is better written with
    ``write_table``, as Spark splits skewed joins only where it shuffles.
    """
    path = f"{table_path(spark, name)}/{key}.{buckets}"
    rows = df.repartition(buckets, key)
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(_catalog_name(path))
    return path


def _catalog_name(path: str) -> str:
    return f"bucketed_{path.split('/')[-2]}"


def buckets_of(path: str) -> tuple[str, int]:
    """Key and number of buckets of a table written by ``write_bucketed``."""
    key, buckets = path.rsplit("/", 1)[1].rsplit(".", 1)
    return key, int(buckets)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of ``write_bucketed`` so that Spark knows its buckets, in any session."""
    key, buckets = buckets_of(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(_catalog_name(path))


def save_table(
    spark: SparkSession, df: DataFrame, name: str, cluster_by: list[str] | None = None,
    csv_copy: bool = False,
) -> DataFrame:
    """Write a named table, publish it for later sessions and return it read back.

    The session's view ``name`` shows it too.  With ``csv_copy`` a header CSV copy
    is written next to it; that is for tables whose size a model bounds.
    """
    path = write_table(spark, df, name, cluster_by)
    publish(spark, {name: [path]})
    written = spark.read.parquet(path)
    written.createOrReplaceTempView(name)
    if csv_copy:
        write_report_csv(written, f"{path}_csv")
    return written


#: Quotes are doubled and blanks kept, so every text comes back as it was; NULL is an empty field, an empty text is "".
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a report table, whose size a model or calendar bounds, as one CSV file with a header."""
    report.coalesce(1).write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_report_csv(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read a report back with its columns' names and types, as in ``year bigint, state string``.

    Columns are found by the header, in any order.  A report that is missing or
    lacks a column fails with an error that names it.
    """
    try:
        # The reader tells "" from NULL only if it gets a mark for the former.
        found = spark.read.options(**CSV_FORMAT, multiLine=True, emptyValue="\0").csv(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"there is no report at {path}") from error
    wanted = T.StructType.fromDDL(columns)
    missing = [c.name for c in wanted if c.name not in found.columns]
    if missing:
        raise ValueError(f"the report at {path} has no column {', '.join(missing)}")
    value = {c.name: F.col(f"`{c.name}`") for c in wanted}
    return found.select(*[F.when(value[c.name] == "\0", "").otherwise(value[c.name]).cast(c.dataType).alias(c.name) for c in wanted])
