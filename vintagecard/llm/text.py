"""Shared text expressions and stage tables of the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.session import fresh_path, read_input

BLANKS = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Array of the words of a text; empty for NULL and blank texts."""
    return F.filter(F.split(whole(text), GAP), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """The words as 64-bit hashes, in text order."""
    hashes = F.transform(F.split(whole(text), GAP), lambda w: F.xxhash64(w))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each job in this block once the job is over."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a stage table into the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never repeats the steps before.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    if _MADE:
        _MADE[-1].append(path)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Stage tables made so far by each unfinished call of ``finished``, innermost last.
_MADE: list[list[str]] = []


def finished(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that ``build`` describes, and remove the stage tables that ``build`` itself had written."""
    _MADE.append([])
    try:
        result = build()
        inner = _MADE[-1].copy()
        _MADE[-1].clear()
        result = saved(result, name)
    finally:
        made = _MADE.pop()
    if _MADE:
        _MADE[-1].extend(made)
    for path in inner:
        remove_stage_table(result.sparkSession, path)
    return result


def remove_stage_table(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def only(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns under their own names, whatever else the table has."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def matching_rows(docs: DataFrame, wanted: DataFrame, own: Callable[[Column], Column], once: bool) -> DataFrame:
    """The documents whose id and ``own`` value are a row (doc_id, own) of ``wanted``; ``own`` gets a document as a struct.

    With ``once``, one of several documents that agree in both.  All columns
    come back as they are, whatever their names.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("own", own(F.col("doc")))
    wanted = wanted.select(F.col("doc_id").alias("wanted_id"), F.col("own").alias("wanted_own"))
    same = F.col("doc").getField("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("own") == F.col("wanted_own"))
    found = rows.join(wanted, same)
    return (found.dropDuplicates(["wanted_id", "wanted_own"]) if once else found).select("doc.*")
