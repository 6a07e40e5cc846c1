"""Names for stored tables and models that later sessions can find.

The work folder has one small manifest per version; the newest one says where
the files of each name lie.  A job writes its tables to new places first and
then publishes all their names in one new manifest, so readers see either all
of its tables or none.  Files of earlier versions stay readable.
"""

from __future__ import annotations

import json
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from vintagecard.session import fresh_path, work_dir


class NotStored(LookupError):
    """No table or model was published under the name."""


def _folder(spark: SparkSession):
    """The manifests' folder, and access to it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/catalog")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return path, files


def _newest(spark: SparkSession) -> tuple[int, dict[str, list[str]]]:
    """Number and content of the current manifest."""
    path, files = _folder(spark)
    numbers = [int(f.getPath().getName().removesuffix(".json")) for f in files.listStatus(path)]
    if not numbers:
        return 0, {}
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(path, f"{max(numbers):012d}.json"))
    try:
        return max(numbers), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, places: dict[str, list[str]], attempts: int = 10) -> None:
    """Let each name stand for the files at its places from now on, all names in one step.

    Another session may publish at the same moment; its names are kept too.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    path, files = _folder(spark)
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    never_replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    never_replace[0] = hadoop.Options.Rename.NONE
    for attempt in range(attempts):
        number, names = _newest(spark)
        draft = hadoop.Path(fresh_path(spark, "manifest"))
        stream = files.create(draft)
        stream.writeBytes(json.dumps(names | places))
        stream.close()
        try:
            context.rename(draft, hadoop.Path(path, f"{number + 1:012d}.json"), never_replace)
            return
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in str(error.java_exception) or attempt == attempts - 1:
                raise


def places_of(spark: SparkSession, name: str) -> list[str]:
    """Where the files of a stored table or model lie."""
    names = _newest(spark)[1]
    if name not in names:
        raise NotStored(f"nothing is stored as {name!r} in {work_dir(spark)}; stored are {sorted(names)}")
    return names[name]


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a stored table; its parts were written one after another."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(place) for place in places_of(spark, name)])
