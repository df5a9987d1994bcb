"""Small text files written by the driver through Spark's own file systems, without a Spark job."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(context._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a new file; it appears under its name only once it is complete. A name that is taken is an error."""
    hidden, files = _located(spark, f"{folder}/.{name}")
    out = files.create(hidden, True)
    out.write(text.encode())
    out.close()
    target = _located(spark, f"{folder}/{name}")[0]
    if files.exists(target) or not files.rename(hidden, target):
        raise OSError(f"could not write {folder}/{name}")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the visible files and folders in ``folder``, sorted; none if it does not exist."""
    place, files = _located(spark, folder)
    if not files.exists(place):
        return []
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    place, files = _located(spark, path)
    stream = files.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
