"""Names and whole files in any file system that Spark reads, from the driver.

Only names and tiny files pass through here; data is read and written by Spark's own sources.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _at(spark, path)
    return files.exists(found)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it does not exist."""
    files, found = _at(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(found)) if files.exists(found) else []


def size(spark: SparkSession, path: str) -> int:
    """Length of a file in bytes."""
    files, found = _at(spark, path)
    return files.getFileStatus(found).getLen()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file."""
    files, found = _at(spark, path)
    out = files.create(found, False)
    try:
        out.write(content)
    finally:
        out.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made itself."""
    files, found = _at(spark, path)
    files.delete(found, True)


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Give a file its final name, in place of any file that has it now."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    how = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    files, found = _at(spark, source)
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(found), files.makeQualified(hadoop.Path(target)), how)
