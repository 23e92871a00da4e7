"""Commits of tables that grow: small records that say which files a table consists of.

A run writes new files first and its commit last.  Readers follow the newest
commit, so they see a run's work in full or not at all, and a run that stopped
leaves nothing behind but files that no commit names.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def last_commit(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and record of the newest commit; (0, {}) before the first one."""
    path, files = _path(spark, f"{folder}/commits")
    names = sorted((s.getPath() for s in files.listStatus(path)), key=lambda p: p.getName()) if files.exists(path) else []
    for name in reversed(names):
        stream = files.open(name)
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("\n"):  # otherwise its writer stopped halfway
            return int(names[-1].getName()), json.loads(text)
    return (int(names[-1].getName()), {}) if names else (0, {})


def commit(spark: SparkSession, folder: str, number: int, record: dict) -> bool:
    """Write commit ``number``; False if another run has taken that number."""
    path, files = _path(spark, f"{folder}/commits/{number:010d}")
    try:
        stream = files.create(path, False)
    except Py4JJavaError:
        if files.exists(path):
            return False
        raise
    stream.write(bytearray(json.dumps(record).encode() + b"\n"))
    stream.close()
    return True


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run has written and needs no more."""
    path, files = _path(spark, folder)
    files.delete(path, True)


def landed_files(spark: SparkSession, path: str, until: int | None = None) -> dict[str, dict[str, int]]:
    """Number, bytes and newest change (in microseconds) of the files at ``path``.

    ``all`` covers every file, ``known`` those changed no later than ``until``.
    Only the file listing is read, by the executors.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("length", F.unix_micros("modificationTime").alias("changed")))

    def totals(known):
        return F.struct(F.count(F.when(known, 1)).alias("files"), F.sum(F.when(known, F.col("length"))).alias("bytes"),
                        F.max(F.when(known, F.col("changed"))).alias("changed"))
    found = files.agg(totals(F.lit(True)).alias("all"), totals(F.col("changed") <= F.lit(until)).alias("known")).first()
    return {name: found[name].asDict() for name in ("all", "known")}


def changed_between(rows: DataFrame, after: int | None, until: int) -> DataFrame:
    """Rows of files that changed after ``after`` and no later than ``until``; other files are not opened."""
    changed = F.unix_micros(F.col("_metadata.file_modification_time"))
    found = rows.where(changed <= until)
    return found if after is None else found.where(changed > after)
