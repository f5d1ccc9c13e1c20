"""Versions of data sets that readers resolve once and that are never changed.

A version is a folder of finished tables and a small record, ``versions/<number>``, that
names it.  The record is written last and appears in one step, so readers see either all
tables of a version or none.  A publish that stops before leaves its folder unnamed, and
repeating it gives the version that it would have been.  Earlier folders stay readable.
Publishes to one root must run one after another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from vitrine.workspace import exists, reveal


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all published versions, ascending."""
    records = f"{root}/versions"
    if not exists(spark, records):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(records)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(int(name) for f in found if (name := f.getPath().getName()).isdigit())


def record_version(spark: SparkSession, root: str, folder: str) -> int:
    """Publish a finished ``folder`` directly under ``root`` as the next version; returns its number."""
    number = max(versions(spark, root), default=0) + 1
    hidden = f"{root}/_building/{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hidden)
    record = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    record.write(folder.rstrip("/").rsplit("/", 1)[-1].encode())
    record.close()
    reveal(spark, hidden, f"{root}/versions/{number:06d}")
    return number


def version_folder(spark: SparkSession, root: str, version: int | None = None) -> str:
    """The folder of a version, by default the latest."""
    known = versions(spark, root)
    version = version or max(known, default=0)
    if version not in known:
        raise ValueError(f"{root} has no version {version or 'yet'}; published: {known}")
    return f"{root}/{spark.read.text(f'{root}/versions/{version:06d}').first()[0]}"
