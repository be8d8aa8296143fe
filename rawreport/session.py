"""Session helpers: a configured session for batch runs and shipping this package to
Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def build_session(app_name: str = "rawreport", master: str | None = None, **conf: str) -> SparkSession:
    """A session sized for large inputs.

    * Adaptive execution coalesces small shuffle partitions toward 256 MB and splits
      skewed join partitions, so the initial partition count can be generous: set
      ``spark.sql.shuffle.partitions`` to roughly the largest shuffle in bytes / 256 MB
      (about 4000 for a 1 TB shuffle).
    * Files are split into 256 MB scan tasks.
    * Streaming state lives in RocksDB, off the JVM heap, because the distinct
      (IP, browser) pairs of the top-browser stream grow with the data.

    Further settings are given by their full keys, e.g.
    ``build_session(**{"spark.sql.shuffle.partitions": "4000"})``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make ``rawreport`` importable by Python workers, as ``--py-files`` would.

    Needed only where code runs in Python workers (workbook codecs, streaming state
    functions). The package is zipped once per application on the driver, and Spark
    serves the file to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rawreport-lib-")
    path = os.path.join(folder, f"rawreport-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.join("rawreport", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
