"""Readers for the raw input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a base
directory.  Readers always pass the explicit schema of
:mod:`aedes.sources.schemas`, so Catalyst prunes nested payload fields and
pushes filters into the scan instead of inferring anything at read time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aedes.sources.schemas import INPUT_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base_dir, name))


ARCHIVED_SOURCES = ["rain_polls", "rain_days", "forecast_polls", "wait_pages", "cluster_features"]
# Microsecond precision, so archived times read back unchanged.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_archive(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Rows of one archived source, with their original schema and ``snapshot_date``."""
    return spark.read.schema(INPUT_SCHEMAS[source]).option("timestampNTZFormat", ARCHIVE_TIME_FORMAT).json(f"{root}/source={source}")


# A micro-batch takes files until they reach this size.  Each costs the same few seconds for its state, plans
# and commits, so their number has to follow the amount of data and not the number of files.
BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Open one raw input table as a streaming source with its declared schema.

    A table stored as a folder of Parquet files is streamed in micro-batches of
    about ``BATCH_BYTES``; a table stored as a single file is picked out of its
    base folder by name.
    """
    path = table_path(base_dir, name)
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


class Tables:
    """Lazy accessor for the raw tables of one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


class ArchivedTables(Tables):
    """Raw tables of which the archived ones are read from the archive alone; ``base_dir`` gives rules and addresses.

    The wait feed is not archived, so it is empty here.  JSON is slow to parse, so ``keep`` may
    store a source's rows under its name and return them; each source is then parsed once.
    """

    def __init__(self, spark: SparkSession, base_dir: str, archive: str, keep: Callable[[str, DataFrame], DataFrame] | None = None):
        super().__init__(spark, base_dir)
        self.archive = archive
        self._keep = keep
        self._landed: dict[str, DataFrame] = {}

    def landed(self, source: str) -> DataFrame:
        """Rows of an archived source with their ``snapshot_date``."""
        if source not in self._landed:
            rows = read_archive(self.spark, self.archive, source)
            self._landed[source] = rows if self._keep is None else self._keep(source, rows)
        return self._landed[source]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ARCHIVED_SOURCES:
            return self.landed(name).drop("snapshot_date")
        if name == "wait_feed":
            return self.spark.createDataFrame([], INPUT_SCHEMAS[name])
        return super().__getattr__(name)
