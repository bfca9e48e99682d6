"""Stored tables on a shared file system: append, upsert, replace, reset, quarantine, export.

Plain Parquet has no transactions, so a table is a folder of numbered
versions (``v=000001`` ...).  A write never touches the version it reads:
upserts and replacements write the merged result as the next version and
readers take the newest version that committed (has ``_SUCCESS``).  Appends
add files to the table's append folder, which the Parquet committer publishes
atomically per job.  The root folder lives under the session's
``spark.checkpoint.dir`` (shared by all executors) unless a caller passes one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aedes.session import ensure_checkpoint_dir
from aedes.sources.schemas import STORED_TABLES, stored_schema

_VERSION_PREFIX = "v="

# Tables that grow with time are partitioned by the day of this column, so an
# upsert rewrites only the days its batch touches.
DAY_PARTITIONED = {"weather_realtime": "recorded_at", "weather_history": "record_date"}


def by_day(df: DataFrame) -> DataFrame:
    """The rows of a ``day`` side by side, so that a write gives each day a few files and not one from every task."""
    return df.hint("rebalance", "day")


def constraint_violations(df: DataFrame, table: str) -> DataFrame:
    """``df`` plus ``violations``: every NOT NULL, length or numeric-range rule of ``table`` a row breaks.

    Names are ``<column>_null``, ``<column>_too_long`` and ``<column>_out_of_range``
    (a value that does not fit the column's decimal type).
    """
    from pyspark.sql.types import DecimalType

    checks = []
    for c in STORED_TABLES[table]:
        col = F.col(c.name)
        if not c.nullable:
            checks.append(F.when(col.isNull(), F.lit(f"{c.name}_null")))
        if c.max_length is not None:
            checks.append(F.when(F.char_length(col.cast("string")) > c.max_length, F.lit(f"{c.name}_too_long")))
        if isinstance(c.dtype, DecimalType):
            fits = col.try_cast(c.dtype).isNotNull()
            checks.append(F.when(col.isNotNull() & ~fits, F.lit(f"{c.name}_out_of_range")))
    return df.withColumn("violations", F.array_compact(F.array(*checks)))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "aedes-store") -> "TableStore":
        """A fresh store for one run, inside the session's shared checkpoint folder."""
        base = ensure_checkpoint_dir(spark).rstrip("/")
        return cls(spark, f"{base}/{name}/{uuid.uuid4().hex}")

    # --------------------------------------------------------------- files
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # ------------------------------------------------------------ versions
    def _committed_versions(self, table: str) -> list[int]:
        out = []
        for name in self._children(self.path(table)):
            if name.startswith(_VERSION_PREFIX) and self.exists(self.path(table, name, "_SUCCESS")):
                out.append(int(name[len(_VERSION_PREFIX):]))
        return sorted(out)

    def _next_version_path(self, table: str) -> str:
        versions = [int(n[len(_VERSION_PREFIX):]) for n in self._children(self.path(table)) if n.startswith(_VERSION_PREFIX)]
        nxt = (max(versions) + 1) if versions else 1
        return self.path(table, f"{_VERSION_PREFIX}{nxt:06d}")

    def _append_path(self, table: str, versions: list[int] | None = None) -> str:
        """Appends belong to the newest version, so a reset or replace starts a fresh append folder."""
        versions = self._committed_versions(table) if versions is None else versions
        return self.path(table, f"append_{_VERSION_PREFIX}{(versions[-1] if versions else 0):06d}")

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], stored_schema(table))

    def _current_path(self, table: str) -> str | None:
        versions = self._committed_versions(table)
        return self.path(table, f"{_VERSION_PREFIX}{versions[-1]:06d}") if versions else None

    def _read_folder(self, table: str, path: str) -> DataFrame:
        cols = [c.name for c in STORED_TABLES[table]]
        return self.spark.read.schema(stored_schema(table)).parquet(path).select(*cols)

    def read(self, table: str) -> DataFrame:
        """Newest committed version plus appended files; a typed empty frame if the table is absent."""
        schema = stored_schema(table)
        versions = self._committed_versions(table)
        parts = []
        if versions:
            parts.append(self._read_folder(table, self.path(table, f"{_VERSION_PREFIX}{versions[-1]:06d}")))
        appended = self._append_path(table, versions)
        if self.exists(f"{appended}/_SUCCESS"):
            parts.append(self.spark.read.schema(schema).parquet(appended))
        if not parts:
            return self.empty(table)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in STORED_TABLES[table]])

    def _with_day(self, table: str, df: DataFrame) -> DataFrame:
        return self._conform(table, df).withColumn("day", F.to_date(F.col(DAY_PARTITIONED[table])))

    def write_version(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and return it read back."""
        path = self._next_version_path(table)
        if table in DAY_PARTITIONED:
            by_day(self._with_day(table, df)).write.mode("errorifexists").partitionBy("day").parquet(path)
        else:
            self._conform(table, df).write.mode("errorifexists").parquet(path)
        return self._read_folder(table, path)

    # ------------------------------------------------------- day partitions
    def read_days(self, table: str, days: DataFrame) -> DataFrame:
        """Current rows of a day-partitioned table in the given days (``days`` has a ``day`` column)."""
        path = self._current_path(table)
        if path is None:
            return self.empty(table)
        cols = [c.name for c in STORED_TABLES[table]]
        rows = self.spark.read.schema(stored_schema(table)).parquet(path)
        return rows.join(F.broadcast(days.select("day").distinct()), "day", "left_semi").select(*cols)

    def write_days(self, table: str, df: DataFrame) -> DataFrame:
        """Replace, in the current version, exactly the day partitions ``df`` has rows for.

        The rows are checkpointed first, so the write never reads the
        partitions it replaces; untouched days are not rewritten.
        """
        from aedes.session import materialize

        path = self._current_path(table)
        if path is None:
            return self.write_version(table, df)
        rows = materialize(self._with_day(table, df))
        by_day(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        return self.read(table)

    # -------------------------------------------------------------- writes
    def append(self, table: str, df: DataFrame) -> int:
        """Append rows without deduplication; returns how many were written."""
        obs = Observation(f"append_{table}_{uuid.uuid4().hex[:8]}")
        self._conform(table, df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            self._append_path(table)
        )
        return int(obs.get.get("rows", 0))

    def upsert(self, table: str, batch: DataFrame, keys: list[str]) -> DataFrame:
        """Insert new keys and overwrite every other column of existing ones (batch is one row per key).

        Day-partitioned tables only read and rewrite the days the batch touches.
        """
        if table in DAY_PARTITIONED:
            days = self._with_day(table, batch).select("day").distinct()
            current = self.read_days(table, days)
            merged = current.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(self._conform(table, batch))
            return self.write_days(table, merged)
        current = self.read(table)
        merged = current.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(self._conform(table, batch))
        return self.write_version(table, merged)

    def replace(self, table: str, df: DataFrame) -> bool:
        """Replace the table with ``df``; an empty ``df`` leaves the old table and returns False."""
        if df.isEmpty():
            return False
        self.write_version(table, df)
        return True

    def reset(self, tables: list[str] | None = None) -> dict[str, DataFrame]:
        """Recreate tables empty with their declared schemas (a new, empty version each)."""
        out = {}
        for t in tables or list(STORED_TABLES):
            out[t] = self.write_version(t, self.empty(t))
        return out

    def write_batch(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` stored in a folder of its own and read back, for batches that several steps read."""
        path = self.path("_batches", name, uuid.uuid4().hex[:12])
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def quarantine(self, name: str, df: DataFrame) -> str:
        path = self.path("_quarantine", name)
        df.write.mode("append").parquet(path)
        return path

    def export_csv(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Headed, quoted CSV export that keeps surrounding white space."""
        path = self.path("_exports", name, uuid.uuid4().hex[:12])
        w = df.write.mode("errorifexists").option("header", True).option("escape", '"')
        w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.csv(path)
        return path

    def read_csv_text(self, path: str, columns: list[str]) -> DataFrame:
        """Read a headed CSV export back with every column as a string."""
        from pyspark.sql.types import StringType, StructField, StructType

        schema = StructType([StructField(c, StringType()) for c in columns])
        return (
            self.spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )

    # ------------------------------------------------------ whole tables as CSV
    def export_table(self, table: str) -> str:
        """Write a stored table as headed CSV that ``read_export`` reads back unchanged.

        A null is written as ``\\N``; backslashes are doubled and carriage returns
        written as ``\\r``, so no text can be taken for a null or end a row.
        """
        text = lambda c: F.replace(F.replace(F.col(c).cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("\r"), F.lit("\\r"))
        rows = self.read(table)
        return self.export_csv(table, rows.select(*[F.coalesce(text(c), F.lit("\\N")).alias(c) for c in rows.columns]))

    def read_export(self, table: str, path: str) -> DataFrame:
        """An exported table with its declared columns and types; columns that the files lack are null."""
        files = self.spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\\N")
        found = files.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        plain = lambda c: F.array_join(F.transform(F.split(c, r"\\\\", -1), lambda t: F.replace(t, F.lit("\\r"), F.lit("\r"))), "\\")
        return found.select(*[(plain(c.name) if c.name in found.columns else F.lit(None)).cast(c.dtype).alias(c.name) for c in STORED_TABLES[table]])
