"""A folder of versioned Parquet tables with atomic multi-table commits.

Each write puts every table of the commit in a new version folder; only then
is one row per table appended to the commit log, in a single Spark write.
A commit either replaces a table or appends rows to it; a table reads as its
last replacing version plus the appends committed after it.
Readers resolve a table through the log, so they never see a partly written
version, and a stopped run leaves only unreferenced folders behind.  Old
versions stay on disk for readers still using them.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = ("version string, table_name string, row_count bigint, committed_at bigint, "
                 "schema_json string, mode string, tag string")
APPEND = "append"
#: Marks text columns that folders are named for.  Spark reads a folder without a label as
#: null, so labels are stored behind a "_", which keeps empty and missing ones apart.
LABEL = "folder_label"


def _mark_labels(schema: T.StructType, partition_by: list[str]) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, f.dataType, f.nullable, f.metadata | {LABEL: True})
        if f.name in partition_by and isinstance(f.dataType, T.StringType) else f for f in schema])


def _read_labels(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Stored columns in their written order, with the labels of folders as they were."""
    return stored.select(*[
        F.expr(f"substring(`{f.name}`, 2)").alias(f.name, metadata={}) if LABEL in f.metadata
        else F.col(f"`{f.name}`") for f in schema])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict = {}

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def _versions(self, name: str) -> list:
        """Commit rows making up the table now: its last full version and later appends."""
        log = self._log()
        if log is None:
            return []
        rows = (log.where(F.col("table_name") == name)
                .orderBy(F.col("committed_at"), F.col("version")).collect())
        starts = [i for i, r in enumerate(rows) if r.mode != APPEND]
        return rows[starts[-1]:] if starts else rows

    def current_version(self, name: str) -> str | None:
        rows = self._versions(name)
        return rows[-1].version if rows else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        """The published rows of a table, columns in their written order."""
        rows = self._versions(name)
        if not rows:
            raise KeyError(f"table {name} has no committed version in {self.root}")
        reader = self.spark.read
        if len(rows) > 1:  # folders of appended versions may be split further
            reader = reader.option("basePath", f"{self.root}/{name}")
        row = rows[-1]
        schema = T.StructType.fromJson(json.loads(row.schema_json)) if row.schema_json else None
        if schema is not None:
            # Declared types: partition folder names are not re-inferred (a label like
            # "1990" stays text).
            reader = reader.schema(schema)
        df = reader.parquet(*[self.table_path(name, r.version) for r in rows])
        return _read_labels(df, schema) if schema is not None else df

    def stage(self, name: str, df: DataFrame, version: str, partition_by=None) -> DataFrame:
        """Write one table of an open commit and return it read back from storage.

        ``partition_by`` lays the table out in one folder per key value, so
        readers filtering on that key scan only the matching folders.
        """
        path = self.table_path(name, version)
        schema = df.schema
        if partition_by:
            # Adaptive rebalancing by the folder key: few files per folder, and a hot key
            # is split over several tasks instead of landing in one.
            df = df.hint("rebalance", *partition_by)
            schema = _mark_labels(schema, partition_by)
            df = df.withColumns({f.name: F.concat(F.lit("_"), f"`{f.name}`") for f in schema if LABEL in f.metadata})
        # A new version folder never exists yet; refusing an existing path means a
        # store never deletes anything.
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._schemas[(name, version)] = schema
        return _read_labels(self.spark.read.schema(schema).parquet(path), schema)

    def _schema_json(self, name: str, version: str) -> str | None:
        schema = self._schemas.get((name, version))
        return schema.json() if schema is not None else None

    def has_tag(self, tag: str) -> bool:
        """Whether a commit carrying ``tag`` was published (for idempotent replays)."""
        log = self._log()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def commit(self, version: str, names, appended=(), tag: str | None = None) -> DataFrame:
        """Publish staged tables together; returns (table_name, row_count).

        Tables named in ``appended`` add their staged rows to the published
        ones; the others replace them.  ``tag`` marks the commit so a replayed
        step can see that it was already published.
        """
        now = time.time_ns()
        names = list(names)
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            counts = list(pool.map(
                lambda n: self.spark.read.parquet(self.table_path(n, version)).count(), names))
        rows = [(version, n, c, now, self._schema_json(n, version), APPEND if n in appended else None,
                 tag) for n, c in zip(names, counts)]
        log = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.log_path)
        return log.select("table_name", "row_count")

    def write(self, tables: dict, partition_by: dict | None = None) -> DataFrame:
        """Stage and commit several tables as one new version.

        ``partition_by`` maps table names to the columns their folders split on.
        """
        version = new_version()
        for name, df in tables.items():
            self.stage(name, df, version, (partition_by or {}).get(name))
        return self.commit(version, list(tables))


def new_version() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
