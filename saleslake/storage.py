"""Where the layers live and how their tables are replaced.

Plain Parquet has no transactions, so the two kinds of replacement are built
from operations that are atomic on Hadoop-compatible file systems:

* **Partitioned tables** (bronze, quarantine, audit): one write with dynamic
  partition overwrite.  Spark stages the job's files and swaps in only the
  partitions the job produced; every other partition stays untouched, and a
  job that fails before its commit changes nothing.
* **Snapshot tables** (silver, gold): each replacement is written to a new
  immutable folder ``<table>/_v/<version>``; when the write has committed, an
  empty marker ``<table>/_commits/<version>`` is created.  Readers take the
  newest marked version, so they see either the old or the new table in full,
  never a partial one.  Older versions are left in place for a retention job.
* **Tables in parts** (silver kept by upserts): a snapshot table whose versions
  hold only the parts that a write replaced.  A manifest beside each version
  names the version that every part's current files lie in, so a small change
  rewrites little and readers still see all of it or nothing.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAKE_CONF = "spark.saleslake.lake"
# Set when the lake is a scratch folder made for a local session without one.
SCRATCH_CONF = "spark.saleslake.lake.scratch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (atomic: it either exists or not)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="saleslake-ckpt-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used for small aggregated tables that later steps read several times
    (ranks, shares, tiers), so the large input is scanned once; the files
    survive the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Write ``df`` once into the shared checkpoint folder for several reads, and delete the files afterwards.

    For large tables that are costly to compute; what is read from it must be
    written before the block ends.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/for-now-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path, fs = _fs(spark, folder)
        fs.delete(path, True)


def new_version() -> str:
    """A sortable, unique version name: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lake:
    """Root folder of the three layers and the job bookkeeping beside them."""

    root: str

    @staticmethod
    def from_session(spark: SparkSession) -> "Lake":
        """The lake named by ``spark.saleslake.lake``, else one beside the checkpoints.

        A local session with neither setting gets a scratch lake of its own.
        """
        root = spark.conf.get(LAKE_CONF, None)
        if not root:
            ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            if ckpt:
                root = ckpt.rstrip("/") + "/saleslake-lake"
            elif _is_local(spark):
                root = tempfile.mkdtemp(prefix="saleslake-lake-")
            else:
                raise RuntimeError(f"set {LAKE_CONF} to the lake's shared folder")
            spark.conf.set(LAKE_CONF, root)
            spark.conf.set(SCRATCH_CONF, "true")
        return Lake(root)

    @staticmethod
    def fresh(spark: SparkSession, name: str = "run") -> "Lake":
        """A new, empty lake in a folder of its own under the session's lake."""
        base = Lake.from_session(spark).root
        return Lake(f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze", "sales")

    @property
    def silver(self) -> str:
        return self.path("silver", "sales")

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def audit(self, name: str) -> str:
        return self.path("audit", name)

    def state(self, name: str) -> str:
        return self.path("_state", name)


def create_layers(spark: SparkSession, lake: Lake) -> None:
    """Create the bronze, silver and gold folders and the bronze table if absent."""
    for layer in ("bronze", "silver", "gold"):
        p, fs = _fs(spark, f"{lake.root.rstrip('/')}/{layer}")
        fs.mkdirs(p)
    if not path_exists(spark, lake.bronze):
        from saleslake.schema import BRONZE_SCHEMA

        empty = spark.createDataFrame([], BRONZE_SCHEMA)
        empty.write.mode("append").partitionBy("partition_date").parquet(lake.bronze)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df``; all others stay unchanged."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def clear_partitions(df: DataFrame, path: str, partition_col: str, values: list[str]) -> None:
    """Replace those of the given partitions that exist by empty ones with the columns of ``df``."""
    stored = set(list_names(df.sparkSession, path))
    for value in values:
        if f"{partition_col}={value}" in stored:
            df.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet table; an absent table, or one without any rows yet, reads as empty with ``schema``."""
    if all(name.startswith(("_", ".")) for name in list_names(spark, path)):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", path).parquet(path)
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as a new, not yet visible version of a snapshot table."""
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{table}/_v/{version}")
    return version


def commit_versions(spark: SparkSession, versions: dict[str, str]) -> None:
    """Make written versions current: one marker per table, created last."""
    for table, version in versions.items():
        touch(spark, f"{table}/_commits/{version}")


def publish(df: DataFrame, table: str) -> str:
    """Replace a snapshot table in full; returns the folder of the new version."""
    spark = df.sparkSession
    version = write_version(df, table)
    commit_versions(spark, {table: version})
    return f"{table}/_v/{version}"


def current_version(spark: SparkSession, table: str) -> str | None:
    names = list_names(spark, f"{table}/_commits")
    return names[-1] if names else None


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a snapshot table; empty with ``schema`` if none exists."""
    version = current_version(spark, table)
    if version is None:
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/_v/{version}")


def current_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """For each part of a table in parts, the version that holds its current files."""
    version = current_version(spark, table)
    if version is None:
        return {}
    rows = spark.read.schema("part string, version string").parquet(f"{table}/_parts/{version}").collect()
    return {r["part"]: r["version"] for r in rows}


def replace_parts(df: DataFrame, table: str, parts: list[str]) -> None:
    """Replace the named ``parts`` of a table by the rows of ``df``, whose column ``part`` tells where each belongs.

    A named part without rows disappears.  All other parts keep their files.
    """
    spark, version = df.sparkSession, new_version()
    kept = {p: v for p, v in current_parts(spark, table).items() if p not in parts}
    folder = f"{table}/_v/{version}"
    df.write.mode("errorifexists").partitionBy("part").parquet(folder)
    written = [n.removeprefix("part=") for n in list_names(spark, folder) if n.startswith("part=")]
    manifest = spark.createDataFrame([*kept.items(), *((p, version) for p in written)], "part string, version string")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{table}/_parts/{version}")
    commit_versions(spark, {table: version})


def read_parts(spark: SparkSession, table: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
    """The current rows of a table in parts, or of the named ``parts`` only; empty if there are none."""
    current = current_parts(spark, table)
    folders = [f"{table}/_v/{v}/part={p}" for p, v in sorted(current.items()) if parts is None or p in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    return path[len("file:") :] if path.startswith("file:") else path



def register_catalog(spark: SparkSession, lake: Lake, prefix: str = "") -> list[str]:
    """Expose the lake's current tables in the catalog as ``bronze.sales``, ``silver.sales`` and ``gold.<name>``.

    Snapshot tables point at their current version; a table that already
    exists is repointed with ``ALTER TABLE ... SET LOCATION``, one metadata
    change, so SQL readers switch from the old version to the new one at
    once.  Bronze is a partitioned table whose new days are picked up with
    ``RECOVER PARTITIONS``.  ``prefix`` is put before the three database
    names when several lakes share a catalog.  Returns the table names.
    """
    names: list[str] = []

    def point(qualified: str, folder: str) -> None:
        if spark.catalog.tableExists(qualified):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
        names.append(qualified)

    for layer in ("bronze", "silver", "gold"):
        location = f"{lake.root.rstrip('/')}/_catalog/{prefix}{layer}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{location}'")
    if path_exists(spark, lake.bronze):
        table = f"{prefix}bronze.sales"
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{lake.bronze}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        names.append(table)
    silver = current_version(spark, lake.silver)
    if silver:
        point(f"{prefix}silver.sales", f"{lake.silver}/_v/{silver}")
    for name in list_names(spark, f"{lake.root.rstrip('/')}/gold"):
        version = current_version(spark, lake.gold(name))
        if version:
            point(f"{prefix}gold.{name}", f"{lake.gold(name)}/_v/{version}")
    return names
