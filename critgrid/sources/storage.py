"""Partitioned Parquet tables in Spark's catalog, and one-partition overwrites.

Every layer of the scoring run is a Parquet table partitioned either by
snapshot period (``file_year, file_month``) or by run day (``execution_date``).
A stage replaces exactly its own output partition with a static
``INSERT OVERWRITE ... PARTITION (...) BY NAME``: other partitions are never
touched, an empty result still replaces (and keeps listing) the partition, and
columns land by name whatever their order in the frame.

Locations come from the caller. :func:`shared_scratch_dir` finds the shared
folder the cluster names in ``spark.checkpoint.dir``, which is where ad-hoc
runs keep their tables.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

PERIOD_COLUMNS = ("file_year", "file_month")
RUN_DATE_COLUMNS = ("execution_date",)


def quote(name: str) -> str:
    """Quote one identifier for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def shared_scratch_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by the cluster's executors.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of
    its own; a cluster without a configured folder is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="critgrid-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@dataclass(frozen=True)
class Warehouse:
    """Where the stored layers live: one catalog database over one folder."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return qualified(self.database, name)

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "critgrid") -> Warehouse:
        """A new, empty warehouse under the shared scratch folder."""
        tag = uuid.uuid4().hex[:12]
        root = shared_scratch_dir(spark)
        return cls(database=f"{prefix}_{tag}", location=f"{root}/{prefix}-{tag}")


def folder_exists(spark: SparkSession, location: str) -> bool:
    """Whether the folder exists on the file system that Spark finds it by, which need not be this machine's."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _ddl_type(dtype) -> str:
    return dtype.simpleString()


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_columns: tuple[str, ...],
    location: str,
) -> None:
    """Create the database and an external partitioned Parquet table if absent.

    ``table`` is ``database.name`` already quoted. The data columns come from
    ``schema`` in order, followed by the partition columns. When the folder
    already holds partitions (a table created by an earlier session), they are
    registered again.
    """
    database = table.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(table.replace("`", "")):
        return
    fields = {f.name: f for f in schema.fields}
    cols = [f"{quote(f.name)} {_ddl_type(f.dataType)}" for f in schema.fields if f.name not in partition_columns]
    for p in partition_columns:
        cols.append(f"{quote(p)} {_ddl_type(fields[p].dataType)}")
    location_literal = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet "
        f"PARTITIONED BY ({', '.join(quote(p) for p in partition_columns)}) "
        f"LOCATION '{location_literal}'"
    )
    if folder_exists(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def _literal(value) -> str:
    if isinstance(value, bool):
        raise TypeError("partition values are ints or dates")
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    raise TypeError(f"unsupported partition value {value!r}")


def partition_clause(spec: dict) -> str:
    """Render a static partition spec from ``int`` and ``date`` values only."""
    return ", ".join(f"{quote(k)} = {_literal(v)}" for k, v in spec.items())


def overwrite_partition(df: DataFrame, table: str, spec: dict, location: str) -> None:
    """Replace one partition of ``table`` with the rows of ``df``.

    The table is created from ``df``'s schema if absent. Partition columns in
    ``df`` are ignored; their values come from ``spec``. Columns are matched
    by name.
    """
    spark = df.sparkSession
    data = df.drop(*spec.keys())
    schema = StructType(list(data.schema.fields))
    for key, value in spec.items():
        schema = schema.add(key, DateType() if isinstance(value, dt.date) else IntegerType())
    ensure_table(spark, table, schema, tuple(spec.keys()), location)
    cols = ", ".join(quote(c) for c in data.columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_clause(spec)}) BY NAME "
        f"SELECT {cols} FROM {{frame}}",
        frame=data,
    )


def overwrite_periods(rows: DataFrame, table: str, periods: Iterable[tuple[int, int]], location: str) -> None:
    """Replace exactly ``periods`` of ``table`` with ``rows``, which carry their ``file_year`` and ``file_month``.

    One job writes all periods; those without rows become empty partitions.
    The table is created if absent. Columns are matched by name, whatever
    their case: new ones are added to the table, and those that the rows lack are NULL.
    """
    spark = rows.sparkSession
    ensure_table(spark, table, rows.schema, PERIOD_COLUMNS, location)
    known = {name.lower() for name in spark.table(table).columns}
    new = [f"{quote(f.name)} {_ddl_type(f.dataType)}" for f in rows.schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    given = {name.lower() for name in rows.columns}
    stored = [F.col(quote(f.name)) if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields]
    seen = Observation()
    # Replace only the periods that receive rows. Set on the table, not the
    # session, so concurrent writes in the same session keep their own mode.
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({', '.join(map(quote, PERIOD_COLUMNS))}) SELECT * FROM {{frame}}",
        frame=rows.select(*stored).observe(seen, F.collect_set(F.struct(*PERIOD_COLUMNS)).alias("periods")),
    )
    written = {tuple(period) for period in seen.get.get("periods") or []}
    for year, month in sorted({(int(year), int(month)) for year, month in periods} - written):
        overwrite_partition(rows.drop(*PERIOD_COLUMNS).limit(0), table, {"file_year": year, "file_month": month}, location)


def _partition_folder(location: str, spec: dict) -> str:
    parts = []
    for k, v in spec.items():
        parts.append(f"{k}={v.isoformat() if isinstance(v, dt.date) else int(v)}")
    return location.rstrip("/") + "/" + "/".join(parts)


def add_version_partition(df: DataFrame, table: str, spec: dict, location: str) -> None:
    """Write ``df`` as a new partition of ``table`` that may read other partitions of it.

    Used for versioned tables where each version is derived from the previous
    one: the rows are written to the partition's own folder (replacing any
    leftover of an interrupted attempt) and the partition is then registered.
    """
    spark = df.sparkSession
    data = df.drop(*spec.keys())
    schema = StructType(list(data.schema.fields))
    for key, value in spec.items():
        schema = schema.add(key, DateType() if isinstance(value, dt.date) else IntegerType())
    ensure_table(spark, table, schema, tuple(spec.keys()), location)
    data.write.mode("overwrite").parquet(_partition_folder(location, spec))
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition_clause(spec)})")
    spark.catalog.refreshTable(table.replace("`", ""))


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's partition specs from catalog metadata, without scanning data."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def read_partition(spark: SparkSession, table: str, spec: dict) -> DataFrame:
    """Rows of one partition; the equality filters prune to that folder."""
    df = spark.table(table)
    cond = None
    for k, v in spec.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return df.where(cond)
