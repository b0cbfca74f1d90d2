"""Running totals kept up to date as rows stream in.

Totals are grouped aggregates whose state lives in the query's checkpoint.
There is no watermark: groups are few (a period and a substation, or a
folder and a day), and late rows must still update their group. Each batch
writes the complete totals as a new version, a partition of the totals table
that is listed only once it is complete, so readers always find whole totals.
A batch replayed after a failure writes its version again, and a restart
continues from the checkpointed state without counting any row twice.
Earlier versions stay; drop their partitions when nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from critgrid.functions.values import read_whole, utc_date
from critgrid.sources import tables
from critgrid.sources.storage import Warehouse, add_version_partition, ensure_table, list_partitions, read_partition
from critgrid.streaming.landing import CUSTOMER_COUNT_SCHEMA, arriving_rows

#: Partition column of the totals tables: the batch that wrote them.
VERSION = "version"

LANDING_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("folder", StringType()),
        StructField("name", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("is_dir", BooleanType()),
    ]
)


def keep_totals(totals: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Run a streaming aggregate until the available input is processed; return the newest stored totals.

    They are kept in the warehouse's table ``name``. Without any input so far
    the table is empty.
    """
    spark, table, location = totals.sparkSession, warehouse.table(name), warehouse.path(name)

    def store(batch: DataFrame, batch_id: int) -> None:
        add_version_partition(batch, table, {VERSION: batch_id}, location)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    ensure_table(spark, table, StructType([*totals.schema.fields, StructField(VERSION, IntegerType())]), (VERSION,), location)
    spark.catalog.refreshTable(table.replace("`", ""))
    versions = [int(row[0].partition("=")[2]) for row in list_partitions(spark, table).collect()]
    return read_partition(spark, table, {VERSION: max(versions, default=-1)}).drop(VERSION)


def customer_totals_stream(rows: DataFrame) -> DataFrame:
    """Rows and customers per period and substation over a stream of customer-count rows."""
    return rows.groupBy("file_year", "file_month", "substation").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(read_whole("sum_of_customers", "bigint")).alias("customers"),
    )


def file_arrivals_stream(entries: DataFrame) -> DataFrame:
    """Files, empty files and bytes per folder and day over a stream of listing entries."""
    files = entries.where(~F.col("is_dir"))
    return files.groupBy("folder", utc_date("modified_at", "timestamp_ntz").alias("file_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("bytes"),
    )


def stream_customer_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per-month, per-substation customer totals kept up to date as rows stream in."""
    wh = warehouse or Warehouse.fresh(spark, prefix="stream")
    rows = arriving_rows(spark, source_dir, CUSTOMER_COUNT_SCHEMA, f"{tables.CUSTOMER_COUNT}.parquet", files_per_batch)
    return keep_totals(customer_totals_stream(rows), wh, "customer_totals").select("file_year", "file_month", "substation", "row_count", "customers")


def stream_file_arrivals(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Files and bytes per landing folder and day, kept up to date as listing entries stream in."""
    wh = warehouse or Warehouse.fresh(spark, prefix="stream")
    entries = arriving_rows(spark, source_dir, LANDING_FILES_SCHEMA, f"{tables.LANDING_FILES}.parquet", files_per_batch)
    return keep_totals(file_arrivals_stream(entries), wh, "file_arrivals").select("folder", "file_day", "files", "empty_files", "bytes")


# ---------------------------------------------------------------------------
# The same results as DuckDB statements: the final totals equal batch totals over the whole table.

STREAM_CUSTOMER_TOTALS_SQL = """
SELECT file_year, file_month, substation, count(*) AS row_count,
       sum(CASE WHEN regexp_matches(trim(sum_of_customers, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\\.0*)?$')
                THEN TRY_CAST(regexp_extract(trim(sum_of_customers, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)', 1) AS BIGINT) END) AS customers
FROM customer_count GROUP BY ALL
"""

STREAM_FILE_ARRIVALS_SQL = """
SELECT folder, CAST(modified_at AS DATE) AS file_day, count(*) AS files,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files, sum(size_bytes) AS bytes
FROM landing_files WHERE NOT is_dir GROUP BY 1, 2
"""
