"""Continuous landing of raw rows with Structured Streaming.

Rows arrive as Parquet files in a folder. The stream reads them with a
declared schema (no inference), and appends them to a raw table partitioned
by period with Spark's file sink. The sink's commit log and the query's
checkpoint together make the landing exactly once: a restart resumes after
the last committed batch, and a batch that was cut off is written again
without duplicates. Late rows for old periods are simply appended to their
period; nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, IntegerType

from critgrid.sources import tables
from critgrid.sources.storage import Warehouse

CUSTOMER_COUNT_SCHEMA = StructType(
    [
        StructField("substation", StringType()),
        StructField("equip", StringType()),
        StructField("asset_dx", StringType()),
        StructField("primary_voltage", StringType()),
        StructField("secondary_voltage", StringType()),
        StructField("sum_of_customers", StringType()),
        StructField("file_year", IntegerType()),
        StructField("file_month", IntegerType()),
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)


def arriving_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``."""
    # A stream's path must be a folder unless it is a pattern; a pattern matches a table stored as one file or as a folder of part files.
    pattern = file_glob if set(file_glob) & set("*?[{") else f"{file_glob[:-1]}[{file_glob[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def land_stream(rows: DataFrame, output: str, checkpoint: str, partition_by=("file_year", "file_month")) -> None:
    """Append a stream to a partitioned Parquet table until the available input is processed."""
    query = (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def stream_land_customer_count(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land customer-count rows as they arrive, exactly once; return the landed table."""
    wh = warehouse or Warehouse.fresh(spark, prefix="stream")
    rows = arriving_rows(spark, source_dir, CUSTOMER_COUNT_SCHEMA, f"{tables.CUSTOMER_COUNT}.parquet", files_per_batch)
    output = wh.path("raw_customer_count")
    land_stream(rows, output, wh.path("checkpoints/raw_customer_count"))
    landed = spark.read.schema(CUSTOMER_COUNT_SCHEMA).parquet(output)
    return landed.select(*[f.name for f in CUSTOMER_COUNT_SCHEMA.fields])


# The same result as a DuckDB statement: the landed table holds every input row once.
STREAM_LAND_CUSTOMER_COUNT_SQL = "SELECT * FROM customer_count"
