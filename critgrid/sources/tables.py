"""Readers for the input tables.

Inputs are Parquet tables named after the dataset (``customer_count``,
``load_serving_regulatory_compliance``, ``dim_characteristics_l1``,
``fact_characteristics_l2``, ``landing_files``, ``partition_listing``), stored
as ``<source_dir>/<name>.parquet``. Reads are lazy; callers select the columns
they need so that only those reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_COUNT = "customer_count"
LOAD_SERVING = "load_serving_regulatory_compliance"
REGISTER = "dim_characteristics_l1"
RATINGS = "fact_characteristics_l2"
LANDING_FILES = "landing_files"
PARTITION_LISTING = "partition_listing"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    return spark.read.parquet(table_path(source_dir, name))


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a catalog table by ``database.table``."""
    return spark.table(qualified_name)
