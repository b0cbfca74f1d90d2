"""Forecasts of customers served, for capacity planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.functions.values import read_whole, trimmed
from critgrid.operators.snapshots import newest_period
from critgrid.sources import tables


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month


def monthly_totals(counts: DataFrame) -> DataFrame:
    """Customers of each substation and period: the greatest count of each asset there, summed.

    Substations and assets are compared without surrounding white space and
    in upper case. Rows without either, or without a whole number, don't count.
    """
    substation, asset = (F.nullif(F.upper(trimmed(name)), F.lit("")).alias(name) for name in ("substation", "equip"))
    read = counts.select(substation, asset, "file_year", "file_month", read_whole("sum_of_customers", "bigint").alias("customers"))
    of_assets = read.dropna().groupBy("substation", "file_year", "file_month", "equip").agg(F.max("customers").alias("customers"))
    return of_assets.groupBy("substation", "file_year", "file_month").agg(F.sum("customers").alias("customers"))


def forecast_growth(counts: DataFrame, months: int = 12) -> DataFrame:
    """Customers of each substation in the ``months`` months after the newest period, on the least-squares line through its past totals.

    Periods without a count are no points of the line; substations with fewer than two
    points have no forecast. A line below zero gives 0.
    """
    newest = newest_period(counts)
    last = newest[0] * 12 + newest[1] if newest else 0
    # Months are counted from the newest period, which keeps the sums of the line small.
    points = monthly_totals(counts).withColumn("x", (_month_number(F.col("file_year"), F.col("file_month")) - last).cast("double"))
    lines = points.groupBy("substation").agg(
        F.count("*").alias("points"), F.regr_slope("customers", "x").alias("slope"), F.avg("customers").alias("mean"), F.avg("x").alias("middle")
    )
    ahead = lines.where("points >= 2").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    number = F.col("ahead") + (last - 1)
    value = F.col("mean") + F.col("slope") * (F.col("ahead") - F.col("middle"))
    return ahead.select("substation", F.floor(number / 12).cast("int").alias("file_year"), (number % 12 + 1).cast("int").alias("file_month"), F.greatest(value, F.lit(0.0)).alias("customers"))


def customer_growth_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`forecast_growth` of the customer counts for the next twelve months."""
    return forecast_growth(tables.read_table(spark, source_dir, tables.CUSTOMER_COUNT))


# ---------------------------------------------------------------------------
# The same result as a DuckDB statement.

CUSTOMER_GROWTH_FORECAST_SQL = r"""
WITH t AS (
  SELECT nullif(upper(trim(substation, e' \t\n\x0b\x0c\r')), '') AS substation, nullif(upper(trim(equip, e' \t\n\x0b\x0c\r')), '') AS equip,
         file_year * 12 + file_month AS m, trim(sum_of_customers, e' \t\n\x0b\x0c\r') AS n
  FROM customer_count),
a AS (SELECT substation, m, equip, max(TRY_CAST(TRY_CAST(n AS DECIMAL(38, 9)) AS BIGINT)) AS customers
      FROM t WHERE substation IS NOT NULL AND equip IS NOT NULL AND regexp_full_match(n, '[+-]?([0-9]+([.]0*)?|[.]0+)') GROUP BY ALL),
s AS (SELECT substation, m, sum(customers) AS customers FROM a GROUP BY ALL),
newest AS (SELECT max(m) AS last FROM t),
lines AS (SELECT substation, regr_slope(customers, m - last) AS slope, regr_intercept(customers, m - last) AS start
          FROM s, newest GROUP BY substation HAVING count(*) >= 2)
SELECT substation, CAST((last + k - 1) // 12 AS INTEGER) AS file_year, CAST((last + k - 1) % 12 + 1 AS INTEGER) AS file_month,
       greatest(start + slope * k, 0) AS customers
FROM lines, newest, range(1, 13) r(k)
"""
