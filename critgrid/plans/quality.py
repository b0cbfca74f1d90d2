"""Data-quality reports on the scoring inputs.

They find what silently changes scores: unreadable values, wrong or
conflicting tier markers, repeated keys that multiply join rows, ids that
miss the register because of case or padding, late files the run never
reads, and labels that disagree between sources. Every report is a grouped
aggregate, an anti/semi join or a projection; duplicated work is removed
with partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from critgrid.functions.scoring import tier_flags, valid_flag_count
from critgrid.functions.values import is_unreadable, is_whole_text, read_whole, trimmed
from critgrid.operators.snapshots import newest_periods, rows_of_period
from critgrid.sources import tables
from critgrid.sources.storage import Warehouse

PERIOD = ["file_year", "file_month"]
SNAPSHOT_TABLES = (tables.CUSTOMER_COUNT, tables.LOAD_SERVING, tables.REGISTER, tables.RATINGS)
RATING_COLUMNS = ("system_restoration", "reputation", "safety", "environmental", "financial")

# Columns checked for unreadable numbers: (table, column, must be whole).
NUMERIC_TEXT_COLUMNS = (
    (tables.CUSTOMER_COUNT, "primary_voltage", False),
    (tables.CUSTOMER_COUNT, "secondary_voltage", False),
    (tables.CUSTOMER_COUNT, "sum_of_customers", True),
    (tables.LOAD_SERVING, "high_side_voltage", False),
    (tables.LOAD_SERVING, "base_nameplate_kva", False),
    (tables.LOAD_SERVING, "const_yr", True),
    *[(tables.LOAD_SERVING, c, True) for c, _ in tier_flags("load_serving")],
    *[(tables.LOAD_SERVING, c, True) for c, _ in tier_flags("regulatory_compliance")],
)


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, source_dir, name)


def _newest(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Rows of each table's newest period; the periods are found by one job."""
    frames = {name: _read(spark, source_dir, name) for name in names}
    found = newest_periods(frames)
    out = []
    for name in names:
        period = found[name][0]
        if period is None:
            raise LookupError(f"{name} has no snapshot period")
        out.append(rows_of_period(frames[name], period))
    return out


def _keys(df: DataFrame, flag: str) -> DataFrame:
    return df.where(F.col("equip").isNotNull()).select("equip").distinct().withColumn(flag, F.lit(True))


def codes(*checks: tuple[Column, str]) -> Column:
    """Array of the codes whose condition is true, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


# --- coverage and registration -----------------------------------------------


def asset_input_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each registered asset, which scoring inputs hold it in their newest snapshots."""
    reg, counts, flags, ratings = _newest(spark, source_dir, tables.REGISTER, tables.CUSTOMER_COUNT, tables.LOAD_SERVING, tables.RATINGS)
    out = reg.select("equip", "substation").distinct()
    for rows, flag in ((counts, "has_customer_count"), (flags, "has_load_serving"), (ratings, "has_ratings")):
        out = out.join(_keys(rows, flag), "equip", "left")
    return out.select(
        "equip",
        "substation",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_customer_count", "has_load_serving", "has_ratings")],
    )


def unregistered_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets in the newest count, flag or rating snapshot but missing from the newest register."""
    reg, counts, flags, ratings = _newest(spark, source_dir, tables.REGISTER, tables.CUSTOMER_COUNT, tables.LOAD_SERVING, tables.RATINGS)
    found = None
    for rows, flag in ((counts, "in_customer_count"), (flags, "in_load_serving"), (ratings, "in_ratings")):
        keys = rows.where(F.col("equip").isNotNull()).select("equip").withColumn("source", F.lit(flag))
        found = keys if found is None else found.unionByName(keys)
    register = reg.select("equip")
    missing = found.join(register, "equip", "left_anti")
    return missing.groupBy("equip").agg(
        *[F.bool_or(F.col("source") == F.lit(f)).alias(f) for f in ("in_customer_count", "in_load_serving", "in_ratings")]
    )


def key_text_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw asset ids that miss the register only by letter case or surrounding spaces."""
    reg, counts, flags = _newest(spark, source_dir, tables.REGISTER, tables.CUSTOMER_COUNT, tables.LOAD_SERVING)
    register = reg.select(F.col("equip").alias("register_equip")).distinct()
    reg_norm = register.withColumn("norm", F.upper(trimmed("register_equip")))
    parts = []
    for name, rows in ((tables.CUSTOMER_COUNT, counts), (tables.LOAD_SERVING, flags)):
        ids = rows.where(F.col("equip").isNotNull()).select("equip").distinct()
        unmatched = ids.join(register, ids["equip"] == register["register_equip"], "left_anti")
        matched = unmatched.withColumn("norm", F.upper(trimmed("equip"))).join(reg_norm, "norm", "inner")
        parts.append(matched.select(F.lit(name).alias("table_name"), "equip", "register_equip"))
    return parts[0].unionByName(parts[1])


def serial_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets whose serial in the newest flag export disagrees with the register."""
    reg, ls = _newest(spark, source_dir, tables.REGISTER, tables.LOAD_SERVING)
    register = reg.where(F.col("serial_num").isNotNull()).select(
        "equip", F.col("serial_num").alias("register_serial")
    ).distinct()
    flags = ls.where(
        F.col("equip").isNotNull() & F.col("serial_num").isNotNull()
    ).select("equip", F.col("serial_num").alias("load_serving_serial")).distinct()
    joined = register.join(flags, "equip", "inner")
    return joined.where(F.col("register_serial") != F.col("load_serving_serial")).select(
        "equip", "register_serial", "load_serving_serial"
    )


def substation_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered assets whose substation label differs between register, counts and flags.

    Labels are made distinct per asset and source first, so the combinations
    are bounded by the number of distinct labels, not rows.
    """
    reg, cc, ls = _newest(spark, source_dir, tables.REGISTER, tables.CUSTOMER_COUNT, tables.LOAD_SERVING)
    register = reg.select("equip", F.col("substation").alias("register_substation")).distinct()
    counts = cc.where(F.col("equip").isNotNull()).select(
        "equip", F.col("substation").alias("customer_substation")
    ).distinct()
    flags = ls.where(F.col("equip").isNotNull()).select(
        "equip", F.col("subst").alias("load_serving_substation")
    ).distinct()
    combos = register.join(counts, "equip", "left").join(flags, "equip", "left")
    r, c, s = F.col("register_substation"), F.col("customer_substation"), F.col("load_serving_substation")

    def differ(a: Column, b: Column) -> Column:
        return a.isNotNull() & b.isNotNull() & (a != b)

    return combos.where(differ(r, c) | differ(r, s) | differ(c, s)).select(
        "equip", "register_substation", "customer_substation", "load_serving_substation"
    )


# --- row validation -------------------------------------------------------------


def customer_count_reasons(raw: DataFrame) -> Column:
    """Failed checks of one raw customer-count row, in order, each once."""
    count = F.col("sum_of_customers")
    missing = count.isNull() | (trimmed(count) == F.lit(""))
    negative = is_whole_text(count) & trimmed(count).rlike("^-0*[1-9]")
    bad_volt = is_unreadable("primary_voltage", whole=False) | is_unreadable("secondary_voltage", whole=False)
    return codes(
        (F.col("equip").isNull(), "null_equip"),
        (missing, "missing_count"),
        (~missing & ~F.coalesce(is_whole_text(count), F.lit(False)), "bad_count"),
        (~missing & negative, "negative_count"),
        (bad_volt, "bad_voltage"),
    )


def check_customer_count(raw: DataFrame) -> DataFrame:
    """Every raw row with its failed checks in ``reasons`` (empty when clean)."""
    return raw.withColumn("reasons", customer_count_reasons(raw))


def validate_customer_count(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate every raw customer-count row: store clean rows and a quarantine with reasons.

    Clean rows go unchanged to ``customer_count_clean`` and failing rows with
    their reasons to ``customer_count_quarantine``, both partitioned by
    period; together they hold every input row once. Returns the stored
    quarantine.
    """
    wh = warehouse or Warehouse.fresh(spark)
    checked = check_customer_count(_read(spark, source_dir, tables.CUSTOMER_COUNT))
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.where(F.size("reasons") > 0)
    clean.write.mode("overwrite").partitionBy(*PERIOD).parquet(wh.path("customer_count_clean"))
    quarantine.write.mode("overwrite").partitionBy(*PERIOD).parquet(wh.path("customer_count_quarantine"))
    stored = spark.read.schema(checked.schema).parquet(wh.path("customer_count_quarantine"))
    return stored.select(*[c for c in checked.columns])


def flag_group_issues(group: str) -> Column:
    """Issues of one tier group of a raw flag row, in order."""
    flags = tier_flags(group)
    unreadable = F.lit(False)
    wrong = F.lit(False)
    for c, tier in flags:
        value = read_whole(c, "int")
        unreadable = unreadable | F.coalesce(is_unreadable(c, whole=True), F.lit(False))
        # A whole number too large to read is no tier's marker either.
        wrong = wrong | F.coalesce(is_whole_text(c) & ~value.eqNullSafe(F.lit(tier)), F.lit(False))
    valid = valid_flag_count([(read_whole(c, "int"), t) for c, t in flags])
    return codes(
        (unreadable, "unreadable"),
        (wrong, "wrong_marker"),
        (valid >= 2, "conflict"),
        (valid == 0, "none_set"),
    )


def validate_load_serving_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag rows whose tier groups are unreadable, carry a wrong marker, conflict or set no tier."""
    raw = _read(spark, source_dir, tables.LOAD_SERVING)
    groups = F.array(
        *[
            F.struct(F.lit(g).alias("flag_group"), flag_group_issues(g).alias("issues"))
            for g in ("load_serving", "regulatory_compliance")
        ]
    )
    exploded = raw.select("equip", "file_year", "file_month", "source_file", F.explode(groups).alias("g"))
    return exploded.where(F.size("g.issues") > 0).select(
        "equip", "file_year", "file_month", "source_file", "g.flag_group", "g.issues"
    )


def flag_conflict_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of flag rows per period that set more than one tier in a group."""
    raw = _read(spark, source_dir, tables.LOAD_SERVING)

    def conflicts(group: str) -> Column:
        return valid_flag_count([(read_whole(c, "int"), t) for c, t in tier_flags(group)]) >= 2

    agg = raw.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(conflicts("load_serving")).alias("load_conflicts"),
        F.count_if(conflicts("regulatory_compliance")).alias("regulatory_conflicts"),
    )
    return agg.select(
        *PERIOD,
        "row_count",
        "load_conflicts",
        "regulatory_conflicts",
        (F.col("load_conflicts") / F.col("row_count")).alias("load_conflict_share"),
        (F.col("regulatory_conflicts") / F.col("row_count")).alias("regulatory_conflict_share"),
    )


def unparseable_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column and period: values present and values present but unreadable."""
    parts = []
    for name in (tables.CUSTOMER_COUNT, tables.LOAD_SERVING):
        cols = [(c, whole) for t, c, whole in NUMERIC_TEXT_COLUMNS if t == name]
        raw = _read(spark, source_dir, name)
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).isNotNull().alias("present"),
                    F.coalesce(is_unreadable(c, whole), F.lit(False)).alias("bad"),
                )
                for c, whole in cols
            ]
        )
        exploded = raw.select(*PERIOD, F.explode(cells).alias("cell"))
        agg = exploded.groupBy(F.col("cell.column_name").alias("column_name"), *PERIOD).agg(
            F.count_if("cell.present").alias("present"),
            F.count_if("cell.bad").alias("unparseable"),
        )
        parts.append(agg.select(F.lit(name).alias("table_name"), "column_name", *PERIOD, "present", "unparseable"))
    return parts[0].unionByName(parts[1])


def rating_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings outside the 1 to 4 scale, one row per offending value."""
    raw = _read(spark, source_dir, tables.RATINGS)
    cells = F.array(*[F.struct(F.lit(c).alias("rating"), F.col(c).alias("rating_value")) for c in RATING_COLUMNS])
    exploded = raw.select("equip", *PERIOD, F.explode(cells).alias("r"))
    value = F.col("r.rating_value")
    return exploded.where(value.isNotNull() & ~value.between(1, 4)).select(
        "equip", *PERIOD, "r.rating", "r.rating_value"
    )


# --- repeats -------------------------------------------------------------------


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct whole rows (NULL equal to NULL) with how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per table and period."""
    parts = []
    for name in SNAPSHOT_TABLES:
        groups = _row_groups(_read(spark, source_dir, name))
        agg = groups.groupBy(*PERIOD).agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                *PERIOD,
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets with more than one row within one period of an input table."""
    parts = []
    for name in SNAPSHOT_TABLES:
        raw = _read(spark, source_dir, name).where(F.col("equip").isNotNull())
        groups = _row_groups(raw)
        agg = groups.groupBy(*PERIOD, "equip").agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        parts.append(
            agg.where(F.col("row_count") > 1).select(
                F.lit(name).alias("table_name"), *PERIOD, "equip", "row_count", "distinct_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- late and corrected files ----------------------------------------------------


def late_files(raw: DataFrame, table_name: str) -> DataFrame:
    """Files landed into a period after some later period had already landed."""
    files = raw.groupBy(*PERIOD, "source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
    )
    periods = files.groupBy(*PERIOD).agg(F.min("landed_at").alias("first_landed"))
    later = Window.orderBy(F.desc("file_year"), F.desc("file_month")).rowsBetween(Window.unboundedPreceding, -1)
    bounds = periods.select(*PERIOD, F.min("first_landed").over(later).alias("later_first"))
    joined = files.join(bounds, PERIOD, "inner")
    return joined.where(F.col("landed_at") > F.col("later_first")).select(
        F.lit(table_name).alias("table_name"), *PERIOD, "source_file", "landed_at", "row_count"
    )


def late_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export files landed into an old period after a newer period had landed."""
    a = late_files(_read(spark, source_dir, tables.CUSTOMER_COUNT), tables.CUSTOMER_COUNT)
    b = late_files(_read(spark, source_dir, tables.LOAD_SERVING), tables.LOAD_SERVING)
    return a.unionByName(b)


def correction_file_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counts of correction files against the original export of the same period."""
    raw = _read(spark, source_dir, tables.CUSTOMER_COUNT)
    files = raw.groupBy(*PERIOD, "source_file").agg(F.min("landed_at").alias("landed_at"))
    # Most periods have one file and drop out here, before their rows are shuffled.
    original = files.groupBy(*PERIOD).agg(
        F.min(F.struct("landed_at", "source_file")).getField("source_file").alias("original_file"),
        F.count("source_file").alias("files"),
    )
    original = original.where("files > 1").drop("files")
    rows = raw.where(F.col("equip").isNotNull()).join(original, PERIOD, "inner").select(
        *PERIOD,
        "equip",
        "source_file",
        read_whole("sum_of_customers", "bigint").alias("count"),
        (F.col("source_file") == F.col("original_file")).alias("is_original"),
    )
    originals = rows.where("is_original").select(*PERIOD, "equip", F.col("count").alias("original_count"))
    corrections = rows.where(~F.col("is_original")).select(
        *PERIOD, "equip", F.col("source_file").alias("correction_file"), F.col("count").alias("corrected_count")
    )
    pairs = corrections.join(originals, [*PERIOD, "equip"], "inner")
    return pairs.select(*PERIOD, "equip", "correction_file", "original_count", "corrected_count")


# ---------------------------------------------------------------------------
# The same results as DuckDB statements.


def _whole(c: str, t: str = "BIGINT") -> str:
    return (
        f"(CASE WHEN regexp_matches(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_extract(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^([+-]?[0-9]+)', 1) AS {t}) END)"
    )


def _is_whole(c: str) -> str:
    return f"regexp_matches(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+(\\.0*)?$')"


def _is_decimal(c: str) -> str:
    return f"regexp_matches(trim({c}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"


def _newest_sql(t: str) -> str:
    return f"(SELECT * FROM {t} WHERE file_year * 100 + file_month = (SELECT max(file_year * 100 + file_month) FROM {t}))"


ASSET_INPUT_COVERAGE_SQL = f"""
SELECT DISTINCT r.equip, r.substation,
  r.equip IN (SELECT equip FROM {_newest_sql('customer_count')} WHERE equip IS NOT NULL) AS has_customer_count,
  r.equip IN (SELECT equip FROM {_newest_sql('load_serving_regulatory_compliance')} WHERE equip IS NOT NULL) AS has_load_serving,
  r.equip IN (SELECT equip FROM {_newest_sql('fact_characteristics_l2')} WHERE equip IS NOT NULL) AS has_ratings
FROM {_newest_sql('dim_characteristics_l1')} r
"""

UNREGISTERED_ASSETS_SQL = f"""
WITH k AS (
  SELECT equip, 'c' AS s FROM {_newest_sql('customer_count')} WHERE equip IS NOT NULL
  UNION ALL SELECT equip, 'l' FROM {_newest_sql('load_serving_regulatory_compliance')} WHERE equip IS NOT NULL
  UNION ALL SELECT equip, 'r' FROM {_newest_sql('fact_characteristics_l2')} WHERE equip IS NOT NULL)
SELECT equip, bool_or(s = 'c') AS in_customer_count, bool_or(s = 'l') AS in_load_serving, bool_or(s = 'r') AS in_ratings
FROM k WHERE equip NOT IN (SELECT equip FROM {_newest_sql('dim_characteristics_l1')})
GROUP BY equip
"""

KEY_TEXT_MISMATCHES_SQL = f"""
WITH reg AS (SELECT DISTINCT equip FROM {_newest_sql('dim_characteristics_l1')}),
raw AS (
  SELECT DISTINCT 'customer_count' AS table_name, equip FROM {_newest_sql('customer_count')} WHERE equip IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'load_serving_regulatory_compliance', equip FROM {_newest_sql('load_serving_regulatory_compliance')}
  WHERE equip IS NOT NULL)
SELECT raw.table_name, raw.equip, reg.equip AS register_equip
FROM raw JOIN reg ON upper(trim(raw.equip, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = upper(trim(reg.equip, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
WHERE raw.equip NOT IN (SELECT equip FROM reg)
"""

SERIAL_MISMATCH_REPORT_SQL = f"""
SELECT DISTINCT r.equip, r.serial_num AS register_serial, l.serial_num AS load_serving_serial
FROM {_newest_sql('dim_characteristics_l1')} r JOIN {_newest_sql('load_serving_regulatory_compliance')} l ON r.equip = l.equip
WHERE r.serial_num IS NOT NULL AND l.serial_num IS NOT NULL AND r.serial_num <> l.serial_num
"""

SUBSTATION_LABEL_CONFLICTS_SQL = f"""
WITH r AS (SELECT DISTINCT equip, substation FROM {_newest_sql('dim_characteristics_l1')}),
c AS (SELECT DISTINCT equip, substation FROM {_newest_sql('customer_count')} WHERE equip IS NOT NULL),
l AS (SELECT DISTINCT equip, subst FROM {_newest_sql('load_serving_regulatory_compliance')} WHERE equip IS NOT NULL),
x AS (SELECT r.equip, r.substation AS register_substation, c.substation AS customer_substation,
             l.subst AS load_serving_substation
      FROM r LEFT JOIN c ON r.equip = c.equip LEFT JOIN l ON r.equip = l.equip)
SELECT * FROM x
WHERE COALESCE(register_substation <> customer_substation, false)
   OR COALESCE(register_substation <> load_serving_substation, false)
   OR COALESCE(customer_substation <> load_serving_substation, false)
"""

VALIDATE_CUSTOMER_COUNT_SQL = f"""
WITH c AS (
  SELECT *,
    sum_of_customers IS NULL OR trim(sum_of_customers, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS missing,
    {_whole('sum_of_customers')} AS v
  FROM customer_count),
r AS (
  SELECT * EXCLUDE (missing, v),
    list_filter([
      CASE WHEN equip IS NULL THEN 'null_equip' END,
      CASE WHEN missing THEN 'missing_count' END,
      CASE WHEN NOT missing AND NOT COALESCE({_is_whole('sum_of_customers')}, false) THEN 'bad_count' END,
      CASE WHEN NOT missing AND v < 0 THEN 'negative_count' END,
      CASE WHEN (primary_voltage IS NOT NULL AND NOT {_is_decimal('primary_voltage')})
             OR (secondary_voltage IS NOT NULL AND NOT {_is_decimal('secondary_voltage')}) THEN 'bad_voltage' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT * FROM r WHERE len(reasons) > 0
"""


def _group_issues(group: str) -> str:
    flags = tier_flags(group)
    unreadable = " OR ".join(f"({c} IS NOT NULL AND NOT {_is_whole(c)})" for c, _ in flags)
    wrong = " OR ".join(f"COALESCE({_whole(c, 'INTEGER')} <> {t}, false)" for c, t in flags)
    valid = " + ".join(f"CAST(COALESCE({_whole(c, 'INTEGER')} = {t}, false) AS INTEGER)" for c, t in flags)
    return f"""list_filter([
      CASE WHEN {unreadable} THEN 'unreadable' END,
      CASE WHEN {wrong} THEN 'wrong_marker' END,
      CASE WHEN ({valid}) >= 2 THEN 'conflict' END,
      CASE WHEN ({valid}) = 0 THEN 'none_set' END], lambda x: x IS NOT NULL)"""


VALIDATE_LOAD_SERVING_FLAGS_SQL = f"""
WITH g AS (
  SELECT equip, file_year, file_month, source_file, 'load_serving' AS flag_group,
         {_group_issues('load_serving')} AS issues
  FROM load_serving_regulatory_compliance
  UNION ALL
  SELECT equip, file_year, file_month, source_file, 'regulatory_compliance',
         {_group_issues('regulatory_compliance')}
  FROM load_serving_regulatory_compliance)
SELECT * FROM g WHERE len(issues) > 0
"""


def _valid_count(group: str) -> str:
    return " + ".join(
        f"CAST(COALESCE({_whole(c, 'INTEGER')} = {t}, false) AS INTEGER)" for c, t in tier_flags(group)
    )


FLAG_CONFLICT_RATE_BY_MONTH_SQL = f"""
WITH a AS (
  SELECT file_year, file_month, count(*) AS row_count,
         count(*) FILTER (WHERE ({_valid_count('load_serving')}) >= 2) AS load_conflicts,
         count(*) FILTER (WHERE ({_valid_count('regulatory_compliance')}) >= 2) AS regulatory_conflicts
  FROM load_serving_regulatory_compliance GROUP BY ALL)
SELECT *, load_conflicts / row_count AS load_conflict_share,
       regulatory_conflicts / row_count AS regulatory_conflict_share
FROM a
"""


def _profile_select(table: str, column: str, whole: bool) -> str:
    ok = _is_whole(column) if whole else _is_decimal(column)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, file_year, file_month, "
        f"count({column}) AS present, count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {ok}) AS unparseable "
        f"FROM {table} GROUP BY ALL"
    )


UNPARSEABLE_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(t, c, w) for t, c, w in NUMERIC_TEXT_COLUMNS)

RATING_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT equip, file_year, file_month, '{c}' AS rating, {c} AS rating_value FROM fact_characteristics_l2 "
    f"WHERE {c} IS NOT NULL AND {c} NOT BETWEEN 1 AND 4"
    for c in RATING_COLUMNS
)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_year, file_month, count(*) AS row_count, "
    f"count(DISTINCT {t}) AS distinct_rows, count(*) - count(DISTINCT {t}) AS repeated FROM {t} GROUP BY ALL"
    for t in SNAPSHOT_TABLES
)

DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_year, file_month, equip, count(*) AS row_count, "
    f"count(DISTINCT {t}) AS distinct_rows FROM {t} WHERE equip IS NOT NULL GROUP BY ALL HAVING count(*) > 1"
    for t in SNAPSHOT_TABLES
)


def _late_sql(t: str) -> str:
    return f"""SELECT * FROM (
  WITH f AS (SELECT file_year, file_month, source_file, min(landed_at) AS landed_at, count(*) AS row_count
             FROM {t} GROUP BY ALL),
  p AS (SELECT file_year, file_month, min(landed_at) AS first_landed FROM {t} GROUP BY ALL)
  SELECT '{t}' AS table_name, f.file_year, f.file_month, f.source_file, f.landed_at, f.row_count
  FROM f WHERE EXISTS (
    SELECT 1 FROM p WHERE p.file_year * 100 + p.file_month > f.file_year * 100 + f.file_month
                      AND f.landed_at > p.first_landed))"""


LATE_LANDED_ROWS_SQL = _late_sql("customer_count") + "\nUNION ALL\n" + _late_sql("load_serving_regulatory_compliance")

CORRECTION_FILE_IMPACT_SQL = f"""
WITH f AS (SELECT file_year, file_month, source_file, min(landed_at) AS landed_at FROM customer_count GROUP BY ALL),
o AS (SELECT file_year, file_month, arg_min(source_file, (landed_at, source_file)) AS original_file FROM f GROUP BY ALL),
r AS (SELECT c.file_year, c.file_month, c.equip, c.source_file, {_whole('c.sum_of_customers')} AS cnt,
             c.source_file = o.original_file AS is_original
      FROM customer_count c JOIN o USING (file_year, file_month) WHERE c.equip IS NOT NULL)
SELECT k.file_year, k.file_month, k.equip, k.source_file AS correction_file, g.cnt AS original_count,
       k.cnt AS corrected_count
FROM r k JOIN r g ON k.file_year = g.file_year AND k.file_month = g.file_month AND k.equip = g.equip
WHERE NOT k.is_original AND g.is_original
"""
