"""Find credentials in texts, and tell live ones from examples by who has them.

Patterns find assigned passwords and tokens, access key ids and long hex keys.
Every value is then counted over the whole corpus: an example from a manual turns up
with many owners or in many repositories, a live credential with one or two owners in a few. A value that looks live is
also marked where it stands bare, without a keyword that gives it away.

Bare repetitions are looked up by one run of letters and digits of each known value, then
by the whole value, whatever stands around it. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, read_columns, stored

#: Kinds in their order: pattern, the group that holds the value, and the least length of that value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: The least length of a value that is searched where it stands bare.
BARE_LENGTH = 8

_SPAN = "struct<kind: string, rank: int, start: int, end: int, value: string>"


def spans(text: Column, kind: str, rank: int, pattern: str | Column, group: int, least: int) -> Column:
    """Array of all matches whose value has ``least`` characters, with their places in characters.

    Splitting at the same pattern gives the text between the matches, so
    places are sums of lengths. The value is kept without punctuation around it.
    """
    pattern = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), start.alias("start"), end.alias("end"), F.regexp_replace(part["value"], "^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "").alias("value"))
        found = F.when(F.length(part["value"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{_SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(F.rlike(text, pattern), found).otherwise(none)


def _joined(found: Column) -> Column:
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, owner: str, repository: str, most_owners: int = 2, live_repositories: int = 10) -> DataFrame:
    """Credentials in every row of ``docs`` (doc_id, text and the two named columns).

    ``n_assign``, ``n_access`` and ``n_hex`` count the patterns' matches, and
    ``base_sha256`` is a digest of their places. ``spans`` lists them
    (kind:start:end) with the bare repetitions of live values (``reused``).
    ``n_live`` counts spans whose value at most ``most_owners`` owners have in at
    most ``live_repositories`` repositories, ``n_copied`` the others; ``most_repositories`` is the greatest number of
    repositories that share one of the values.

    NULL and empty texts have no spans. A NULL owner or repository counts as one
    of its own. Repeated rows each give a result.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(spans(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(PATTERNS.items())))
    rows = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).cast("string").alias("repository"), text.alias("text"))
    found = stored(rows.withColumns({"base": base, "row": F.monotonically_increasing_id()}), "secret-spans")

    known = found.select("row", "owner", "repository", F.explode("base").alias("span"))
    values = known.select(F.col("span.value").alias("value")).where(F.length("value") >= BARE_LENGTH).distinct()
    runs = lambda column: F.regexp_extract_all(column, F.lit("[A-Za-z0-9]+"), F.lit(0))
    longest = F.array_max(F.transform(runs("value"), lambda run: F.struct(F.length(run).alias("length"), run.alias("run"))))["run"]
    values = stored(values.withColumn("run", longest), "known-values")
    words = found.select("row", F.explode(F.array_distinct(runs("text"))).alias("run"))
    candidates = words.join(values, "run").select("row", "value").join(found, "row")
    whole = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), "value", F.lit(r"\E(?![A-Za-z0-9])"))
    bare = candidates.select("row", "owner", "repository", "base", F.explode(spans(F.col("text"), "reused", len(PATTERNS), whole, 0, BARE_LENGTH)).alias("span"))
    overlaps = F.exists("base", lambda s: (s["start"] < F.col("span.end")) & (F.col("span.start") < s["end"]))
    reused = bare.where(~overlaps).drop("base")
    every = stored(known.unionByName(reused), "secret-values").withColumn("value", F.col("span.value"))

    holders = every.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = holders.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= live_repositories)
    judged = every.join(spread, "value").where(live | (F.col("span.kind") != "reused"))
    per_row = judged.groupBy("row").agg(
        F.count_if(live).alias("n_live"),
        F.count_if(~live).alias("n_copied"),
        F.max("repositories").alias("most_repositories"),
        F.collect_list(F.when(F.col("span.kind") == "reused", F.col("span"))).alias("reused"),
    )
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in PATTERNS]
    added = F.coalesce("reused", F.array().cast(f"array<{_SPAN}>"))
    return found.join(per_row, "row", "left").select(
        "doc_id",
        *counts,
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", added)).alias("spans"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_live", "n_copied", "most_repositories")),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`find_secrets` of the ``documents`` table: a source is an owner, each document a repository of its own."""
    docs = read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text", "source")
    return find_secrets(docs, owner="source", repository="doc_id")
