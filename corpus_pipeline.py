"""From raw documents to training tokens.

Each stage takes the session, the documents that the stage before kept and the
folder of the input tables, and works on all those documents. Between stages
the documents are written as Parquet, so a lost executor costs one stage's running
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm import bpe, decontamination, jaccard_join, line_dedup, quality_classifier
from critgrid.llm.common import BENCHMARK, DOCUMENTS, read_columns, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (a score of 0.3 or more)."""
    weights = quality_classifier.fit(quality_classifier.training_rows(spark, sf_dir, docs))
    return docs.where(quality_classifier.quality_score(F.col("text"), weights) >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across documents; those with nothing else left go."""
    found = line_dedup.drop_recurring_lines(docs)
    changed = F.col("dropped_lines") > 0
    left = found.where(~(changed & (F.trim(F.regexp_replace("text", r"\s+", " ")) == "")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Texts are near copies when 80 % of their five-word shingles agree.
    Documents with a NULL id all stay.
    """
    groups = jaccard_join.link_similar(docs, percent=80, size=5)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, read_columns(spark, sf_dir, BENCHMARK, "item_id", "text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, packed token ids, their number, and whether they decode to the text again."""
    encoded = docs.select("doc_id", "text", bpe.encode(F.col("text"), bpe.read_ranks()).alias("tokens"))
    same = F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    length = (F.octet_length("tokens.token_ids") / 4).cast("long")
    return encoded.select("doc_id", "tokens.token_ids", length.alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_columns(spark, sf_dir, DOCUMENTS, "*")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
