"""Quality rules whose cut-offs adapt to each language and source.

A few fixed rules reject texts that are broken anywhere: too short, or mostly
repeating themselves. The others compare a text with its own kind: quantile
sketches of each measure are built for every (language, source), merged into
one for the language and one for the corpus, and a text fails when it lies far
outside the middle half of its group.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, read_columns, stored

#: Words in one window of the repetition count.
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Measures compared with the group: their expression, and the least distance between quartiles, in the measure's unit.
MEASURES = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", 0.05),
    "duplicate_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.10),
    "repeated_word_share": ("n_repeat_words / greatest(n_words, 1)", 0.08),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.50),
}

_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words covered by windows of ``window`` words (a power of two) that occur at least twice.

    Windows are numbered exactly: equal numbers for halves give equal numbers
    for wholes.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    width, counts = 1, None
    while width < window:
        pairs = numbers[:-width] * (len(words) + 1) + numbers[width:]
        _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        width *= 2
    starts = np.flatnonzero(counts[numbers] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS``. Words are parted by blanks, tabs and line ends only (what ``bytes.split`` does)."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    joined = b"".join(words)
    continued = len(joined) - len(joined.decode())
    return len(words), len(joined) - continued, len(_SYMBOLS.findall(joined)), len(lines), len(lines) - len(set(lines)), repeated_words(words)


def text_counts(text: Column) -> Column:
    """Struct of the counts named in ``_COUNTS`` for each text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(_COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(_COUNTS))

    return counts.asNondeterministic()(text)


def _sketches(measured: DataFrame) -> DataFrame:
    """One quantile sketch of each measure for every (lang, source)."""
    return measured.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES))


def _limits(sketches: DataFrame, reach: float, *keys: str) -> DataFrame:
    """Lowest and highest accepted value of each measure and the number of documents, by ``keys``, from merged sketches."""
    merged = sketches.groupBy(*keys).agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
    columns: list[Column] = [F.kll_sketch_get_n_double(next(iter(MEASURES))).alias("documents")]
    for name, (_, least) in MEASURES.items():
        filled = F.kll_sketch_get_n_double(name) > 0
        low, high = (F.when(filled, F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least)) * reach
        columns.append(F.struct((low - spread).alias("low"), (high + spread).alias("high")).alias(name))
    return merged.select(*keys, F.struct(*columns).alias("limits"))


def apply_quality_rules(docs: DataFrame, reach: float = 4.0, min_group: int = 200) -> DataFrame:
    """Counts and verdicts for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` is the fixed rules' verdict; ``kept`` is false for those
    and for texts that lie more than ``reach`` quartile distances outside the
    middle half of their group in any measure. A group is the (lang, source)
    if it has ``min_group`` documents that pass the fixed rules, else the lang,
    else the whole corpus. NULL is a language and a source of its own. NULL
    and empty texts have no words and fail.
    """
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c")).select("doc_id", "lang", "source", "c.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    columns = {"base_failed": failed} | {name: F.expr(text) for name, (text, _) in MEASURES.items()}
    measured = stored(counted.withColumns(columns), "quality-measures")

    sketches = stored(_sketches(measured.where(~F.col("base_failed"))), "quality-sketches")
    joined = measured
    for level, keys in (("own", ("lang", "source")), ("by_lang", ("lang",))):
        limits = _limits(sketches, reach, *keys).where(F.col("limits.documents") >= min_group)
        limits = limits.select(*(F.col(k).alias(f"{level}_{k}") for k in keys), F.col("limits").alias(level))
        joined = joined.join(limits, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{level}_{k}")) for k in keys)), "left")
    overall = _limits(sketches, reach).first()
    everything = overall["limits"] if overall else None

    def outside(name: str) -> Column:
        ends = []
        for end in ("low", "high"):
            whole = everything[name][end] if everything and everything[name] else None
            ends.append(F.coalesce(F.col(f"own.{name}.{end}"), F.col(f"by_lang.{name}.{end}"), F.lit(whole).cast("double")))
        return F.coalesce(~F.col(name).between(*ends), F.lit(False))

    rejected = reduce(Column.__or__, (outside(name) for name in MEASURES), F.col("base_failed"))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~rejected).alias("kept"))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`apply_quality_rules` of the ``documents`` table."""
    return apply_quality_rules(read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text", "lang", "source"))
