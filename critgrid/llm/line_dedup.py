"""Drop lines that recur across documents, found by a tree of line templates.

A line's place in the tree has a fixed depth: its number of words, then its
leading words, then what the line keeps when a variable part is left open.
Words with digits always count as variable; in longer lines so does either half
after the leading words. Lines in the same place are one template ("Posted by
Ann on 3 May ..." and "Posted by Bob on 7 June ...").

A template that recurs in documents that otherwise differ is repeated matter:
its first line stays, the others go. Where it recurs only in near copies of one
document, which is a matter for near-duplicate removal, its lines stay. Near
copies are told by min-hashes of their word sequences, and a group of them counts as one
document, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, read_columns, stored
from critgrid.llm.decontamination import shingle_hashes, word_hashes

#: Leading words that must agree, and words from which on a line may have an open half.
LEADING, LONG_LINE = 2, 12

#: Min-hashes of a text, how many of them near copies share at least, and by how many they are looked up.
MARKS, SHARED, LOOKED_UP = 32, 14, 8

_EDGES = np.arange(MARKS, dtype=np.uint64) << np.uint64(59)

_DIGIT = re.compile(rb"\S*[0-9]\S*")


def _hash(*parts: bytes | int) -> int:
    digest = xxhash.xxh64()
    for part in parts:
        digest.update(part if isinstance(part, bytes) else b"%d" % part)
        digest.update(b"\0")
    value = digest.intdigest()
    return value - (1 << 64) if value >> 63 else value


def templates(line: str, least_words: int) -> list[int]:
    """The line's templates; none if it has fewer than ``least_words`` words."""
    words = _DIGIT.sub(b"*", line.encode()).split()
    if len(words) < least_words:
        return []
    if len(words) < LONG_LINE:
        return [_hash(len(words), b" ".join(words))]
    half = (len(words) + LEADING) // 2
    lead = b" ".join(words[:LEADING])
    return [_hash(len(words), lead, 1, b" ".join(words[LEADING:half])), _hash(len(words), lead, 2, b" ".join(words[half:]))]


def _marks(text: str) -> list[int]:
    """The smallest hash of the text's word sequences in each of equal ranges; an empty range takes the next one's."""
    hashes = np.sort(shingle_hashes(word_hashes(text)))
    if not len(hashes):
        return []
    return hashes[np.searchsorted(hashes, _EDGES) % len(hashes)].view(np.int64).tolist()


def _line_templates(docs: DataFrame, least_words: int) -> DataFrame:
    """A row for each template of each line, and for each document with templates a row with its marks instead."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in kinds.names}
            for doc, digest, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "text_hash", "text"))):
                found = [(number, template) for number, line in enumerate((text or "").split("\n")) for template in templates(line, least_words)]
                for number, template, marks in [(n, t, None) for n, t in found] + [(None, None, _marks(text))] * bool(found):
                    for name, value in zip(rows, (doc, digest, number, template, marks)):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=kinds)

    kinds = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("line", pa.int32()), ("template", pa.int64()), ("marks", pa.list_(pa.int64()))])
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(parse, "doc_id long, text_hash long, line int, template long, marks array<long>")


def _near_copies(texts: DataFrame) -> DataFrame:
    """text_hash and ``group`` of the texts (text_hash, marks) that are near copies of a text with a smaller hash."""
    looked_up = texts.select("text_hash", F.posexplode(F.slice("marks", 1, LOOKED_UP)).alias("place", "mark"))
    smallest = looked_up.groupBy("place", "mark").agg(F.min("text_hash").alias("group"), F.max("text_hash").alias("high")).where("group < high").drop("high")
    pairs = looked_up.join(smallest, ["place", "mark"]).where("group < text_hash").select("text_hash", "group").distinct()
    others = texts.select(F.col("text_hash").alias("group"), F.col("marks").alias("group_marks"))
    shared = F.size(F.filter(F.zip_with("marks", "group_marks", lambda a, b: a == b), lambda same: same))
    near = stored(pairs.join(texts, "text_hash").join(others, "group").where(shared >= SHARED).groupBy("text_hash").agg(F.min("group").alias("group")), "near-copies")
    # The group's text may itself be a near copy of another.
    further = near.select(F.col("text_hash").alias("group"), F.col("group").alias("further"))
    return near.join(further, "group", "left").select("text_hash", F.coalesce("further", "group").alias("group"))


def recurring_lines(docs: DataFrame, least_words: int = 5, least_documents: int = 2) -> DataFrame:
    """doc_id, text_hash and ``lines`` (numbers from 0) to drop, for every document that has any."""
    rows = stored(_line_templates(docs, least_words), "line-templates")
    lines = rows.where("marks is null").drop("marks")
    spread = lines.groupBy("template").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low < high")
    repeated = stored(lines.join(spread.select("template"), "template"), "repeated-lines")

    texts = rows.where("marks is not null").join(repeated.select("text_hash").distinct(), "text_hash", "left_semi").groupBy("text_hash").agg(F.first("marks").alias("marks"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "line")).alias("first")
    places = repeated.groupBy("template", "text_hash").agg(first).join(_near_copies(stored(texts, "text-marks")), "text_hash", "left")
    places = places.groupBy("template", F.coalesce("group", "text_hash").alias("group")).agg(F.min("first").alias("first"))
    verdict = places.groupBy("template").agg(F.count("*").alias("places"), F.min("first").alias("first")).where(F.col("places") >= least_documents)
    dropped = repeated.join(verdict.select("template", "first"), "template").where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("line") == F.col("first.line"))))
    return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, least_words: int = 5, least_documents: int = 2) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and the new column ``dropped_lines`` with their number.

    All rows and other columns stay (a column named ``dropped_lines`` is
    replaced). ``least_documents`` different documents make a template
    recurring; near copies count as one. Lines of fewer than ``least_words`` words always stay, NULL and
    empty texts too. Repeated rows keep and lose the same lines.
    """
    found = recurring_lines(docs, least_words, least_documents)
    found = found.select(F.col("doc_id").alias("_found_id"), F.col("text_hash").alias("_found_hash"), F.col("lines").alias("_found_lines"))
    same = docs["doc_id"].eqNullSafe(F.col("_found_id")) & (F.xxhash64(docs["text"]) == F.col("_found_hash"))
    joined = docs.join(found, same, "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_found_lines", i))
    text = F.when(F.col("_found_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = {"text": text, "dropped_lines": F.coalesce(F.size("_found_lines"), F.lit(0))}
    return joined.withColumns(columns).drop("_found_id", "_found_hash", "_found_lines")


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, text and dropped_lines of every row of the ``documents`` table."""
    return drop_recurring_lines(read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text"))
