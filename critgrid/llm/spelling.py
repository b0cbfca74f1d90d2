"""Spelling variants: words that differ by one letter, and the form that each most likely stands for.

A word's letter counts are a vector. One inserted, deleted or replaced letter
moves it by a squared distance of at most two, so one matrix product of two
blocks of words (their Gram matrix) shows which pairs can be variants at all. Only
those are compared letter by letter.

Words are blocked by length and by how many of their letters fall into each of
a few letter classes. One edit leads to the same block or to one next to it, so only
adjacent blocks meet. A block with very many words is cut into parts that meet
in separate tasks.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critgrid.llm.common import stored

#: Letter classes. A letter's class is its code point modulo this number, which parts common letters evenly.
CLASSES = 5

#: Words of a block and its neighbours that meet in one task.
BLOCK_WORDS = 20_000

#: Letters whose class tells blocks apart; all others count into the last class.
_LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))

#: Entries of a Gram matrix computed at a time.
_GRAM_CELLS = 4_000_000


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters of a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _class_counts(word: Column) -> list[Column]:
    """How many letters of the word are in each class."""
    found = []
    for number in range(CLASSES - 1):
        members = "".join(letter for letter in _LETTERS if ord(letter) % CLASSES == number)
        found.append(F.length(word) - F.length(F.translate(word, members, "")))
    return [*found, F.length(word) - sum(found, F.lit(0))]


def _adjacent(counts: list[Column]) -> list[Column]:
    """Blocks where a word meets words one letter longer, and those with a letter moved up to an earlier class.

    Words one letter shorter, and those with a letter moved down, come to this word's own block instead.
    """
    moves = [((number, 1),) for number in range(CLASSES)] + [((up, 1), (down, -1)) for up, down in combinations(range(CLASSES), 2)]
    return [_block([count + dict(move).get(number, 0) for number, count in enumerate(counts)]) for move in moves]


def _block(counts: list[Column]) -> Column:
    return F.concat_ws(",", *(count.cast("string") for count in counts))


def _letters(words: list[str], lengths: np.ndarray) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    width = int(lengths.max(initial=0))
    rows = np.zeros((len(words), width), np.uint32)
    rows[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return rows


def _exact_floats(width: int) -> type:
    """The float type whose sums of squares of letter counts are exact for words of up to ``width`` letters."""
    return np.float32 if width < 2000 else np.float64


def _letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row."""
    used = np.bincount(rows.ravel(), minlength=1) > 0
    used[0] = False
    columns = np.cumsum(used)  # column 0 takes the zeros
    width = int(columns[-1]) + 1
    places = np.where(rows > 0, columns[rows], 0) + np.arange(len(rows))[:, None] * width
    return np.bincount(places.ravel(), minlength=len(rows) * width).reshape(len(rows), width)[:, 1:].astype(_exact_floats(rows.shape[1]))


def _one_edit_apart(rows: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the different words in rows ``a`` and ``b`` differ by one edit: all but one letter is in their common start or end."""
    longer = np.maximum(lengths[a], lengths[b])
    start = (rows[a] != rows[b]).argmax(axis=1)
    from_end = np.arange(rows.shape[1])
    ends = [np.where(from_end < lengths[i, None], rows[i[:, None], lengths[i, None] - 1 - from_end], 0) for i in (a, b)]
    end = (ends[0] != ends[1]).argmax(axis=1)
    return (start + end >= longer - 1) & (np.abs(lengths[a] - lengths[b]) <= 1)


def near_pairs(first: list[str], second: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``first`` and ``second`` of all words that are one inserted, deleted or replaced letter apart."""
    words = first + second
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    rows = _letters(words, lengths)
    counts = _letter_counts(rows)
    squares = (counts**2).sum(axis=1)
    ours, theirs = counts[: len(first)], counts[len(first) :].T
    found = [np.empty((2, 0), np.int64)]
    step = max(1, _GRAM_CELLS // max(1, len(second)))
    for start in range(0, len(first), step):
        # Half the squared distance.
        half = (squares[start : min(start + step, len(first)), None] + squares[len(first) :]) / 2 - ours[start : start + step] @ theirs
        a, b = np.divmod(np.flatnonzero((half > 0) & (half <= 1)), len(second))
        a, b = a + start, b + len(first)
        near = _one_edit_apart(rows, lengths, a, b)
        found.append(np.stack((a[near], b[near] - len(first))))
    a, b = np.concatenate(found, axis=1)
    return a, b


def _near_in_block(cell: pa.Table) -> pa.Table:
    """(word, near, near_n) for the words of one block and the words that come to it."""
    home, same = cell["home"].to_numpy(), cell["same"].to_numpy()
    words, n = cell["word"].to_pylist(), cell["n"].to_numpy()
    ours, theirs = np.flatnonzero(home), np.flatnonzero(~home)
    a, b = near_pairs([words[i] for i in ours], [words[i] for i in theirs])
    a, b = ours[a], theirs[b]
    # Words of the block itself stand on both sides, so their pairs are found both ways.
    back = ~same[b]
    a, b = np.concatenate((a, b[back])), np.concatenate((b, a[back]))
    column = pa.array(words, pa.string())
    return pa.table({"word": column.take(pa.array(a)), "near": column.take(pa.array(b)), "near_n": pa.array(n[b])})


def near_words(counted: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words one letter apart, both ways, among distinct words (word, n)."""
    classes = _class_counts(F.col("word"))
    own = _block(classes)
    homes = counted.select("word", "n", own.alias("block"), F.lit(True).alias("home"), F.lit(True).alias("same"))
    meets = F.array(F.struct(own.alias("block"), F.lit(True).alias("same")), *(F.struct(block.alias("block"), F.lit(False).alias("same")) for block in _adjacent(classes)))
    guests = counted.select("word", "n", F.explode(meets).alias("meets")).select("word", "n", "meets.block", F.lit(False).alias("home"), "meets.same")

    both = homes.unionByName(guests)
    sizes = both.groupBy("block").agg(F.count("*").alias("words"), F.bool_or("home").alias("lived_in"))
    parts = sizes.where("lived_in").select("block", F.ceil(F.col("words") / BLOCK_WORDS).cast("int").alias("parts"))
    # Each word takes one part of its side and meets every part of the other side.
    mine, others = F.pmod(F.hash("word"), "parts"), F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = both.join(parts, "block").withColumn("other", F.explode(others)).withColumn("mine", mine)
    cells = dealt.select("block", F.when(F.col("home"), F.col("mine")).otherwise(F.col("other")).alias("row"), F.when(F.col("home"), F.col("other")).otherwise(F.col("mine")).alias("column"), "word", "n", "home", "same")
    return cells.groupBy("block", "row", "column").applyInArrow(_near_in_block, "word string, near string, near_n long")


def _roots(forms: DataFrame, most: int, factor: int) -> DataFrame:
    """(word, root): where the forms of each word lead. Each step goes to a word ``factor`` times as common, so there are few."""
    steps = max(1, ceil(log(max(most, 2), factor)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every distinct word of ``words`` (one row for each occurrence).

    Words shorter than ``least_length`` or with fewer than ``least_count``
    occurrences ``n`` are left out, as are NULLs. Two words are near if they differ by
    one inserted, deleted or replaced letter. A word's form is its commonest near
    word (the first in code-point order among equals) if that is ``factor``
    times as common or more, else NULL; its root is where the forms lead in the end, the
    word itself if it has none.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, so that forms lead somewhere")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = stored(counted, "word-counts")
    nearest = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    known = counted.join(nearest, "word", "left")
    better = -F.col("best.order") >= factor * F.col("n")
    known = known.select("word", F.when(better, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, -F.col("best.order")).alias("form_n"))
    known = stored(known, "spelling-forms")
    most = known.agg(F.max("n")).first()[0] or 1
    roots = _roots(known.where("form is not null"), most, factor)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """:func:`group_variants` of the words in all texts of ``docs`` (text). NULL and empty texts have none."""
    return group_variants(docs.select(F.explode(letter_runs(F.col("text"))).alias("word")), least_length, least_count)
