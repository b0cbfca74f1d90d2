"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the product
of its letters' vectors, each rotated by its place, so letter order matters. A
text's vector is the sum of its n-grams' vectors; a language's prototype is the
sum over its training texts. A text gets the language whose prototype has the
largest cosine with its vector.

Runs of characters that are not letters count as one blank, so n-grams see
where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, bounded_sample, fold, read_columns

UNDETERMINED = "und"

#: Characters handled at a time; longer texts are summed part by part.
_BLOCK = 1 << 18

#: Letters are told apart by this many codes; code 0 is the blank.
_CODES = 1 << 12


def _letter_codes() -> np.ndarray:
    """A code for each code point: 0 for what is not a letter, else the lower-case letter's place in the code range."""
    codes = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = 1 + ord(letter.lower()[0]) % (_CODES - 1)
    return codes


@dataclass
class LetterVectors:
    """Random letter vectors and the n-gram vectors bound from them."""

    dimensions: int = 1024
    size: int = 3
    seed: int = 7
    codes: np.ndarray = field(default_factory=_letter_codes, repr=False)

    def __post_init__(self) -> None:
        signs = np.random.default_rng(self.seed).integers(0, 2, (_CODES, self.dimensions), np.int8)
        self._places = [np.roll(2 * signs - 1, place, axis=1) for place in range(self.size)]

    def ngrams(self, text: str) -> np.ndarray:
        """The text's letter n-grams, each as one number."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = np.concatenate(([0], self.codes[points], [0]))
        letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))]
        if len(letters) < self.size:
            return np.empty(0, np.int64)
        grams = np.zeros(len(letters) - self.size + 1, np.int64)
        for place in range(self.size):
            grams = grams * _CODES + letters[place : place + len(grams)]
        return grams

    def bind(self, grams: np.ndarray) -> np.ndarray:
        """One vector for each n-gram."""
        vectors = np.ones((len(grams), self.dimensions), np.int8)
        for place in reversed(range(self.size)):
            vectors *= self._places[place][grams % _CODES]
            grams = grams // _CODES
        return vectors

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One vector for each text: the sum of its n-grams' vectors."""
        totals = np.zeros((len(texts), self.dimensions), np.float32)
        for owners, grams in self._blocks(texts):
            distinct, which = np.unique(grams, return_inverse=True)
            rows, row_of = np.unique(owners, return_inverse=True)
            counts = np.bincount(row_of * len(distinct) + which, minlength=len(rows) * len(distinct))
            counts = counts.reshape(len(rows), len(distinct)).astype(np.float32)
            for start in range(0, len(distinct), 4096):
                totals[rows] += counts[:, start : start + 4096] @ self.bind(distinct[start : start + 4096]).astype(np.float32)
        return totals

    def _blocks(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The n-grams of all texts with their text's number, about one block of characters at a time."""
        owners, grams, held = [], [], 0
        for number, text in enumerate(texts):
            for start in range(0, len(text), _BLOCK):
                found = self.ngrams(text[start : start + _BLOCK + self.size - 1])
                owners.append(np.full(len(found), number))
                grams.append(found)
                held += len(found)
                if held >= _BLOCK or len(grams) >= 128:
                    yield np.concatenate(owners), np.concatenate(grams)
                    owners, grams, held = [], [], 0
        if held:
            yield np.concatenate(owners), np.concatenate(grams)


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector of length 1 for each learned language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    dimensions: int

    def predict(self, vectors: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The nearest language of each vector, and the cosine with it (at least 0)."""
        lengths = np.linalg.norm(vectors, axis=1)
        known = (lengths > 0) & (len(self.languages) > 0)
        if not self.languages:
            return [UNDETERMINED] * len(vectors), np.zeros(len(vectors))
        cosines = vectors @ self.prototypes.T / np.maximum(lengths, 1e-9)[:, None]
        best = cosines.argmax(axis=1)
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
        return names, np.where(known, cosines.max(axis=1).clip(0, 1), 0.0)


_vectors: dict[int, LetterVectors] = {}


def _letter_vectors(dimensions: int) -> LetterVectors:
    """Letter vectors of this process, made once."""
    if dimensions not in _vectors:
        _vectors[dimensions] = LetterVectors(dimensions)
    return _vectors[dimensions]


def fit(labelled: DataFrame, sample_rows: int = 4000, dimensions: int = 1024) -> LanguageProfiles:
    """Learn a prototype for each value of ``lang`` from about ``sample_rows`` rows of (doc_id, text, lang).

    Each language gets an equal share of the sample. Rows with a NULL text or
    language teach nothing. Tasks sum their texts' vectors, so only one vector
    for each language and task is shuffled.
    """
    rows = bounded_sample(labelled.where("text is not null and lang is not null"), sample_rows, "doc_id", "lang")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            vectors = _letter_vectors(dimensions).bundle(batch["text"].to_pylist())
            for lang in set(langs):
                own = vectors[[x == lang for x in langs]].sum(axis=0, dtype=np.float64)
                totals[lang] = totals.get(lang, 0) + own
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * dimensions, "place": np.arange(dimensions), "total": total})

    summed = rows.select("lang", "text").mapInArrow(sums, "lang string, place long, total double")
    found: dict[str, np.ndarray] = {}
    for row in summed.groupBy("lang", "place").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row["lang"], np.zeros(dimensions))[row["place"]] = row["total"]
    languages = tuple(sorted(lang for lang, total in found.items() if total.any()))
    prototypes = np.array([found[lang] / np.linalg.norm(found[lang]) for lang in languages], np.float32)
    return LanguageProfiles(languages, prototypes, dimensions)


def language(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each text."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = profiles.predict(_letter_vectors(profiles.dimensions).bundle([t or "" for t in texts.to_pylist()]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predicted.asNondeterministic()(text)


def identify_languages(docs: DataFrame, held_out: Column, sample_rows: int = 4000) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of ``docs`` (doc_id, text, lang).

    Rows where ``held_out`` is true or NULL are never learned from. A text
    without a letter (NULL and empty texts too) is ``und`` with score 0, as is
    every text when there is nothing to learn from.
    """
    held_out = F.coalesce(held_out, F.lit(True))
    profiles = fit(docs.where(~held_out).select("doc_id", "text", "lang"), sample_rows)
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`identify_languages` of the ``documents`` table, holding out one document in four."""
    docs = read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text", "lang")
    return identify_languages(docs, fold("doc_id", 4) == 2)
