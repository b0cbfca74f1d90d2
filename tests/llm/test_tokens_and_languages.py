"""Tokenizing against the tiktoken library, and language prediction on held-out texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from critgrid.llm import bpe, language_id
from critgrid.llm.common import fold
from tests.conftest import data_dir

RANKS = bpe.read_ranks()
SMALL = bpe.TreeBpe(RANKS, leaf=3, long_run=6)
PARTS = ["a", "b", " ", "  ", "\n", "'re", "'", "ll", "é", "ß", "中", "文", "1", "23", "!", "\x1c", "　", "the ", "tion", "🎉", "\t"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=60).map("".join) | st.text(max_size=80))
def test_tree_encoding_equals_tiktoken(text):
    ids = SMALL.encode(text)
    assert ids == SMALL._encoding.encode_ordinary(text)
    assert SMALL.decode(ids) == text.encode()


@pytest.mark.parametrize("text", [" " * 300_000, "ab" * 100_000, "中文" * 50_000, "word " * 50_000])
def test_very_long_texts_round_trip(text):
    tree = bpe.TreeBpe(RANKS)
    assert tree.decode(tree.encode(text)) == text.encode()


def test_odd_rows(spark):
    rows = [(1, "a cat", "x"), (1, "a cat", "x"), (2, None, "y"), (3, "", None), (None, "b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = bpe.tokenize(docs, RANKS).withColumn("again", bpe.decode(F.col("token_ids"), RANKS)).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded), bytes(r.again)) for r in got) == [(0, b"b", b"b"), (1, b"a cat", b"a cat"), (1, b"a cat", b"a cat"), (2, b"", b""), (3, b"", b"")]
    assert bpe.token_digests(docs.limit(0), RANKS).count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    found = language_id.identify_languages(docs, fold("doc_id", 4) == 2).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", "de"), (5, "12 34 !", None), (5, "12 34 !", None), (None, "the dog", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "und")]
    assert {r.lang_pred for r in language_id.identify_languages(docs, F.lit(True)).collect()} == {"und"}


def test_long_text_is_bundled_whole():
    vectors = language_id.LetterVectors(64)
    text = "".join(random.Random(1).choices("abc de", k=language_id._BLOCK + 5000))
    direct = vectors.bind(vectors.ngrams(text)).sum(axis=0)
    assert abs(vectors.bundle([text])[0] - direct).max() <= 8
