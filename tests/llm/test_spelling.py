"""Spelling variants of made-up words against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from critgrid.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_directly(occurrences: list[str | None], least_length: int, least_count: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= least_length).items() if n >= least_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block_words", [20_000, 7])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng, words = random.Random(1), []
    for _ in range(12):
        word = "".join(rng.choices("aeérstz", k=rng.choice([4, 5, 6, 9])))
        for times in (150, 30, 6, 5, 1):
            words += [word] * times
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", "e", "xs", "ß"]) + word[place + rng.randrange(2) :]
    words += [None, "", "y" * 3000, "y" * 3001] * 5 + ["漢字仮名"] * 5 + ["漢字仮面"] * 25
    rows = [(word, "clash") for word in words]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n string"), least_length=4)
    want = variants_directly(words, 4, 5)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert any(root not in (word, form) and form for word, form, root, *_ in want)


def test_words_of_texts(spark):
    rows = [(1, "Kettle, KETTLE; kettle"), (2, "kettle-kettle kettlÉ 3kettle"), (3, None), (4, ""), (5, "kеttle")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(r) for r in spelling.text_variants(docs).collect()] == [("kettle", None, "kettle", 6, 0, None)]
    assert spelling.text_variants(docs.limit(0)).collect() == []
