"""Quality rules by brute force, and the classifier's gradients and held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from critgrid.llm import quality_classifier as qc
from critgrid.llm import quality_rules as qr
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count_directly(text: str) -> tuple[int, ...]:
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts_equal_direct_counting():
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choices(["a", "b", " ", " ", "\n", "é", "#", "\x1c", "　", "a a a a a a a a ", "\r"], k=rng.randint(0, 70)))
        words, letters, symbols, _, lines, repeated = qr.measure(text)
        assert (words, letters, symbols, lines, repeated) == count_directly(text)


def test_rules_adapt_to_their_group(spark):
    rng = random.Random(2)
    prose = lambda mark: " ".join(f"{w}{mark}" for w in rng.sample([f"w{i}" for i in range(500)], 60))
    # Made-up sources: one writes plain prose, one marks half of its words; only the first finds marks odd.
    rows = [(i, prose(""), "en", "plain") for i in range(60)] + [(100 + i, prose("") + " " + prose("#"), "en", "marked") for i in range(60)]
    rows += [(200, prose("#"), "en", "plain"), (201, "too short", "en", "plain"), (202, None, None, None), (203, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in qr.apply_quality_rules(docs, min_group=20).collect()}
    assert [i for i, r in got.items() if not r.kept and i < 200] == []
    assert not got[200].kept and not got[200].base_failed
    assert all(got[i].base_failed and not got[i].kept for i in (201, 202, 203))
    assert qr.apply_quality_rules(docs.limit(0)).count() == 0


def test_gradients_equal_differences():
    weights = {name: value.astype(np.float64) for name, value in qc.new_weights(3).items()}
    data = qc._padded(bytes(np.random.default_rng(1).integers(32, 120, 1300).astype(np.uint8)))
    loss = lambda w: -np.log(qc._combine(qc._half_maxima(data, w), w))
    for name, gradient in qc._gradients(data, 1, weights).items():
        place, values = np.unravel_index(np.abs(gradient).argmax(), gradient.shape), []
        for step in (1e-5, -1e-5):
            moved = weights[name].copy()
            moved[place] += step
            values.append(loss(weights | {name: moved}))
        assert abs((values[0] - values[1]) / 2e-5 - gradient[place]) < 1e-3 * abs(gradient[place]) + 1e-6


def test_classifier_on_held_out_documents(spark):
    source = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    rows = [r for r in qc.document_quality(spark, source).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_every_byte_is_scored_alike_in_any_batch():
    weights = qc.new_weights(5)
    texts = [None, "", "short", "x" * 700, "long text " * 40_000]
    assert np.allclose(qc.score_texts(texts, weights), [qc.score_texts([t], weights)[0] for t in texts])
    assert qc.train(["a"], [1])["out"][2] > 0 and qc.score_texts([], weights) == []
