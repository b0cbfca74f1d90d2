"""Hard negatives of small made-up vectors against scoring all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from critgrid.llm import hard_negatives as hn


def mined_directly(rows: dict[int, tuple[int, list[float]]], anchors: list[int]) -> set[tuple]:
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in rows.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    found = set()
    for a in anchors:
        order = sorted((i for i in rows if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            hard = [i for i in order if rows[i][0] != rows[a][0] and 80 * score(a, p) <= 100 * score(a, i) <= 100 * score(a, p)]
            found |= {(a, p, rank, n, score(a, p), score(a, n)) for rank, n in enumerate(hard[:5], 1)}
    return found


@pytest.mark.parametrize(("block_rows", "block_anchors"), [(32_768, 8_192), (60, 9)])
def test_mined_rows_equal_scoring_all(spark, monkeypatch, block_rows, block_anchors):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block_anchors)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = {i: (rng.choice([0, 0, 1, 2]), [round(c + rng.gauss(0, 0.3), 1) for c in rng.choice(centres)]) for i in range(400)}
    rows |= {400: (7, [1.0] * 6), 410: (1, [0.0] * 6), 411: (0, [9e5] * 6), 412: (1, [9e5] * 6), 420: (0, []), 430: (2, [0.5, 0.5]), **{i: rows[10] for i in range(440, 450)}}
    data = [(i, label, vector, 0) for i, (label, vector) in rows.items()]
    data += data[:30]  # repeated rows
    data += [(500, None, [1.0] * 6, 0), (510, 1, None, 0), (520, 1, [1.0, None], 0), (530, 1, [math.nan] * 6, 0), (540, 1, [math.inf] * 6, 0), (None, 1, [1.0] * 6, 0)]
    embeddings = spark.createDataFrame(data, "vec_id long, label int, embedding array<float>, rank int")
    got = [tuple(r) for r in hn.mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0).collect()]
    want = mined_directly(rows, [i for i in rows if i % 10 == 0])
    assert len(got) == len(want) > 100 and set(got) == want


def test_bounds_of_tight_clusters_lose_nothing():
    rng = np.random.default_rng(5)
    values = np.floor(rng.normal(0, 300, (8, 12))[rng.integers(0, 8, 6000)] + rng.normal(0, 4, (6000, 12)))
    rows = hn.Vectors(np.arange(6000), np.arange(6000) % 3, values, np.sqrt((values**2).sum(axis=1)))
    anchors = rows.take(np.arange(0, 6000, 50))
    every = hn.Searches(np.arange(120), np.full(120, -np.inf), np.full(120, np.inf))
    search, row, score = hn.search_tree(anchors, rows, every, True, 5)
    for i in range(120):
        scores = values @ anchors.values[i]
        others = np.flatnonzero((rows.labels == anchors.labels[i]) & (rows.ids != anchors.ids[i]))
        best = others[np.lexsort((others, -scores[others]))[:5]]
        assert row[search == i].tolist() == best.tolist() and score[search == i].tolist() == scores[best].tolist()


def test_no_rows(spark):
    embeddings = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.mine_hard_negatives(embeddings, F.lit(True)).collect() == []
