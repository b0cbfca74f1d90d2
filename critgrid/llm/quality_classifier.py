"""Text quality from raw bytes: a small convolutional network in numpy.

Each byte has a learned vector. Learned filters slide over the bytes; their
responses are max-pooled in overlapping chunks that cover the whole text. A
small dense layer turns each chunk's maxima into evidence, and the strongest
and the mean evidence of all chunks give the probability that the text is good.

The network is trained on the driver from a bounded sample of labelled texts
and sent to the tasks (about 30 KB).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, LABELS, bounded_sample, fold, read_columns

#: Bytes in half a chunk; chunks are two halves long and start at every half.
HALF = 256

#: Bytes a filter sees, and the step between its places.
WIDTH, STEP = 8, 2

#: Sizes of a byte's vector, of the filter bank and of the dense layer.
DEPTH, FILTERS, HIDDEN = 8, 48, 24

#: Bytes scored at a time; longer texts are scored part by part.
BLOCK = 1 << 18

Weights = dict[str, np.ndarray]


def new_weights(seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"bytes": (256, DEPTH), "filters": (WIDTH * DEPTH, FILTERS), "bias": (FILTERS,), "dense": (FILTERS, HIDDEN), "dense_bias": (HIDDEN,), "evidence": (HIDDEN,), "out": (3,)}
    weights = {name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    return weights | {"bytes": rng.normal(0, 1, (256, DEPTH)).astype(np.float32), "out": np.array([1, 1, 0], np.float32)}


def _windows(data: np.ndarray, weights: Weights) -> np.ndarray:
    """What the filters see at each place of ``data``, whose length is a multiple of HALF."""
    padded = np.concatenate((data, np.zeros(WIDTH - STEP, np.uint8)))
    vectors = weights["bytes"][padded].ravel()
    return np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DEPTH)[:: STEP * DEPTH]


def _responses(data: np.ndarray, ends: np.ndarray, weights: Weights) -> np.ndarray:
    """Each filter's response at every place of every half chunk.

    ``ends`` are the half chunks after which a text ends. The last places
    there would see the next text and don't count; they hold no byte of their own.
    """
    found = (np.ascontiguousarray(_windows(data, weights)) @ weights["filters"]).reshape(-1, HALF // STEP, FILTERS)
    found[ends - 1, -(WIDTH // STEP - 1) :] = -np.inf
    return found


def _half_maxima(data: np.ndarray, weights: Weights, ends: np.ndarray | None = None) -> np.ndarray:
    """Each filter's greatest response in every half chunk."""
    return _responses(data, np.array([len(data) // HALF]) if ends is None else ends, weights).max(axis=1)


def _padded(data: bytes) -> np.ndarray:
    """The bytes, filled up to whole half chunks with at least as many zeros as a filter reaches ahead."""
    ahead = WIDTH - STEP
    return np.frombuffer(data + bytes(ahead + -(len(data) + ahead) % HALF), np.uint8)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _chunks(halves: np.ndarray) -> np.ndarray:
    """Maxima of overlapping chunks from those of their halves; a text of one half is one chunk."""
    return np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves


def _combine(halves: np.ndarray, weights: Weights) -> float:
    pooled = np.maximum(_chunks(halves) + weights["bias"], 0)
    evidence = np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0) @ weights["evidence"]
    return float(_sigmoid(weights["out"] @ np.array([evidence.max(), evidence.mean(), 1])))


def score_texts(texts: list[str | None], weights: Weights) -> list[float]:
    """Probability that each text is good. Every byte is seen; a NULL text counts as empty."""
    scores, waiting, held = [], [], 0

    def flush() -> None:
        ends = np.cumsum([len(data) // HALF for data in waiting])
        maxima = _half_maxima(np.concatenate(waiting), weights, ends)
        scores.extend(_combine(part, weights) for part in np.split(maxima, ends[:-1]))
        waiting.clear()

    for text in texts:
        data = _padded((text or "").encode())
        if held + len(data) > BLOCK and waiting:
            flush()
            held = 0
        if len(data) > BLOCK:
            parts = [_half_maxima(data[start : start + BLOCK], weights) for start in range(0, len(data), BLOCK)]
            scores.append(_combine(np.concatenate(parts), weights))
        else:
            waiting.append(data)
            held += len(data)
    if waiting:
        flush()
    return scores


def _gradients(data: np.ndarray, label: int, weights: Weights) -> Weights:
    """Gradients of one text's log loss, by the chain rule through the maxima."""
    windows = _windows(data, weights)
    found = _responses(data, np.array([len(data) // HALF]), weights)
    where = found.argmax(axis=1) + np.arange(len(found))[:, None] * (HALF // STEP)
    halves = found.max(axis=1)
    if len(halves) > 1:
        where = np.where(halves[:-1] >= halves[1:], where[:-1], where[1:])
    raw = _chunks(halves) + weights["bias"]
    pooled = np.maximum(raw, 0)
    dense = pooled @ weights["dense"] + weights["dense_bias"]
    active = np.maximum(dense, 0)
    evidence = active @ weights["evidence"]
    top, count = evidence.argmax(), len(evidence)
    summary = np.array([evidence[top], evidence.mean(), 1], np.float32)
    error = np.float32(_sigmoid(weights["out"] @ summary) - label)

    to_evidence = np.full(count, error * weights["out"][1] / count, np.float32)
    to_evidence[top] += error * weights["out"][0]
    to_dense = np.outer(to_evidence, weights["evidence"]) * (dense > 0)
    to_pooled = to_dense @ weights["dense"].T * (raw > 0)
    chosen, filters = where.ravel(), np.tile(np.arange(FILTERS), len(where))
    seen = windows[chosen] * to_pooled.ravel()[:, None]
    to_filters = seen.reshape(len(where), FILTERS, -1).sum(axis=0).T
    to_window = (weights["filters"].T[filters] * to_pooled.ravel()[:, None]).reshape(-1, WIDTH, DEPTH)
    to_bytes = np.zeros_like(weights["bytes"])
    places = chosen[:, None] * STEP + np.arange(WIDTH)
    np.add.at(to_bytes, np.concatenate((data, np.zeros(WIDTH, np.uint8)))[places], to_window)
    return {"bytes": to_bytes, "filters": to_filters, "bias": to_pooled.sum(axis=0), "dense": pooled.T @ to_dense, "dense_bias": to_dense.sum(axis=0), "evidence": active.T @ to_evidence, "out": error * summary}


def train(texts: list[str], labels: list[int], updates: int = 1000, batch: int = 16, rate: float = 3e-3, seed: int = 11) -> Weights:
    """Fit the network by ``updates`` steps of Adam on equal numbers of good and bad texts."""
    weights, rng = new_weights(seed), np.random.default_rng(seed)
    data = [_padded(text.encode()) for text in texts]
    classes = [[i for i, label in enumerate(labels) if label == kind] for kind in (0, 1)]
    if not all(classes):
        return weights | {"out": np.array([0, 0, 9 if classes[1] else -9 if classes[0] else 0], np.float32)}
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, updates + 1):
        drawn = [(i, kind) for kind in (0, 1) for i in rng.choice(classes[kind], batch // 2)]
        totals = {name: np.zeros_like(value) for name, value in weights.items()}
        for i, kind in drawn:
            for name, value in _gradients(data[i], kind, weights).items():
                totals[name] += value / batch
        pace = rate * min(1.0, 2 * (1 - step / (updates + 1))) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, gradient in totals.items():
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.999 * second[name] + 0.001 * gradient**2
            weights[name] = weights[name] - (pace * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return weights


def fit(sample: DataFrame, longest_text: int = 1 << 16) -> Weights:
    """Train on the rows of ``sample`` (doc_id, text, quality), which the driver reads, whose text has at most ``longest_text`` characters.

    NULL texts count as empty.
    """
    rows = sample.where(F.coalesce(F.length("text"), F.lit(0)) <= longest_text).orderBy("doc_id", "text").collect()
    return train([r["text"] or "" for r in rows], [r["quality"] for r in rows])


def quality_score(text: Column, weights: Weights) -> Column:
    """Probability that each text is good."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts.to_pylist(), weights), pa.float64())

    return scores.asNondeterministic()(text)


def training_rows(spark: SparkSession, source_dir: str, docs: DataFrame, sample_rows: int = 3000) -> DataFrame:
    """(doc_id, text, quality) of about ``sample_rows`` labelled documents, half of them good.

    Only four documents in five, by a hash of doc_id, may be learned from. The
    sample has the same size for any number of labels. It is drawn from the labels alone, so no text
    is moved but those drawn. Labels other than 0 and 1 are not used.
    """
    labels = read_columns(spark, source_dir, LABELS, "doc_id", "quality").where((fold("doc_id", 5) != 0) & F.col("quality").isin(0, 1))
    drawn = bounded_sample(labels, sample_rows, "doc_id", "quality")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the ``labels`` of four documents in five.

    ``predicted`` is 1 from ``threshold`` on. Empty and NULL texts get the
    score of an empty text. A NULL doc_id counts as held out.
    """
    docs = read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text")
    weights = fit(training_rows(spark, source_dir, docs))
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(True)).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
