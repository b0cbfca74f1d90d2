"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

A score is an inner product of integer vectors. Every anchor is to be compared
with all rows, so anchors and rows are dealt into blocks and each pair of blocks
meets in a task of bounded size. There the anchors form a minimum spanning tree. A
row's score at a parent anchor, plus or minus the length of the edge times the row's
norm, bounds its score at the child (Cauchy-Schwarz). Only rows whose bounds overlap
the scores that the child looks for are scored again.

Anchors are rows themselves, so the scores among the anchors of a task tell
what the best rows must reach at least. That keeps the results of a task short.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critgrid.llm.common import stored

#: Rows and anchors that meet in one task.
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 8_192

#: Anchors in one tree, and rows scored at a time.
TREE_ANCHORS = 512
SLICE_ROWS = 4_096

#: Share of rows within the bounds from which a whole matrix product is cheaper than single scores.
_DENSE = 0.2


@dataclass
class Vectors:
    """Rows of one block: ids, labels, integer vectors and their norms."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], self.norms[rows])


@dataclass
class Searches:
    """What anchors look for: the ``most`` best rows with scores from ``low`` to ``high``; several searches may share an anchor."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def read_vectors(table: pa.Table, scale: int) -> Vectors:
    """Vectors of a table (vec_id, label, embedding) with components ``floor(scale * x)``; shorter vectors are filled up with zeros."""
    column = table["embedding"].combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.zeros((len(lengths), int(lengths.max(initial=0))))
    values[np.arange(values.shape[1]) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return Vectors(table["vec_id"].to_numpy(), table["label"].to_numpy(), values, np.sqrt((values**2).sum(axis=1)))


def align(a: Vectors, b: Vectors) -> None:
    """Give both the same number of components, and a type in which their inner products are exact."""
    width = max(a.values.shape[1], b.values.shape[1])
    exact = np.float64 if a.norms.max(initial=0) * b.norms.max(initial=0) < 2**53 else np.int64
    for side in (a, b):
        side.values = np.pad(side.values, ((0, 0), (0, width - side.values.shape[1]))).astype(exact)


def spanning_tree(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, edge length and depth of every row in a minimum spanning tree rooted at row 0 (Prim's algorithm)."""
    values = values.astype(np.float64)
    squares = (values**2).sum(axis=1)
    distance = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * values @ values.T))
    parent, depth = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    nearest = distance[0].copy()
    open_rows = np.ones(len(values), bool)
    open_rows[0] = False
    for _ in range(len(values) - 1):
        row = int(np.where(open_rows, nearest, np.inf).argmin())
        open_rows[row] = False
        depth[row] = depth[parent[row]] + 1
        closer = open_rows & (distance[row] < nearest)
        nearest[closer], parent[closer] = distance[row][closer], row
    return parent, nearest, depth


def _raised(anchors: Vectors, searches: Searches, same_label: bool, most: int) -> np.ndarray:
    """The searches' lowest scores, raised to what ``most`` of the anchors reach within each search."""
    scores = anchors.values @ anchors.values.T
    other = (anchors.labels == anchors.labels[:, None]) != same_label
    np.fill_diagonal(other, True)
    low = searches.low.copy()
    for i, anchor in enumerate(searches.anchor):
        found = scores[anchor][~other[anchor] & (scores[anchor] >= low[i]) & (scores[anchor] <= searches.high[i])]
        if len(found) >= most:
            low[i] = np.partition(found, -most)[-most]
    return low


def search_tree(anchors: Vectors, rows: Vectors, searches: Searches, same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, row, score) of every row that can be among the ``most`` best of a search.

    Rows count if they have the anchor's label or, without ``same_label``,
    another one. An anchor never finds itself.
    """
    low = _raised(anchors, searches, same_label, most)
    least, greatest = np.full(len(anchors.ids), np.inf), np.full(len(anchors.ids), -np.inf)
    np.minimum.at(least, searches.anchor, low)
    np.maximum.at(greatest, searches.anchor, searches.high)
    parent, edge, depth = spanning_tree(anchors.values)
    edge = edge * (1 + 1e-9) + 1e-6  # roundings must not narrow the bounds
    levels = [np.flatnonzero(depth == level) for level in range(depth.max() + 1)]

    pairs: list[np.ndarray] = [np.empty((3, 0))]
    for start in range(0, len(rows.ids), SLICE_ROWS):
        part = rows.take(slice(start, start + SLICE_ROWS))
        under, over = np.empty((2, len(anchors.ids), len(part.ids)))
        for level in levels:
            if level[0] == 0:
                under[level], over[level] = -np.inf, np.inf
            else:
                reach = edge[level, None] * part.norms
                under[level], over[level] = under[parent[level]] - reach, over[parent[level]] + reach
            wanted = (over[level] >= least[level, None]) & (under[level] <= greatest[level, None])
            wanted &= ((part.labels == anchors.labels[level, None]) == same_label) & (part.ids != anchors.ids[level, None])
            if level[0] == 0 or wanted.mean() > _DENSE:
                scores = anchors.values[level] @ part.values.T
                under[level] = over[level] = scores
                a, b = np.nonzero(wanted & (scores >= least[level, None]) & (scores <= greatest[level, None]))
                exact = scores[a, b]
            else:
                a, b = np.nonzero(wanted)
                exact = (anchors.values[level[a]] * part.values[b]).sum(axis=1)
                under[level[a], b] = over[level[a], b] = exact
            pairs.append(np.stack((level[a], b + start, exact)))
    anchor, row, score = np.concatenate(pairs, axis=1)
    anchor, row = anchor.astype(np.int64), row.astype(np.int64)

    # Each pair goes to those of its anchor's searches that its score fits.
    order = np.argsort(anchor, kind="stable")
    anchor, row, score = anchor[order], row[order], score[order]
    found = []
    for i, wanted_by in enumerate(searches.anchor):
        first, last = np.searchsorted(anchor, (wanted_by, wanted_by + 1))
        fits = first + np.flatnonzero((score[first:last] >= low[i]) & (score[first:last] <= searches.high[i]))
        best = fits[np.lexsort((rows.ids[row[fits]], -score[fits]))[:most]]
        found.append(np.stack((np.full(len(best), i), best)))
    search, pair = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return search, row[pair], score[pair].astype(np.int64)


def _in_trees(anchors: Vectors, rows: Vectors, searches: Searches, same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`search_tree` for any number of anchors. Those of one label share trees where they can."""
    align(anchors, rows)
    order = np.lexsort((anchors.ids, anchors.labels))
    found = [np.empty((3, 0), np.int64)]
    for start in range(0, len(order), TREE_ANCHORS):
        members = order[start : start + TREE_ANCHORS]
        place = np.full(len(anchors.ids), -1)
        place[members] = np.arange(len(members))
        own = np.flatnonzero(place[searches.anchor] >= 0)
        search, row, score = search_tree(anchors.take(members), rows, Searches(place[searches.anchor[own]], searches.low[own], searches.high[own]), same_label, most)
        found.append(np.stack((own[search], row, score)))
    search, row, score = np.concatenate(found, axis=1)
    return search, row, score


def _positives(most: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """(anchor_id, vec_id, score): the best rows of a block with each anchor's label."""
        ours, theirs = read_vectors(anchors, scale), read_vectors(rows, scale)
        every = Searches(np.arange(len(ours.ids)), np.full(len(ours.ids), -np.inf), np.full(len(ours.ids), np.inf))
        found, row, score = _in_trees(ours, theirs, every, True, most)
        return pa.table({"anchor_id": ours.ids[found], "vec_id": theirs.ids[row], "score": score})

    return search


def _negatives(most: int, scale: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """(anchor_id, positive_id, positive_score, negative_id, negative_score): the best rows of a block with another label, for each positive."""
        ours, theirs = read_vectors(anchors, scale), read_vectors(rows, scale)
        lists = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        ids, scores = (lists.flatten().field(name).to_numpy() for name in ("vec_id", "score"))
        windows = Searches(owner, -(-percent * scores // 100).astype(np.float64), scores.astype(np.float64))
        found, row, score = _in_trees(ours, theirs, windows, False, most)
        return pa.table({"anchor_id": ours.ids[owner[found]], "positive_id": ids[found], "positive_score": scores[found], "negative_id": theirs.ids[row], "negative_score": score})

    return search


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and embedding of rows that have all three and only finite components, one for each vec_id (the smallest label and vector)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return one.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for ``embeddings`` (vec_id, label, embedding).

    A score is the inner product of two rows' vectors with components
    ``floor(scale * x)``; it must fit in 64 bits. Higher scores come first, then smaller ids. An anchor's
    positives are its best other rows of the same label. For each of them the best rows of another label
    are returned whose score is ``percent`` % of the positive's or more and not above it; ``rank`` counts from 1.

    Rows with a NULL id, label or vector, or with a NULL, NaN or infinite component, take no part. Rows with the same id
    count once. Shorter vectors count as filled up with zeros.
    """
    rows = stored(usable_vectors(embeddings), "vectors")
    anchors = rows.where(is_anchor)
    row_blocks, anchor_blocks = (max(1, ceil(df.count() / size)) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    of_rows, of_anchors = (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) for blocks in (row_blocks, anchor_blocks))

    def everywhere(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    def meet(looking: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Every block of anchors with every block of rows."""
        theirs = rows.withColumn("row_block", of_rows).withColumn("anchor_block", everywhere(anchor_blocks))
        ours = looking.withColumn("anchor_block", of_anchors).withColumn("row_block", everywhere(row_blocks))
        return theirs.groupBy("row_block", "anchor_block").cogroup(ours.groupBy("row_block", "anchor_block")).applyInArrow(search, schema)

    def best(df: DataFrame, score: str, then: str, most: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), then)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = best(meet(anchors, _positives(positives, scale), "anchor_id long, vec_id long, score long"), "score", "vec_id", positives, "anchor_id")
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    looking = stored(anchors.join(lists, "vec_id"), "anchors-with-positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = best(meet(looking, _negatives(negatives, scale, percent), schema), "negative_score", "negative_id", negatives, "anchor_id", "positive_id")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
