"""Exact n-gram Jaccard similarity join over parity sketches.

A text is the set of its word shingles. The set's hashes are dealt into a
fixed number of blocks and XORed together in each. One shingle that only one of
two sets has changes one block, so the number of blocks in which two sketches
differ is at most their symmetric difference. Two sets that are similar enough
differ in at most ``d`` shingles for their size, so with more than ``d`` blocks at least one
block is equal (pigeonhole). An equi-join on (size band, block, value) therefore
finds every similar pair; a second, bitwise parity sketch discards most others,
and the sets themselves decide.

Links are gathered into connected components. Equal sets are one node from
the start. Nodes that share a block value are first compared with two hubs of
that value only, which joins most of a group of near copies in linear work; then
only pairs that still lie in different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, read_columns, stored
from critgrid.operators.components import components

#: 64-bit words in the short bitwise parity sketch, and at least in the long one.
PARITY_WORDS = 8

#: Greatest size of a band over its smallest.
BAND_GROWTH = 1.5

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes.maketrans(_UPPER, _LOWER)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (the finalizer of splitmix64)."""
    values = values + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle, one without words has none.

    Words are parted by blanks, tabs and line ends; A-Z count as a-z.
    """
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        rolled = mix(rolled) + hashes[place : len(words) - size + 1 + place]
    return np.unique(mix(rolled))


@lru_cache
def bands(percent: int, sizes: int) -> list[tuple[int, int, int]]:
    """(greatest size, greatest symmetric difference, blocks) of every size band that sets of up to ``sizes`` shingles meet in.

    There are more blocks than the difference needs: enough that, even in the
    smallest sets, blocks without a shingle don't use up the ones that must be equal.
    """
    top, found = (100 + percent) // (2 * (100 - percent)) if percent < 100 else sizes, []
    below = 0
    while True:
        differing = 2 * top * (100 - percent) // (100 + percent)
        blocks, smallest = differing + 1, max(1, below * percent // 100)
        while blocks < differing + 2 + 1.5 * blocks * exp(-smallest / blocks) and blocks < 2 * differing + 2:
            blocks += 1
        found.append((top, differing, blocks))
        if top > sizes * 100 // percent:
            return found
        below, top = top, max(top + 1, int(top * BAND_GROWTH))


def block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The values by which a set meets every other set that is similar by ``percent``, equal ones aside."""
    size, below, keys = len(hashes), 0, []
    for band, (top, differing, count) in enumerate(bands(percent, 1 << size.bit_length())):
        if differing and size <= top and size * 100 // percent > below:
            blocks = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1])))
            values = np.zeros(count, np.uint64)
            values[blocks[starts]] = np.bitwise_xor.reduceat(mix(hashes, 1), starts)
            found = mix(values ^ mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40), 2))
            # Empty blocks are equal in many sets. They are needed only where all others may differ.
            keys.append(found if len(starts) <= differing else found[blocks[starts]])
        below = top
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def parity(hashes: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Bit i of 64 * ``words`` tells whether an odd number of hashes fall on i."""
    counts = np.bincount((mix(hashes, 3) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def long_parity(hashes: np.ndarray) -> np.ndarray:
    """A parity sketch with two to four bits for each hash, so that it tells long sets apart as well as short ones.

    Its number of words is a power of two: the XOR of its halves is the sketch of half the length.
    """
    return parity(hashes, max(PARITY_WORDS, 1 << (len(hashes) // 32).bit_length()))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _identity(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits that tell one set from another."""
    return int(mix(hashes, 4).sum()), int(np.bitwise_xor.reduce(mix(hashes, 5)))


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, the identity of the set (sum, xor) and its parity sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch["text"]]
            identity = np.array([_identity(s) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(identity[:, 0]), pa.array(identity[:, 1]), _lists([parity(s) for s in sets]), _lists([long_parity(s) for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum", "xor", "parity", "long_parity"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, sum long, xor long, parity array<long>, long_parity array<long>")


def _keyed(docs: DataFrame, size: int, percent: int, remembered: int = 1_000_000) -> DataFrame:
    """(doc_id, key) for the block keys of each set.

    A task passes over sets that it has just seen, so a large group of copies
    gives one row for each task and key, not for each copy.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            ids, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                hashes = shingles(text.as_py(), size)
                identity = _identity(hashes)
                if identity not in seen:
                    seen = seen if len(seen) < remembered else set()
                    seen.add(identity)
                    found.append(block_keys(hashes, percent))
                    ids.append(np.full(len(found[-1]), doc))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "key"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keys, "doc_id long, key long")


def _shared(keyed: DataFrame) -> DataFrame:
    """(block, doc_id) of the documents that share a key; keys that the same documents share are one block.

    Every key crosses the network once. A task reads its keys in order, so it
    holds a few batches at most, however many documents have a key.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = docs = np.empty(0, np.int64)
        long_key = None
        for batch in chain(batches, [None]):
            cut = len(keys)
            if batch is not None:
                if not batch.num_rows:
                    continue
                keys, docs = np.concatenate((keys, batch["key"].to_numpy())), np.concatenate((docs, batch["doc_id"].to_numpy()))
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut == 0 and len(keys) > batch.num_rows:
                    long_key, cut = keys[0], len(keys) - 1
            if cut:
                starts = np.flatnonzero(np.concatenate(([True], keys[1:cut] != keys[: cut - 1])))
                lengths = np.diff(np.append(starts, cut))
                blocks = np.add.reduceat(mix(docs[:cut].view(np.uint64), 6), starts).view(np.int64)
                known = keys[starts] == long_key if long_key is not None else np.zeros(len(starts), bool)
                blocks = np.where(known, keys[starts], blocks)
                kept = np.repeat((lengths > 1) | known, lengths)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(blocks, lengths)[kept]), pa.array(docs[:cut][kept])], ["block", "doc_id"])
            keys, docs = keys[cut:], docs[cut:]

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(runs, "block long, doc_id long").distinct()


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """node (the doc_id) and its shingles' hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists([shingles(t.as_py(), size) for t in batch["text"]])], ["node", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "node long, hashes array<long>")


def _may_link(percent: int, differing: Column) -> Column:
    """Whether the sizes of ``a`` and ``b`` and a lower bound of their symmetric difference allow the similarity."""
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    sizes = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    return sizes & (differing * (100 + percent) <= total * (100 - percent))


def _short_distance() -> Column:
    """Bits in which the short sketches of ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))


def _long_distance() -> Column:
    """Bits in which the long sketches of ``a`` and ``b`` differ; the longer one is halved first. 0 if they still have unlike lengths."""

    def xor(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    def fitted(own: str, other: str) -> Column:
        half = (F.size(own) / 2).cast("int")
        return F.when(F.size(own) > F.size(other), F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), xor)).otherwise(F.col(own))

    bits = F.zip_with(fitted("a.long_parity", "b.long_parity"), fitted("b.long_parity", "a.long_parity"), xor)
    return F.aggregate(bits, F.lit(0), lambda total, word: total + F.coalesce(F.bit_count(word), F.lit(0)))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar by ``percent``."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("a_set")), "a").join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("b_set")), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def link_similar(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two rows link when their shingle sets' intersection is at least
    ``percent`` of the union; component_id is the smallest doc_id reachable by
    links. Rows without words (NULL and empty texts) have no shingles and link with
    nothing. A repeated doc_id is one node. Rows with a NULL doc_id keep a
    NULL component_id.
    """
    sketches = stored(_sketched(docs, size), "shingle-sketches")
    identity = ["n_shingles", "sum", "xor"]
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = linkable.groupBy(*identity).agg(F.min("doc_id").alias("node"), F.first("parity").alias("parity"), F.first("long_parity").alias("long_parity"))
    nodes = stored(nodes, "shingle-sets")
    sketch = nodes.select("node", "n_shingles", "parity")

    met = stored(_shared(_keyed(docs, size, percent)), "shared-blocks")
    named = linkable.select("doc_id", *identity).join(nodes.select("node", *identity), identity).select("doc_id", "node")
    groups = stored(met.join(named, "doc_id").select("block", "node").distinct(), "block-members")

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough; only texts that the long sketches leave are read again."""
        sized = nodes.select("node", "n_shingles", "long_parity")
        both = pairs.distinct().join(sized.withColumnRenamed("node", "a").alias("a"), "a").join(sized.withColumnRenamed("node", "b").alias("b"), "b")
        pairs = stored(both.where(_may_link(percent, _long_distance())).select("a", "b"), "possible-pairs")
        members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        wanted = docs.select("doc_id", "text").join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return stored(_verified(pairs, stored(_sets(wanted, size), "shingle-hashes"), percent), "similar-pairs")

    ends = groups.join(groups.groupBy("block").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high"), "block")
    hubs = ends.select(F.col("low").alias("a"), F.col("node").alias("b")).unionByName(ends.select(F.col("node").alias("a"), F.col("high").alias("b")))
    links = similar(hubs.where("a < b"))
    labels = stored(components(links), "similar-components")

    labelled = groups.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_blocks = labelled.groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("block")
    rest = stored(labelled.join(open_blocks, "block").join(sketch, "node"), "open-blocks")
    apart = F.col("a.label") < F.col("b.label")
    pairs = rest.alias("a").join(rest.alias("b"), (F.col("a.block") == F.col("b.block")) & apart & _may_link(percent, _short_distance()))
    more = similar(pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")))
    found = stored(components(links.unionByName(more)), "similar-components")

    classes = nodes.select(*identity, "node").join(found, "node", "left").select(*identity, F.coalesce("label", "node").alias("component_id"))
    joined = linkable.select("doc_id", *identity).join(classes, identity)
    others = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.select("doc_id", "n_shingles", "component_id").unionByName(others)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`link_similar` of the ``documents`` table: three-word shingles, similarity 90 %."""
    return link_similar(read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text"))
