"""Find benchmark passages in documents by the word sequences they share.

A benchmark item is known by its shingles, runs of five words, each weighted
less when several items share it. A document contains the item where a stretch of the
item's length has at least the accepted share of that weight.

Such a stretch can lack only a small share of the item's shingles. So each item is indexed
by just enough of them to weigh more than that share, the rarest first: wherever the edits
are, at least one indexed shingle is left. Each hit is then decided on all shingles
around it.

Items of a few words can't be told from ordinary prose by a share of their words. They count
where they are a whole line or sentence, or several in a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import BENCHMARK, DOCUMENTS, read_columns
from critgrid.llm.jaccard_join import mix

#: Words hashed together as one shingle of the final comparison.
SHINGLE = 5

#: Words by which a stretch may be longer than the item.
SLACK = 4

#: Leading bits of a hash by which most words of a text are ruled out at once.
_FILTER_BITS = 20

_PUNCTUATION = bytes(i for i in range(33, 127) if not chr(i).isalnum())

#: Blanks and punctuation outside ASCII, and letters of scripts without blanks between words (Thai, Lao, Burmese, Khmer, Chinese, Japanese).
_BLANKS = r"\u0085\u00a0\u1680\u2000-\u200b\u2026\u2028\u2029\u202f\u205f\u3000-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
_LETTERS = r"\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_BLANK, _UNSPACED = re.compile(f"[{_BLANKS}]+"), re.compile(f"([{_LETTERS}])")

#: Ends of lines and sentences.
_END = re.compile(rf"""[\r\n\u0085\u2028\u2029\u3002\uff01\uff1f\uff1a\uff1b]+|[.!?:;\u2026]+["')\]]*(?=[ \t\r\n\f\v{_BLANKS}{_LETTERS}]|\Z)""")


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word, in lower case and without ASCII punctuation.

    In scripts without blanks between words each character is a word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _BLANK.sub(" ", text))
    words = text.encode().translate(None, _PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _bounds(text: str) -> np.ndarray:
    """The numbers of words before each line and sentence, and before the text's end."""
    return np.unique(np.cumsum([0, *(len(word_hashes(part)) for part in _END.split(text))]))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    size = min(SHINGLE, len(words))
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        rolled = mix(rolled) + words[place : place + len(rolled)]
    return rolled


class BenchmarkIndex:
    """Shingles of a block of benchmark items, small enough to travel with each task.

    Items of fewer than ``least_words`` words are found only as whole lines or
    sentences with exactly their words.
    """

    def __init__(self, items: list[tuple[int, str | None]], threshold: float = 0.8, least_words: int = 8):
        self.threshold = threshold
        every_item = [(item, word_hashes(text)) for item, text in items]
        hashed = [(item, words) for item, words in every_item if len(words) >= least_words]
        short = [(item, words) for item, words in every_item if 0 < len(words) < least_words]
        self.ids = [item for item, _ in hashed + short]
        #: Numbers of the short items by their words.
        self.short: dict[bytes, list[int]] = {}
        for number, (_, words) in enumerate(short, len(hashed)):
            self.short.setdefault(words.tobytes(), []).append(number)
        self.short_lengths = sorted({len(words) for _, words in short})
        self.lengths = [len(words) for _, words in hashed]
        shingles = [np.unique(shingle_hashes(words), return_index=True) for _, words in hashed]
        every, counts = np.unique(np.concatenate([s for s, _ in shingles]), return_counts=True) if shingles else (np.empty(0), np.empty(0))
        #: Each item's shingles, their first places in the item, and their weights: less for a shingle that several items share.
        self.shingles = [(s, places, 1 / counts[np.searchsorted(every, s)]) for s, places in shingles]
        indexed = [known[self._telling(weights)] for known, _, weights in self.shingles]
        keys = np.concatenate([*indexed, np.empty(0, np.uint64)])
        owners = np.repeat(np.arange(len(indexed)), np.array([len(part) for part in indexed], int))
        order = np.argsort(keys, kind="stable")
        self.items = owners[order]
        self.keys, self.starts = np.unique(keys[order], return_index=True)
        self.starts = np.append(self.starts, len(keys))
        self.used = np.zeros(1 << _FILTER_BITS, bool)
        self.used[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def _telling(self, weights: np.ndarray) -> np.ndarray:
        """The fewest shingles of which an accepted stretch has at least one."""
        order = np.argsort(-weights, kind="stable")
        spare = (1 - self.threshold + 1e-6) * weights.sum()
        return order[: np.searchsorted(np.cumsum(weights[order]), spare, "right") + 1]

    def _hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (place, item's number) where an indexed shingle stands."""
        places = np.flatnonzero(self.used[shingles >> np.uint64(64 - _FILTER_BITS)])
        if not len(places):
            return places, places
        entries = np.minimum(np.searchsorted(self.keys, shingles[places]), len(self.keys) - 1)
        same = self.keys[entries] == shingles[places]
        places, entries = places[same], entries[same]
        counts = self.starts[entries + 1] - self.starts[entries]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(places, counts), self.items[np.repeat(self.starts[entries], counts) + within]

    def _best(self, shingles: np.ndarray, number: int) -> tuple[int, float]:
        """The item's place in these shingles of a text, and its similarity, in the first best stretch."""
        known, offsets, weights = self.shingles[number]
        entries = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        places = np.flatnonzero(known[entries] == shingles)
        entries = entries[places]
        # A shingle counts once in a stretch: for the starts after its previous place.
        order = np.argsort(entries, kind="stable")
        before = np.full(len(places), -1)
        repeated = np.flatnonzero(entries[order][1:] == entries[order][:-1])
        before[order[repeated + 1]] = places[order[repeated]]
        length = self.lengths[number] + SLACK - SHINGLE + 1
        change = np.zeros(len(shingles) + 1)
        np.add.at(change, np.maximum(before, places - length) + 1, weights[entries])
        np.add.at(change, places + 1, -weights[entries])
        start = int(np.argmax(np.round(np.cumsum(change), 9)))
        inside = (places >= start) & (places < start + length)
        first = np.flatnonzero(inside)[0]
        similarity = float(weights[np.unique(entries[inside])].sum() / weights.sum())
        return int(places[first] - offsets[entries[first]]), similarity

    def _whole(self, text: str, words: np.ndarray) -> dict[int, tuple[int, float]]:
        """The first place of every short item that is a whole line or sentence of the text, or several in a row."""
        found: dict[int, tuple[int, float]] = {}
        bounds = _bounds(text)
        for length in self.short_lengths:
            for start in bounds[np.isin(bounds + length, bounds)].tolist():
                for number in self.short.get(words[start : start + length].tobytes(), ()):
                    found.setdefault(number, (start, 1.0))
        return found

    def search(self, texts: list[str | None]) -> list[dict[int, tuple[int, float]]]:
        """For each text: the first best place and similarity of every item it contains, by the item's number."""
        hashed = [word_hashes(text) for text in texts]
        best = [self._whole(text, words) if self.short and text else {} for text, words in zip(texts, hashed)]
        shingles = [shingle_hashes(words) for words in hashed]
        ends = np.cumsum([len(part) for part in shingles])
        places, numbers = self._hits(np.concatenate([*shingles, np.empty(0, np.uint64)]))
        owners = np.searchsorted(ends, places, "right")
        order = np.lexsort((places, numbers, owners))
        places, numbers, owners = places[order], numbers[order], owners[order]
        # Hits of an item that can lie in one stretch are decided together.
        apart = (np.diff(owners) != 0) | (np.diff(numbers) != 0) | (np.diff(places) > np.array(self.lengths, int)[numbers[1:]])
        starts, stops = np.append(True, apart)[: len(places)], np.append(apart, True)[: len(places)]
        for owner, number, first, last in zip(*(part.tolist() for part in (owners[starts], numbers[starts], places[starts], places[stops]))):
            begin, length = int(ends[owner]) - len(shingles[owner]), self.lengths[number]
            low = max(0, first - begin - length)
            place, similarity = self._best(shingles[owner][low : last - begin + length + 1], number)
            if similarity >= self.threshold - 1e-9 and similarity > best[owner].get(number, (0, 0.0))[1]:
                best[owner][number] = (max(0, low + place), similarity)
        return best


def leaks(text: Column, index: BenchmarkIndex) -> Column:
    """Array of (item_id, first_word, similarity) for the benchmark items that each text contains."""

    @F.arrow_udf("array<struct<item_id: long, first_word: long, similarity: double>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]))
        for texts in batches:
            rows = []
            for start in range(0, len(texts), 256):
                for leaked in index.search(texts[start : start + 256].to_pylist()):
                    rows.append([{"item_id": index.ids[n], "first_word": p, "similarity": s} for n, (p, s) in leaked.items()])
            yield pa.array(rows, kind)

    return found.asNondeterministic()(text)


def benchmark_blocks(benchmark: DataFrame, threshold: float, block_items: int = 5000) -> Iterator[BenchmarkIndex]:
    """Indexes over about ``block_items`` items each, which together hold every item."""
    blocks = max(1, -(-benchmark.count() // block_items))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], threshold)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id, first_word and similarity of every benchmark item found in ``docs`` (doc_id, text).

    ``first_word`` is the item's place in the text, give or take two words.
    The benchmark (item_id, text) is searched block by block over all
    documents. NULL and empty texts contain nothing. Repeated rows each give
    their own result.
    """
    found = None
    for index in benchmark_blocks(benchmark, threshold):
        part = docs.select("doc_id", F.explode(leaks(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for index in benchmark_blocks(benchmark, threshold):
        docs = docs.where(F.size(leaks(F.col("text"), index)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`find_leaks` of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text"), read_columns(spark, source_dir, BENCHMARK, "item_id", "text"))
