"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of text form a monoid under "join": two neighbouring encodings
combine into the encoding of the joined text by re-encoding only a window
around the seam. A text is halved until the parts are short, the parts are
encoded, and neighbours are joined up the tree. Decoding concatenates bytes up
the same kind of tree.

Two facts tell when tokens outside a window can no longer change:

* The split pattern never matches across a place where a character that is not
  white space is followed by a space or line break, so both sides of such a
  place encode independently.
* Inside one match of the pattern, a sequence of tokens is the BPE encoding of
  its bytes exactly when every two neighbours are the encoding of theirs (each
  token encodes to itself).

Memory is bounded by the longest single text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import DOCUMENTS, read_columns

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A character that is not white space, then a space or line break: encodings on both sides are independent.
_INDEPENDENT = re.compile(r"\S[ \n]")


class TreeBpe:
    """Encoder and decoder for one rank file.

    ``leaf`` is the length up to which a text is encoded at once; a window
    that finds no independent place within ``long_run`` characters is split
    and merged piece by piece instead.
    """

    def __init__(self, ranks: bytes, leaf: int = 1024, long_run: int = 8192):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._bytes = {rank: token for token, rank in table.items()}
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._leaf, self._long_run = leaf, long_run

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf or not _INDEPENDENT.search(text):
            return self._window(text)
        left, right = text[: len(text) // 2], text[len(text) // 2 :]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The encoding of ``left + right``, re-encoding from the last independent place before the seam to the first after it."""
        width, start = 16, None
        while start is None:
            width *= 2
            found = _INDEPENDENT.search(left, max(0, len(left) - width))
            start = found.end() - 1 if found else 0 if width >= len(left) else None
        found = _INDEPENDENT.search(right)
        end = found.end() - 1 if found else len(right)
        tail, head = left[start:], right[:end]
        kept = len(left_ids) - len(self._window(tail))
        return left_ids[:kept] + self._window(tail + head) + right_ids[len(self._window(head)) :]

    def _window(self, text: str) -> list[int]:
        if len(text) <= self._long_run:
            return self._encoding.encode_ordinary(text)
        ids: list[int] = []
        for piece in self._pieces.finditer(text):
            ids += self._encode_piece(piece.group().encode())
        return ids

    def _encode_piece(self, piece: bytes) -> list[int]:
        """BPE of one match of the split pattern, however long."""
        if len(piece) <= self._leaf:
            return self._encoding._encode_single_piece(piece)
        half = len(piece) // 2
        left, right = self._encode_piece(piece[:half]), self._encode_piece(piece[half:])
        width = 1
        while True:
            window = self._encoding._encode_single_piece(self.decode(left[-width:] + right[:width]))
            before, after = left[:-width], right[width:]
            if (not before or self._settled(before[-1], window[0])) and (not after or self._settled(window[-1], after[0])):
                return before + window + after
            width *= 2

    def _settled(self, first: int, second: int) -> bool:
        return self._encoding._encode_single_piece(self._bytes[first] + self._bytes[second]) == [first, second]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf:
            return b"".join([self._bytes[i] for i in ids])
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


@lru_cache(maxsize=4)
def _tree(ranks: bytes) -> TreeBpe:
    return TreeBpe(ranks)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file ``name`` of ``folder`` (default: the folder in ``TOKENIZER_DIR``), under 1 MB; jobs carry its bytes to their tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Struct of ``token_ids`` and the bytes ``decoded`` from them for each text.

    Ids are packed as little-endian unsigned 32-bit integers. A NULL text has none.
    Both come from one Python worker, which halves the memory of a task.
    """

    @F.arrow_udf("token_ids binary, decoded binary")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = _tree(ranks)
        for texts in batches:
            ids = [np.array(tree.encode(t.as_py() or ""), "<u4") for t in texts]
            columns = [pa.array((i.tobytes() for i in ids), pa.binary()), pa.array((tree.decode(i.tolist()) for i in ids), pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    # Declared nondeterministic so that Spark evaluates it once however many columns use it.
    return tokens.asNondeterministic()(text)


def decode(packed: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids, for example of a stored table, stand for."""

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        tree = _tree(ranks)
        return pa.array((tree.decode(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in ids), pa.binary())

    return decoded(packed)


def tokenize(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, token_ids (packed) and decoded (bytes) of every row of ``docs``.

    Rows are independent: repeated rows and NULL ids stay as they are, a NULL
    or empty text has no tokens, and other columns are not read.
    """
    return docs.select("doc_id", encode(F.col("text"), ranks).alias("tokens")).select("doc_id", "tokens.*")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens of each document, and SHA-256 digests of its packed ids and of its decoded bytes."""
    return tokenize(docs, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`token_digests` of the ``documents`` table."""
    return token_digests(read_columns(spark, source_dir, DOCUMENTS, "doc_id", "text"), read_ranks())
