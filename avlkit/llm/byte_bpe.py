"""Encoding texts into byte-level BPE tokens, and back.

A split pattern cuts a text into pre-tokens, and byte pairs merge within each. Long texts
are cut into overlapping chunks that are pre-tokenised apart from each other. A chunk that
starts inside a pre-token soon falls into step with the one before it; at the first common
boundary the two are stitched, and the pieces between stitches are encoded by themselves.
Token ids travel as packed little-endian 32-bit integers, four bytes each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# The split pattern that the vocabularies were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def _boundaries(self, text: str, start: int, end: int) -> set[int]:
        """Where pre-tokens begin if the first one begins at start.

        The last pre-token may go on after end, so it is left out, and so are boundaries
        after white space, where the rest of a run depends on what follows it.
        """
        found = [m.start() for m in self.pattern.finditer(text, start, end)][:-1]
        return {at for at in found if at > start and not text[at - 1].isspace()}

    def pieces(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[str]:
        """The text in pieces that can be encoded by themselves."""
        begin, start = 0, 0
        while len(text) - start > chunk + overlap:
            after, width = start + chunk, overlap
            common: set[int] = set()
            while not common and after + width < len(text):
                common = self._boundaries(text, begin, after + width) & self._boundaries(text, after, after + width)
                width *= 2
            if not common:
                break
            cut = min(common)
            yield text[begin:cut]
            begin = start = cut
        yield text[begin:]

    def encode(self, text: str) -> bytes:
        return b"".join(np.array(self.encoding.encode_ordinary(piece), "<u4").tobytes() for piece in self.pieces(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _coder(name: str, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(SparkFiles.get(name)), pattern)


def _with_bytes(rows: DataFrame, source: str, target: str, ranks_path: str, pattern: str, convert: str) -> DataFrame:
    """Adds the column target, convert's result for the column source."""
    rows = rows.drop(target)
    rows.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = getattr(_coder(name, pattern), convert)
        empty = b"" if convert == "decode" else ""
        for batch in batches:
            changed = pa.array((change(x.as_py() if x.is_valid else empty) for x in batch.column(source)), pa.binary())
            yield pa.record_batch([*batch.columns, changed], names=[*batch.schema.names, target])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(target, BinaryType())]))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Adds ids, the packed token ids of text, without special tokens; a null text has none.

    A column of docs named ids is replaced. Spark hands the rank file to every worker.
    """
    return _with_bytes(docs, "text", "ids", ranks_path, pattern, "encode")


def decode_ids(rows: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Adds decoded, the bytes that the packed ids stand for; null ids stand for none.

    An id that the rank file lacks is an error.
    """
    return _with_bytes(rows, "ids", "decoded", ranks_path, pattern, "decode")
