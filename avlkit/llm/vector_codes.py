"""Short codes for vectors: each quarter of a vector is replaced by the number of a similar one.

The codebook of each quarter starts from the first vectors and is refined in rounds: every
quarter goes to its nearest entry, and entries move to the mean of what they got. Components
are whole numbers, so sums don't depend on how Spark deals out the rows, and every run gives
the same codes. A round reads the vectors once; only sums for each entry reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.llm.split_tree import LARGEST, MOST_DIMENSIONS, SplitTree
from avlkit.llm.tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_ROWS = 4096


def _whole_numbers(vectors: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Blocks of vectors as (part, row, component); raises where a component is too large to add up exactly."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(-1, dimensions)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"vectors must have components up to {LARGEST // SCALE}")
    for start in range(0, len(values), BLOCK_ROWS):
        block = values[start : start + BLOCK_ROWS]
        yield block.reshape(len(block), PARTS, -1).transpose(1, 0, 2)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding has finite components only and as many as that of the smallest vec_id.

    Nulls, empty vectors and those with a null, an infinite or an undefined component go.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where(finite & (F.size("embedding") > 0))
    first = found.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    return found.where(F.size("embedding") == first[0]) if first else found


def train(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks (part, entry, component) for usable vectors. There are fewer entries for fewer vectors.

    An entry that nothing is nearest to stays as it is.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return np.zeros((PARTS, 0, 0))
    dimensions = len(first[0])
    if dimensions % PARTS or dimensions > PARTS * MOST_DIMENSIONS:
        raise ValueError(f"vectors must have a multiple of {PARTS} components, {PARTS * MOST_DIMENSIONS} at most")
    books = np.concatenate(list(_whole_numbers(first, dimensions)), 1)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in books]
        totals = np.zeros((parts, entries * (width + 1)), np.int64)
        for batch in batches:
            for block in _whole_numbers(batch.column("embedding"), parts * width):
                for part, (tree, values) in enumerate(zip(trees, block, strict=True)):
                    number, _ = tree.nearest(values)
                    places = number[:, None] * (width + 1) + np.arange(width + 1)
                    counted = np.hstack([values, np.ones((len(values), 1))])
                    totals[part] += np.bincount(places.ravel(), counted.ravel(), entries * (width + 1)).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"place": pa.array(used), "total": pa.array(totals.ravel()[used])})

    sums = vectors.select("embedding").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    totals[sums["place"].to_numpy()] = sums["total"].to_numpy()
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of usable vectors: two hex digits for each part, and the squared distance to the entries."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in books] if books.size else []
        for batch in batches:
            codes, errors = [], []
            for block in _whole_numbers(batch.column("embedding"), books.shape[0] * books.shape[2]) if batch.num_rows else ():
                found = [tree.nearest(values) for tree, values in zip(trees, block, strict=True)]
                digits = np.stack([number for number, _ in found], 1).astype(np.uint8).tobytes().hex()
                codes += [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
                errors.append(sum(distance for _, distance in found).astype(np.int64))
            error = np.concatenate(errors) if errors else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    types = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(assign, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    """The SHA-256 of all components in decimal, by part, entry and position, with commas between them."""
    return sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Adds label_error, the sum of error over all rows with an equal label; nulls are equal."""
    coded = stored(coded, "codes")
    totals = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
