"""Removing passages that occur more than once in a corpus, in any documents.

A passage is a window of neighbouring words. All copies of a window must meet in one index
without comparing every document with every other. So each window is known by a seed, the
least of the hashes of the short word runs in it, which is the same in every copy.
Neighbouring windows with one seed form a piece of text, and:

1. Seeds are counted. A bit array of fixed size remembers those that occur twice or more;
   pieces with other seeds cannot be repeated and go no further.
2. The other pieces are dealt into shards by their seed. Each shard gets a compressed
   FM-index of its pieces, through which the pieces are streamed: backward search finds the
   stretches of at least a window's length that the shard holds more than once.
3. The stretches go back to their documents, and the words in them are taken out.

Very common short runs, those of a passage found in a third of all documents, say, would
send too much to one shard. They are found first and chosen as seeds only in windows made
of nothing else. Such windows lie wholly in the common passage, so their pieces are equal,
and equal pieces travel as one with a list of their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from avlkit.llm.fm_index import repeated_windows
from avlkit.llm.text import Block, Words, blocks, find_words, mix, range_hashes, row_key, word_hashes, word_ngrams

WINDOW_WORDS = 35
SEED_WORDS = 8
# Runs found so often within a block count as common; the most frequent ones are kept.
COMMON_IN_BLOCK, MAX_COMMON = 24, 1 << 16
FILTER_BITS = 26
MAX_PIECE_WINDOWS = 64
BLOCK_BYTES = 4 << 20

_PLACE = np.dtype([("doc", "<i8"), ("row", "<i8"), ("word", "<i4")])
_TOP = np.uint64(1 << 63)


def _seeds(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The hash of each run of words; common ones come after all others."""
    runs = word_ngrams(hashes, SEED_WORDS) >> np.uint64(1)
    if len(common) and len(runs):
        at = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        runs |= np.where(common[at] == runs, _TOP, np.uint64(0))
    return runs


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each value and the reach - 1 after it."""
    width = 1
    while 2 * width <= reach:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (reach - width)], values[reach - width :])


def _pieces(words: Words, hashes: np.ndarray, common: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of a block as their seeds, first windows, and ends of windows; and all seeds of the block."""
    seeds = _seeds(hashes, common)
    if len(hashes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), seeds
    least = _least_in_reach(seeds, window - SEED_WORDS + 1)
    of_text = np.repeat(np.arange(len(words.bounds) - 1), words.counts)
    inside = of_text[: len(least)] == of_text[window - 1 :]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (of_text[1 : len(least)] != of_text[: len(least) - 1]) | ~inside[:-1]
    firsts = np.flatnonzero(new)
    # Long runs, as in a text of one repeated word, are cut; any cut will do.
    since = np.arange(len(least)) - np.repeat(firsts, np.diff(np.append(firsts, len(least))))
    firsts = np.flatnonzero((since % MAX_PIECE_WINDOWS == 0) & inside)
    closes = np.append(np.flatnonzero((since % MAX_PIECE_WINDOWS == 0) | ~inside), len(least))
    return least[firsts], firsts, closes[np.searchsorted(closes, firsts, "right")], seeds


def _common_runs(source: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, block_bytes=BLOCK_BYTES):
                runs = _seeds(word_hashes(block.data, find_words(block)), np.zeros(0, np.uint64))
                runs, counts = np.unique(runs, return_counts=True)
                often = counts >= COMMON_IN_BLOCK
                yield pa.record_batch({"run": runs[often].view(np.int64), "n": counts[often]})

    found = source.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "run").limit(MAX_COMMON).select("run").toArrow()
    return np.sort(top["run"].to_numpy().view(np.uint64))


def _slot(seeds: np.ndarray) -> np.ndarray:
    return (mix(seeds) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _repeated_seeds(source: DataFrame, common: np.ndarray, window: int) -> np.ndarray:
    """A bit array with a bit set for every seed that occurs more than once, and by chance for a few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, block_bytes=BLOCK_BYTES):
                words = find_words(block)
                picked, _, _, seeds = _pieces(words, word_hashes(block.data, words), common, window)
                seeds = np.sort(seeds)
                picked = np.unique(picked)
                n = np.searchsorted(seeds, picked, "right") - np.searchsorted(seeds, picked, "left")
                yield pa.record_batch({"seed": picked.view(np.int64), "slot": _slot(picked), "n": np.minimum(n, 2)})

    seeds = source.select("text").mapInArrow(count, "seed long, slot long, n long")
    repeated = seeds.groupBy("seed").agg(F.sum("n").alias("n"), F.first("slot").alias("slot")).where("n > 1")
    bits = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    rows = repeated.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bits).alias("bits")).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint64)


def _cut(block: Block, rows: pa.RecordBatch, common: np.ndarray, repeated: np.ndarray, window: int, shards: int) -> pa.RecordBatch:
    """The pieces of a block that may be repeated, each once, with all their places."""
    words = find_words(block)
    hashes = word_hashes(block.data, words)
    seeds, firsts, closes, _ = _pieces(words, hashes, common, window)
    slots = _slot(seeds)
    use = repeated[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1) > 0
    seeds, firsts, closes = seeds[use], firsts[use], closes[use]
    ends = closes + window - 1
    places = np.empty(len(firsts), _PLACE)
    text = np.searchsorted(words.bounds, firsts, "right") - 1
    places["doc"], places["row"] = rows.column("_id").to_numpy()[text], rows.column("row_key").to_numpy()[text]
    places["word"] = firsts - words.bounds[text]
    same = range_hashes(hashes | np.uint64(1), firsts, ends)
    order = np.argsort(same, kind="stable")
    groups = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0])) if len(order) else order
    each = order[groups]
    raw = block.data.tobytes()
    return pa.record_batch(
        {
            "shard": (mix(seeds[each]) % np.uint64(shards)).astype(np.int32),
            "piece": pa.array([b" ".join(raw[a:b].split()) for a, b in zip(words.starts[firsts[each]], words.ends[ends[each] - 1], strict=True)], pa.binary()),
            "places": pa.array([part.tobytes() for part in np.split(places[order], groups[1:])][: len(groups)], pa.binary()),
        }
    )


def _search(window: int):
    def search(shard: pa.Table) -> pa.Table:
        """Indexes a shard's pieces and returns the repeated stretches of each document."""
        places: dict[bytes, list[bytes]] = {}
        for piece, where in zip(shard["piece"].to_pylist(), shard["places"].to_pylist(), strict=True):
            places.setdefault(piece, []).append(where)
        numbers: dict[bytes, int] = {}
        split = [piece.split() for piece in places]
        sizes = np.array([len(words) for words in split])
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, np.int64)  # 0 stands between pieces
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = [numbers.setdefault(word, len(numbers) + 1) for words in split for word in words]
        marks = repeated_windows(text, ends - sizes, ends, window)
        found = []
        for (_, where), start, end in zip(places.items(), ends - sizes, ends, strict=True):
            at = np.frombuffer(b"".join(where), _PLACE)
            own = np.ones(end - start - window + 1, bool) if len(at) > 1 else marks[start : end - window + 1]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            for first, stop in edges.reshape(-1, 2):
                rows = np.empty(len(at), [("doc", "i8"), ("row", "i8"), ("first", "i4"), ("stop", "i4")])
                rows["doc"], rows["row"] = at["doc"], at["row"]
                rows["first"], rows["stop"] = at["word"] + first, at["word"] + stop + window - 1
                found.append(rows)
        rows = np.concatenate(found) if found else np.zeros(0, [("doc", "i8"), ("row", "i8"), ("first", "i4"), ("stop", "i4")])
        return pa.table({name: np.ascontiguousarray(rows[name]) for name in rows.dtype.names})

    return search


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Stretches of words that are covered by repeated windows: (doc, row, first, stop).

    doc is the doc_id, or -1 for a null one, and row its row_key; first and stop count words
    from 0. Stretches of one document may touch or overlap.
    """
    spark = docs.sparkSession
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), "row_key", "text")
    common = _common_runs(source)
    shared = spark.sparkContext.broadcast((common, _repeated_seeds(source, common, window)))
    shards = 2 * source.rdd.getNumPartitions()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, repeated = shared.value
        for batch in batches:
            for block in blocks(batch, block_bytes=BLOCK_BYTES):
                yield _cut(block, batch.slice(block.first_row, block.rows), common, repeated, window, shards)

    pieces = source.mapInArrow(cut, "shard int, piece binary, places binary")
    return pieces.groupBy("shard").applyInArrow(_search(window), "doc long, row long, first int, stop int")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Takes out every word that lies in a window of words found anywhere else in the corpus.

    All copies go, the first included; windows are judged on the texts as they come in. text
    becomes the words that stay, joined by single spaces. n_words and n_removed, the words
    before and those taken out, are added in place of columns of these names. A null text is
    an empty one. Rows that repeat an id and text are copies of each other like any others.
    """
    docs = row_key(docs.drop("n_words", "n_removed"), "doc_id", "text")
    found = repeated_passages(docs, window).groupBy("doc", "row").agg(F.collect_set(F.struct("first", "stop")).alias("_gone"))
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)) == F.col("doc")) & (F.col("row_key") == F.col("row"))
    joined = docs.join(found, same, "left").drop("doc", "row", "row_key")
    names = docs.drop("row_key").columns
    fields = [StructField("text", StringType()) if f.name == "text" else f for f in docs.drop("row_key").schema.fields]
    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, after = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("_gone"), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                before.append(len(words))
                end = 0
                kept = []
                for first, stop in sorted((g["first"], g["stop"]) for g in gone.as_py() or []):
                    kept += words[end:first]
                    end = max(end, stop)
                kept += words[end:]
                after.append(len(kept))
                texts.append(b" ".join(kept))
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if name == "text" else batch.column(name) for name in names]
            columns += [pa.array(before, pa.int64()), pa.array([b - a for b, a in zip(before, after, strict=True)], pa.int64())]
            yield pa.record_batch(columns, names=schema.names)

    return joined.mapInArrow(remove, schema)
