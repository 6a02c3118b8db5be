"""Finding benchmark items that leaked into documents, a few edits included.

An item may appear with some edits, up to its error budget. Cut into one piece more than
that budget, at least one piece of such a copy is unharmed. So an automaton of all pieces
reads each text once, and only around its hits is the edit distance worked out, bit-parallel
over the whole item. Letter case and the kind and length of white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.llm.text import row_key

ERROR_PERCENT = 5
# Benchmarks larger than this go over the documents in several passes.
PASS_CHARS = 4_000_000

_FOUND = "doc_id long, row_key long, item_id long, errors int, first_char int"


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into budget + 1 pieces of nearly equal length, each with its place in the item."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of the item to any part of the text, and where that part ends.

    Myers' bit-parallel method: the bits of two integers hold how neighbouring cells of a
    column of the distance table differ.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    up, down, errors = full, 0, len(item)
    best = (errors, 0)
    for end, char in enumerate(text, 1):
        equal = places.get(char, 0)
        straight = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        errors += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(straight | more)), more & straight
        if errors < best[0]:
            best = (errors, end)
    return best


class ItemFinder:
    """Finds items, given as (item_id, normal text), in texts."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int):
        self.items = [(item_id, item, len(item) * error_percent // 100) for item_id, item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item, budget) in enumerate(self.items):
            for start, piece in pieces(item, budget):
                places.setdefault(piece, []).append((number, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item_id, errors, place) of each item in the text, at the first place that is within its budget."""
        text, done, tried = normal(text), set(), {}
        for end, where in self.automaton.iter(text):
            for number, piece_end in where:
                if number in done:
                    continue
                item_id, item, budget = self.items[number]
                start = end + 1 - piece_end
                if tried.get(number) == start:
                    continue
                tried[number] = start
                begin = max(0, start - budget)
                errors, stop = best_match(item, text[begin : start + len(item) + budget])
                if errors <= budget:
                    done.add(number)
                    yield item_id, errors, max(begin, begin + stop - len(item))


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    items, size = [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if item := normal(row.text):
            items.append((row.item_id, item))
            size += len(item)
        if size >= PASS_CHARS:
            yield items
            items, size = [], 0
    if items:
        yield items


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id, row_key, item_id, errors, first_char.

    errors is the edit distance, at most error_percent of the item's length; first_char
    is about where it begins in the text, each run of white space taken as one character.
    Null and empty texts and items match nothing. Equal items under several ids are each
    reported, as are equal documents. row_key tells apart rows with one doc_id.
    """
    spark = docs.sparkSession
    source = row_key(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text")
    found = spark.createDataFrame([], _FOUND)
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_percent)
            for batch in batches:
                rows = []
                for doc_id, key, text in zip(*(batch.column(name) for name in ("doc_id", "row_key", "text")), strict=True):
                    if text.is_valid:
                        rows += [(doc_id.as_py(), key.as_py(), *hit) for hit in finder.find(text.as_py())]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "row_key", "item_id", "errors", "first_char"])

        found = found.unionByName(source.mapInArrow(search, _FOUND))
    return found


def drop_leaky(docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, error_percent).select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).distinct()
    same = (F.xxhash64(F.col("doc_id").cast("long"), "text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return docs.join(leaks, same, "left_anti")
