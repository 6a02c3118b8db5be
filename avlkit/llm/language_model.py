"""An interpolated modified Kneser-Ney model of word pairs, for scoring texts.

Spark counts the pairs: tasks count within blocks of text, deal the counts out by the
first word, and merge them. A second shuffle brings together what the pairs say about each
word. The model lies in the shared folder as tables ordered by hash, one Arrow file for each
range of hashes. Scoring tasks map the files into memory, so a worker holds only the pages
that it looks at, and workers on one machine share them. Columns are stored apart: a search
for hashes then works on the mapped pages, while one in packed rows copies all hashes first.

Every pair is stored, also those seen once: most pairs of a corpus are, and a good part of
any text rests on them. What the discounts take off a word's pairs goes to the single
words, so the probabilities after each word add up to one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from avlkit.config import fresh_subdir
from avlkit.llm.tables import stored
from avlkit.llm.text import LOWER, Block, blocks, find_words, mix, word_hashes

BLOCK_BYTES = 4 << 20
# The words that stand before and after each text.
_BEGIN, _END = np.uint64(1), np.uint64(2)

# Counts beyond 16 million are rounded in the stored pairs, by less than a ten-millionth.
_PAIR = np.dtype([("key", "<u8"), ("count", "<f4")])
_WORD = np.dtype([("key", "<u8"), ("count", "<u8"), ("before", "<u4"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4")])
_TRIPLE = np.dtype([("first", "<u8"), ("second", "<u8"), ("count", "<u4")])  # within one block of text
_TRIPLE_SUM = np.dtype([("first", "<u8"), ("second", "<u8"), ("count", "<u8")])
_STATISTICS = ["files", "pairs", "pairs_1", "pairs_2", "pairs_3", "pairs_4", "tokens", "words", "before_1", "before_2", "before_3", "before_4"]


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes that occur, in order; the place among them of each token and of the one before it; where each text begins."""
    data = LOWER[block.data]
    words = find_words(block)
    hashes = np.insert(word_hashes(data, words), words.bounds[1:], _END)
    bounds = words.bounds + np.arange(len(words.bounds))
    distinct, place = np.unique(np.append(hashes, _BEGIN), return_inverse=True)
    first, second = np.empty(len(hashes), np.int64), place[:-1]
    first[1:] = second[:-1]
    first[bounds[:-1]] = place[-1]
    return distinct, first, second, bounds


def _count_pairs(block: Block) -> np.ndarray:
    """How often each pair of neighbouring tokens occurs, in order."""
    distinct, first, second, _ = _tokens(block)
    pairs, counts = np.unique(first * len(distinct) + second, return_counts=True)
    rows = np.empty(len(pairs), _TRIPLE)
    rows["first"], rows["second"], rows["count"] = distinct[pairs // len(distinct)], distinct[pairs % len(distinct)], counts
    return rows


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs in the order of their first words: 24 bits of that word, then 40 of the pair."""
    return first & np.uint64(0xFFFFFF0000000000) | mix(first * np.uint64(3) + second) >> np.uint64(24)


def _pair_rows(rows: np.ndarray) -> np.ndarray:
    """The counts of pairs in the order of their keys."""
    keys = _pair_keys(rows["first"], rows["second"])
    order = np.argsort(keys)
    pairs = np.empty(len(rows), _PAIR)
    pairs["key"], pairs["count"] = keys[order], rows["count"][order]
    return pairs


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Ranges of hashes of equal width; a higher hash is never in a lower part."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _deal(rows: np.ndarray, key: str, parts: int) -> pa.RecordBatch:
    """Rows in the order of their key, as one packed array for each part."""
    cuts = np.searchsorted(_part(rows[key], parts), np.arange(parts + 1))
    filled = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
    return pa.record_batch({"part": pa.array(filled, pa.int32()), "rows": pa.array([rows[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary())})


def _merge(rows: np.ndarray, *keys: str) -> np.ndarray:
    """Adds up the rows with equal keys, which come out in order."""
    rows = rows.take(np.lexsort([rows[k] for k in reversed(keys)]))  # several times as fast as an index for packed rows
    if not len(rows):
        return rows
    new = np.concatenate([[True], np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)])
    starts = np.flatnonzero(new)
    merged = rows.take(starts)
    for name in rows.dtype.names:
        if name not in keys:
            merged[name] = np.add.reduceat(rows[name], starts)
    return merged


def _merge_triples(blocks_of_rows: list[np.ndarray]) -> np.ndarray:
    """Adds up the counts of pairs from many blocks; their sums need 64 bits."""
    return _merge(np.concatenate(blocks_of_rows).astype(_TRIPLE_SUM), "first", "second")


def _counts_of_counts(values: np.ndarray) -> list[int]:
    return [int((values == n).sum()) for n in (1, 2, 3, 4)]


def _write(folder: str, name: str, rows: np.ndarray) -> None:
    """Writes a file as a whole: a task that is repeated replaces it by the same one."""
    store, path = fs.FileSystem.from_uri(folder)
    draft = f"{path}/{name}.{uuid.uuid4().hex}"
    store.create_dir(path)
    columns = pa.record_batch({column: np.ascontiguousarray(rows[column]) for column in rows.dtype.names})
    with store.open_output_stream(draft) as out, pa.ipc.new_file(out, columns.schema) as file:
        file.write_batch(columns)
    store.move(draft, f"{path}/{name}")


def _full_address(spark: SparkSession, folder: str) -> str:
    """The folder with the file system that Spark finds it in, as pyarrow names it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    scheme, rest = full.split(":", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest.removeprefix('//')}"


def _row(part: int, statistics: dict[str, int]) -> dict[str, pa.Array]:
    return {"part": pa.array([part], pa.int32()), "rows": pa.array([None], pa.binary())} | {
        name: pa.array([statistics.get(name, 0)], pa.int64()) for name in _STATISTICS
    }


_DEALT = "part int, rows binary"
_MERGED = f"{_DEALT}, " + ", ".join(f"{name} long" for name in _STATISTICS)


@dataclass
class Model:
    """Where the arrays of a trained model are, and its totals."""

    folder: str
    parts: int
    statistics: dict[str, int]


def train(docs: DataFrame) -> Model:
    """Counts all texts; a null text is an empty one, which counts as an end alone."""
    folder = fresh_subdir(docs.sparkSession, "language-model")
    folder = _full_address(docs.sparkSession, folder)
    parts = 2 * docs.select("text").rdd.getNumPartitions()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, block_bytes=BLOCK_BYTES):
                yield _deal(_count_pairs(block), "first", parts)

    def merge_pairs(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        rows = _merge_triples([np.frombuffer(x.as_buffer(), _TRIPLE) for x in group["rows"]])
        _write(folder, f"pairs-{part}", _pair_rows(rows))
        words = np.zeros(2 * len(rows), _WORD)
        after, before = words[: len(rows)], words[len(rows) :]
        after["key"], after["count"], after["before"] = rows["second"], rows["count"], 1
        before["key"] = rows["first"]
        before["once"], before["twice"], before["more"] = rows["count"] == 1, rows["count"] == 2, rows["count"] > 2
        ones = _counts_of_counts(rows["count"])
        totals = _row(-1, {"files": 1, "pairs": len(rows)} | {f"pairs_{n}": c for n, c in enumerate(ones, 1)})
        dealt = _deal(_merge(words, "key"), "key", parts)
        empty = {name: pa.nulls(dealt.num_rows, pa.int64()) for name in _STATISTICS}
        return pa.concat_tables([pa.table(totals), pa.table({"part": dealt["part"], "rows": dealt["rows"]} | empty)])

    def merge_words(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        words = _merge(np.concatenate([np.frombuffer(x.as_buffer(), _WORD) for x in group["rows"]]), "key")
        _write(folder, f"words-{part}", words)
        seen = words[words["count"] > 0]
        before = {f"before_{n}": c for n, c in enumerate(_counts_of_counts(seen["before"]), 1)}
        return pa.table(_row(part, {"files": 1, "tokens": int(seen["count"].sum()), "words": len(seen)} | before))

    counted = docs.select("text").mapInArrow(count, _DEALT).groupBy("part").applyInArrow(merge_pairs, _MERGED)
    counted = stored(counted, "pair-counts")
    words = counted.where("part >= 0").select("part", "rows").groupBy("part").applyInArrow(merge_words, _MERGED)
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _STATISTICS]
    found = [rows.agg(*sums).first().asDict() for rows in (counted.where("part < 0"), words)]
    return Model(folder, parts, {name: found[0][name] + found[1][name] for name in _STATISTICS})


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, by how many have the counts 1 to 4."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 0.75, 0.9])
    part = ones / (ones + 2 * twos)
    found = [1 - 2 * part * twos / ones, 2 - 3 * part * threes / twos, 3 - 4 * part * fours / threes]
    return np.array([0, *(min(max(d, 0.05), n - 0.05) for n, d in enumerate(found, 1))])


class Scorer:
    """Looks words and pairs up in the mapped columns of a model."""

    def __init__(self, model: Model):
        self.model, s = model, model.statistics
        self.copies = None
        self.store, self.path = fs.FileSystem.from_uri(model.folder)
        if not isinstance(self.store, fs.LocalFileSystem):
            self.copies = tempfile.TemporaryDirectory(prefix="language-model-")  # goes with the worker
        names = {f.base_name for f in self.store.get_file_info(fs.FileSelector(self.path, allow_not_found=True))}
        expected = {f"{kind}-{i}" for kind in ("pairs", "words") for i in range(model.parts)}
        if len(names & expected) != s["files"]:
            raise FileNotFoundError(f"{model.folder} holds {len(names & expected)} of the model's {s['files']} files")
        self.pairs = [self._map(f"pairs-{i}", _PAIR, names) for i in range(model.parts)]
        self.words = [self._map(f"words-{i}", _WORD, names) for i in range(model.parts)]
        self.pair_discounts = _discounts(*(s[f"pairs_{n}"] for n in (1, 2, 3, 4)))
        self.word_discounts = _discounts(*(s[f"before_{n}"] for n in (1, 2, 3, 4)))
        taken = [s["before_1"], s["before_2"], s["words"] - s["before_1"] - s["before_2"]]
        self.unseen = float(self.word_discounts[1:] @ taken) / max(s["pairs"], 1) / (s["words"] + 1) if s["pairs"] else 1.0

    def _map(self, name: str, kind: np.dtype, names: set[str]) -> dict[str, np.ndarray]:
        if name not in names:
            return {column: np.zeros(0, kind[column]) for column in kind.names}
        path = f"{self.path}/{name}"
        if self.copies:
            fs.copy_files(path, f"{self.copies.name}/{name}", source_filesystem=self.store, destination_filesystem=fs.LocalFileSystem())
            path = f"{self.copies.name}/{name}"
        columns = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return {column: columns[column].to_numpy() for column in kind.names}

    def _find(self, files: list[dict[str, np.ndarray]], keys: np.ndarray) -> dict[str, np.ndarray]:
        """What the model holds for each key, zeros where it has none; keys are in order."""
        found = {name: np.zeros(len(keys), column.dtype) for name, column in files[0].items()}
        cuts = np.searchsorted(_part(keys, len(files)), np.arange(len(files) + 1))
        for i, columns in enumerate(files):
            own, stored_keys = keys[cuts[i] : cuts[i + 1]], columns["key"]
            if len(own) and len(stored_keys):
                at = np.minimum(np.searchsorted(stored_keys, own), len(stored_keys) - 1)
                hit = np.flatnonzero(stored_keys[at] == own)
                for name, column in columns.items():
                    found[name][cuts[i] + hit] = column[at[hit]]
        return found

    def score(self, block: Block) -> dict[str, np.ndarray]:
        """For each text: its tokens, those known, and the two log10 probabilities."""
        keys, before, word, bounds = _tokens(block)
        pair_keys, pair_place = np.unique(_pair_keys(keys[before], keys[word]), return_inverse=True)
        pairs = self._find(self.pairs, pair_keys)["count"][pair_place].astype(np.int64)

        # What depends on one word alone is worked out once for each word of the block.
        words = self._find(self.words, keys)
        total, vocabulary = self.model.statistics["tokens"], self.model.statistics["words"]
        base = np.log10((words["count"] + 0.5) / (total + 0.5 * (vocabulary + 1)))
        sources = words["before"].astype(np.int64)
        alone = np.maximum(sources - self.word_discounts[np.minimum(sources, 3)], 0) / max(self.model.statistics["pairs"], 1) + self.unseen
        d = self.pair_discounts
        held_back = d[1] * words["once"] + d[2] * words["twice"] + d[3] * words["more"]
        # A text's begin is no token, so how often it came before something is the count of ends.
        seen = np.where(keys == _BEGIN, words["count"][keys == _END], words["count"]).astype(np.float64)
        known = seen > 0
        seen[~known] = 1
        after_known = np.maximum(pairs - d[np.minimum(pairs, 3)], 0) / seen[before] + (held_back / seen)[before] * alone[word]
        chance = np.where(known[before], after_known, alone[word])
        found = {"n_known": (words["count"] > 0).astype(np.int64)[word], "base_score": base[word], "score": np.log10(chance)}
        return {"n_tokens": np.diff(bounds)} | {name: np.add.reduceat(values, bounds[:-1]) for name, values in found.items()}


@lru_cache(maxsize=1)
def _scorer(folder: str, parts: int, statistics: tuple[tuple[str, int], ...]) -> Scorer:
    """A worker that scores several partitions maps or copies the model once."""
    return Scorer(Model(folder, parts, dict(statistics)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Adds n_tokens, n_known, base_score and score to each row, in place of columns of these names.

    Tokens are the words, A-Z in lower case, and an end; n_known are those that training
    saw. score is the model's log10 probability of the text, base_score that of a model of
    single words with half a count added to each. A null text scores as an empty one.
    """
    added = {"n_tokens": LongType(), "n_known": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    docs = docs.drop(*added)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model.folder, model.parts, tuple(model.statistics.items()))
        for batch in batches:
            for block in blocks(batch):
                rows, found = batch.slice(block.first_row, block.rows), scorer.score(block)
                yield pa.record_batch([*rows.columns, *(pa.array(found[name]) for name in added)], names=[*rows.schema.names, *added])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, *(StructField(n, t) for n, t in added.items())]))
