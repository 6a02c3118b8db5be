"""Groups of near-duplicate documents: linked by the overlap of their word shingles.

1. Each document becomes the set of its shingles. Documents with equal sets are one node
   from here on, so a text with a million copies costs no more than one.
2. MinHash: the minima of universal hash functions over a set, cut into bands. Nodes with
   an equal band share a bucket. Every member is paired with one centre of the bucket, not
   with all members. Two to four bands taken together give finer buckets with other
   centres, so that in a large group of loosely alike texts each also meets its nearest.
3. A byte of each minimum gives a first estimate of the overlap; pairs far below the
   threshold go. The most promising pairs of each node are confirmed on the full sets.
4. Components of the confirmed links, by alternating star steps.
5. Where a bucket still holds several components, all its pairs between components are
   confirmed, and those of many more fine buckets as well.
6. For the nodes that still share a bucket with another component, an exact search finds
   every link that is left. With all shingles in one order, rare ones first, two sets that
   overlap enough share one of their first few. Most links are known by then, and only
   pairs between components count, so few are left to look at.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.llm.components import connected_components
from avlkit.llm.tables import stored
from avlkit.llm.text import LOWER, Block, blocks, find_words, mix, row_key, word_hashes, word_ngrams

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 32, 5  # a pair at 80 % overlap shares no band once in 300,000 times
# With one byte of each minimum, the standard error of an estimate is 3.2 points at 80 %.
MIN_ESTIMATE = 0.64
MORE_DEALS = 4
SHARES = 3
# Ranges of hashes whose shingles are counted together, to tell rare ones from common ones.
COUNTER_BITS = 20

_seeds = np.random.default_rng(5)
_FACTORS = _seeds.integers(0, 2**31, (BANDS * BAND_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _seeds.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles, A-Z in lower case.

    A text with fewer words than a shingle has one, all its words; one without words has none.
    """
    data = LOWER[block.data]
    words = find_words(block)
    hashes = word_hashes(data, words)
    grams = word_ngrams(hashes, size)
    for first, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - first >= size:
            yield np.unique(grams[first : end - size + 1])
        elif end > first:
            yield word_ngrams(hashes[first:end], int(end - first)) + np.uint64(end - first)
        else:
            yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(values), 512):  # stays in the processor's cache
        np.minimum(least, (_FACTORS * values[start : start + 512] + _TERMS).min(1), out=least)
    return least


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for block in blocks(batch):
                counts, nodes, bands, sketches = [], [], [], []
                for shingles in shingle_sets(block, size):
                    counts.append(len(shingles))
                    if not len(shingles):
                        nodes.append(None), bands.append(None), sketches.append(None)
                        continue
                    nodes.append(int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True))
                    least = minima(shingles)
                    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                    bands.append(_band_hashes(rows, order).view(np.int64))
                    sketches.append(mix(least.astype(np.uint64)).astype(np.uint8).tobytes())
                ids = batch.slice(block.first_row, block.rows)
                yield pa.record_batch(
                    [ids.column("doc_id"), ids.column("row_key"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    names=["doc_id", "row_key", "n_shingles", "node", "bands", "sketch"],
                )

    return sign


def _band_hashes(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One hash for each band, different for equal minima in different bands."""
    total = mix(order + np.uint64(1))
    for column in rows.T:
        total = mix(total + column)
    return total


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's members (node, root, bucket) with its centre, if their roots differ.

    The centre is the member that is least after an exclusive or with the bucket's key:
    another one in each bucket, found by a plain minimum. Members without a root column
    are their own roots.
    """
    members = members.repartition("bucket")  # one shuffle for the centres and for the pairs
    if "root" not in members.columns:
        members = members.withColumn("root", F.col("node"))
    order = F.col("node").bitwiseXOR(F.col("bucket"))
    centres = (
        members.groupBy("bucket")
        .agg(F.min(order).alias("least"), F.min_by("root", order).alias("centre_root"), F.count("*").alias("size"))
        .where("size > 1")
        .select("bucket", F.col("least").bitwiseXOR(F.col("bucket")).alias("centre"), "centre_root")
    )
    # A null-safe comparison adds no filter to one side only, which would part the shuffle in two.
    pairs = members.join(centres, "bucket").where("not root <=> centre_root")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for name in ("sketch_a", "sketch_b"))
        estimate = ((a == b).mean(1) * 256 - 1) / 255  # one byte in 256 is equal by chance
        rows = pa.record_batch([batch.column("a"), batch.column("b"), pa.array(estimate)], names=["a", "b", "estimate"])
        yield rows.filter(pa.array(estimate >= MIN_ESTIMATE))


def _coarse(nodes: DataFrame) -> DataFrame:
    """The nodes' buckets of one band each: (node, bucket), with the root if nodes have one."""
    return nodes.select(*(name for name in ("node", "root") if name in nodes.columns), F.explode("bands").alias("bucket"))


def _finer(nodes: DataFrame, deals: range) -> DataFrame:
    """Buckets of nodes that share two, three or four bands, chosen anew in each deal: (node, root, bucket)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [np.random.default_rng(deal).permutation(BANDS) for deal in deals]
        for batch in batches:
            bands = batch.column("bands").flatten().to_numpy().view(np.uint64).reshape(-1, BANDS)
            ids = {name: np.repeat(batch.column(name).to_numpy(), BANDS) for name in ("node", "root")}
            for order in orders:
                total = mix(bands[:, order])
                for k in range(1, 4):
                    total = mix(total + bands[:, np.roll(order, k)])
                    yield pa.record_batch(ids | {"bucket": total.view(np.int64).ravel()})

    return nodes.select("node", "root", "bands").mapInArrow(deal, "node long, root long, bucket long")


def _estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(a, b, estimate) of the pairs whose sketches do not rule them out."""
    sketch = nodes.select("node", "sketch")
    both = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_estimate, "a long, b long, estimate double")


def _best(pairs: DataFrame) -> DataFrame:
    """The most promising pair (a, b) of each node in each of three random shares of all pairs.

    With three links from each node, a large group of alike texts holds together at once,
    and most of its pairs need no look at the texts.
    """
    share = F.pmod(F.xxhash64("a", "b"), F.lit(SHARES))
    tops = [F.max(F.when(share == k, F.struct("estimate", "a", "b"))) for k in range(SHARES)]
    ends = pairs.withColumn("node", F.explode(F.array("a", "b")))
    best = ends.groupBy("node").agg(F.array_compact(F.array(*tops)).alias("best")).select(F.explode("best").alias("best"))
    return best.select("best.a", "best.b").distinct()


def _in_mixed_buckets(nodes: DataFrame) -> DataFrame:
    """The nodes that share a band with a node of another component."""
    members = _coarse(nodes)
    mixed = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return nodes.join(members.join(mixed, "bucket", "left_semi").select("node").distinct(), "node", "left_semi")


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch):
                for shingles in shingle_sets(block, size):
                    np.add.at(total, _counters(shingles), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(used), "n": pa.array(total[used])})

    found = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    total[found["counter"].to_numpy()] = found["n"].to_numpy()
    return total


def _first_shingles(texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The rarest shingles of each text, one of which any set that overlaps enough must have.

    Returns (node, root, size, at, shingle), at counting from 1. Any order that is the same
    for all texts gives the same links; rare shingles first give the fewest pairs.
    """
    frequencies = _frequencies(texts, size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                first, sizes = [], []
                for shingles in shingle_sets(block, size):
                    n = len(shingles)
                    order = np.argsort(frequencies[_counters(shingles)], kind="stable")
                    first.append(shingles[order[: n - -(-min_percent * n // 100) + 1]])
                    sizes.append(n)
                taken = [len(f) for f in first]
                ids = {name: np.repeat(batch.column(name).to_numpy()[block.first_row :][: block.rows], taken) for name in ("node", "root")}
                at = np.concatenate([np.arange(1, n + 1) for n in taken])
                yield pa.record_batch(ids | {"size": np.repeat(sizes, taken), "at": at, "shingle": np.concatenate(first).view(np.int64)})

    return texts.select("node", "root", "text").mapInArrow(cut, "node long, root long, size long, at long, shingle long")


def _all_pairs_apart(first: DataFrame, min_percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can overlap enough, by their first shingles.

    Of two sets, the smaller one is a. Members of the largest component around a shingle
    meet only the others, not one another.
    """
    counts = first.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    shared = counts.groupBy("shingle").agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    rows = first.join(shared, "shingle").select("shingle", F.expr("root = largest").alias("inside"), "node", "root", "size", "at")
    rows = stored(rows, "first-shingles")
    # The larger set has at least as many shingles, so the smaller one needs fewer of its first.
    smaller = rows.where(f"{100 + min_percent} * (1 + size - at) >= {2 * min_percent} * size")
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    left = smaller.withColumn("inside", F.explode(meets)).toDF("shingle", "inside", "a", "root_a", "size_a", "at_a")
    right = rows.toDF("shingle", "inside", "b", "root_b", "size_b", "at_b")
    # Up to their first common shingle, what follows it bounds the overlap.
    found = left.join(right, ["shingle", "inside"]).where("root_a != root_b and (size_a < size_b or size_a = size_b and a < b)")
    bound = f"{100 + min_percent} * (1 + least(size_a - at_a, size_b - at_b)) >= {min_percent} * (size_a + size_b)"
    return found.where(bound).select("a", "b").distinct()


def _confirm(size: int, min_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(blocks(batch, "text_a", 1), blocks(batch, "text_b", 1), strict=True):
                (x,), (y,) = shingle_sets(left, size), shingle_sets(right, size)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= min_percent * (len(x) + len(y) - both))
            yield batch.select(["root_a", "root_b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _links(pairs: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """The roots (u, v) of pairs whose full shingle sets overlap enough; texts are (node, root, text)."""
    left, right = texts.toDF("a", "root_a", "text_a"), texts.toDF("b", "root_b", "text_b")
    found = pairs.select("a", "b").join(left, "a").join(right, "b").select("root_a", "root_b", "text_a", "text_b")
    return found.mapInArrow(_confirm(size, min_percent), "root_a long, root_b long").distinct().toDF("u", "v")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """For each row of docs: doc_id, row_key, n_shingles, component_id and kept; see also one_of_each_group.

    Two documents are linked if their shingle sets share min_percent of all their shingles;
    component_id is the smallest doc_id that links lead to, and kept marks the document that
    has it. A null or wordless text has no shingles and no links. Rows that repeat an id
    share the verdict kept where they share a group. Rows without a doc_id join groups,
    and are kept only where nothing else can be: in a group without any id. row_key tells
    apart rows with one id and different texts.
    """
    return _grouped(docs, shingle_words, min_percent).drop("first")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The (doc_id, row_key) of one document of each group, each once.

    It is the smallest of those that near_duplicates marks as kept, also where an id is
    repeated. Different wordless texts are groups of their own.
    """
    return _grouped(docs, shingle_words, min_percent).where("first").select("doc_id", "row_key").distinct()


def _grouped(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The columns of near_duplicates, and first: whether the row has the smallest id and key of its group."""
    source = row_key(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text")
    signed = stored(
        source.mapInArrow(_signatures(shingle_words), "doc_id long, row_key long, n_shingles long, node long, bands array<long>, sketch binary"),
        "signatures",
    )
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "row_key")).alias("at"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    nodes = stored(nodes, "nodes")
    near = stored(_centre_pairs(_coarse(nodes)), "near")
    met = near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))).distinct()
    active = stored(nodes.join(met, "node", "left_semi").withColumn("root", F.col("node")), "active")
    pairs = stored(_estimated(near.unionByName(_centre_pairs(_finer(active, range(1)))).distinct(), active), "pairs")
    keys = active.select("node", F.col("at.doc_id").alias("_id"), F.col("at.row_key").alias("_key"))
    texts = source.join(keys, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    texts = stored(texts.dropDuplicates(["node"]).select("node", "text"), "texts")

    def linked(roots: DataFrame, pairs: DataFrame, texts: DataFrame = texts) -> DataFrame:
        """The nodes' roots (node, root) after the links among the pairs; each root stands for all linked before."""
        joined = connected_components(_links(pairs, texts.join(roots, "node").select("node", "root", "text"), shingle_words, min_percent))
        found = roots.join(joined.toDF("root", "_root"), "root", "left")
        return stored(found.select("node", F.coalesce("_root", "root").alias("root")), "roots")

    roots = linked(active.select("node", "root"), _best(pairs))
    mixed = stored(_in_mixed_buckets(active.drop("root").join(roots, "node")), "mixed")
    buckets = _coarse(mixed).unionByName(_finer(mixed, range(1 + MORE_DEALS)))
    roots = linked(roots, _estimated(_centre_pairs(buckets), mixed))
    mixed = _in_mixed_buckets(mixed.drop("root").join(roots, "node")).select("node", "root")
    texts = stored(texts.join(mixed, "node"), "mixed-texts")
    first = stored(_first_shingles(texts, shingle_words, min_percent), "first")
    roots = linked(roots, stored(_all_pairs_apart(first, min_percent), "pairs-apart"), texts.drop("root"))

    groups = nodes.select("node", "at").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    with_id_first = F.struct(F.col("at.doc_id").isNull(), "at.doc_id", "at.row_key")
    least = groups.groupBy("root").agg(F.min("at.doc_id").alias("component_id"), F.min_by("at", with_id_first).alias("least"))
    groups = groups.join(least, "root").select("node", "component_id", "least")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    first = F.col("node").isNull() | (F.struct("doc_id", "row_key").eqNullSafe(F.col("least")))
    found = signed.select("doc_id", "row_key", "n_shingles", "node").join(groups, "node", "left")
    return found.select("doc_id", "row_key", "n_shingles", component.alias("component_id"), first.alias("first")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
