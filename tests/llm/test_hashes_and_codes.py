"""Fingerprints, the hash tree and vector codes against plain computations. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from avlkit.llm import fingerprints, merkle, vector_codes
from avlkit.llm.positions import numbered
from avlkit.llm.split_tree import SplitTree


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def test_positions_follow_the_order_within_groups_that_span_tasks(spark):
    rows = [("a", i * 7 % 501) for i in range(501)] + [("b", 3), ("b", 3), (None, 1), ("c", None), ("c", 2)]
    table = spark.createDataFrame(rows, "g string, k long").repartition(5).withColumn("size", F.lit("other"))
    found = numbered(table, "g", "k").collect()
    by_group = {}
    for row in found:
        by_group.setdefault(row["g"], []).append((row["position"], row["k"], row["size"]))
    assert sorted(by_group["a"]) == [(i, i, 501) for i in range(501)]
    assert sorted(by_group["b"]) == [(0, 3, 2), (1, 3, 2)] and by_group[None] == [(0, 1, 1)]
    assert sorted(by_group["c"]) == [(0, None, 2), (1, 2, 2)]


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_likeness_estimates_the_overlap_of_shingles(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    pairs = []
    for n in (3, 12, 60, 300, 3000) * 8:
        a = [rng.choice(words) for _ in range(n)]
        cut = rng.randrange(n + 1)
        pairs.append((" ".join(a), " ".join(a[:cut] + [rng.choice(words) for _ in range(n - cut)])))
    pairs += [("", ""), ("", "a b"), (None, " \t"), ("a  b\nc", "a b c"), ("x " * 50_000, "x x x x x")]
    table = spark.createDataFrame(pairs, "a string, b string").select("*", *[fingerprints.fingerprint(F.col(c)).alias(f"f{c}") for c in "ab"])
    errors = []
    for row in table.withColumn("near", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect():
        a, b = shingles(row["a"] or ""), shingles(row["b"] or "")
        assert len(row["fa"]) == (512 if a else 0)
        assert (row["fa"] == row["fb"]) == (a == b)
        if len(a | b) > 10 or a == b or not a & b:
            errors.append(row["near"] - (len(a & b) / len(a | b) if a | b else 1.0))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.16


def plain_tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, i, place in zip(proofs, range(len(at)), at, strict=True):
            run, slot = leaves[place // arity * arity :][:arity], place % arity
            proof.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[i] = place // arity
        leaves = [digest(*leaves[i : i + arity]) for i in range(0, len(leaves), arity)]
    return leaves[0], proofs


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_hash_tree_equals_one_built_by_hand(spark, arity):
    sizes = {None: 1, "": 2, "Z": 17, "a": 40, "é": 16, "\U0001f68c": 33}
    rows = [(i * 31 % 1009, source, None if i % 9 == 0 else f"text {i % 5}", "kept") for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, source string, text string, root string")
    leaves = table.withColumn("leaf", merkle.leaf_digest(F.col("id"), F.col("text")))
    found = merkle.prove(leaves.withColumnRenamed("root", "tree"), "leaf", "source", "id", arity)
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("digest", merkle.proof_digest(F.col("proof"))).collect()

    groups = {source: sorted((r for r in rows if r[1] == source), key=lambda r: r[0]) for source in sizes}
    leaf = {r: digest(f"{len(str(r[0]))}:{r[0]}", "-" if r[2] is None else f"{len(r[2])}:{r[2]}") for r in rows}
    trees = [plain_tree([leaf[r] for r in groups[source]], arity) for source in sizes]  # sizes are in order
    root, upper = plain_tree([top for top, _ in trees], arity)
    want = {}
    for source, (top, proofs), above in zip(sizes, trees, upper, strict=True):
        for row, proof in zip(groups[source], proofs, strict=True):
            want[row[:2]] = (leaf[row], top, root, root, digest(*(left + right for left, right in proof + above)))
    assert {(r["id"], r["source"]): (r["leaf"], r["subroot"], r["root"], r["folded"], r["digest"]) for r in found} == want
    assert len(found) == len(rows) and {r["tree"] for r in found} == {"kept"}


def test_hash_tree_of_nothing_and_of_repeated_rows(spark):
    table = spark.createDataFrame([(1, "s", "t")] * 3 + [(None, None, None)], "id long, source string, text string")
    leaves = table.withColumn("leaf", merkle.leaf_digest(F.col("id"), F.col("text")))
    found = merkle.prove(leaves, "leaf", "source", "id").withColumn("ok", merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert [r["ok"] for r in found.collect()] == [True] * 4
    assert merkle.prove(leaves.where("false"), "leaf", "source", "id").collect() == []


@pytest.mark.parametrize("spread", [1, 3, 400])
def test_split_tree_finds_the_first_of_the_nearest(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, (256, 4)).astype(float)
    queries = rng.integers(-spread, spread + 1, (3000, 4)).astype(float)
    exact = ((queries[:, None] - entries) ** 2).sum(2)
    number, distance = SplitTree(entries).nearest(queries)
    assert (number == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def plain_codes(rows: list[tuple], entries: int, rounds: int):
    rows = sorted(rows)
    vectors = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in rows]).reshape(len(rows), 4, -1)
    books = [vectors[:entries, part].copy() for part in range(4)]

    def nearest(part: int):
        exact = ((vectors[:, part, None] - books[part]) ** 2).sum(2)
        return exact.argmin(1), exact.min(1)

    for _ in range(rounds):
        for part in range(4):
            number, _ = nearest(part)
            for entry in set(number.tolist()):
                books[part][entry] = vectors[number == entry, part].sum(0) // (number == entry).sum()
    found = [nearest(part) for part in range(4)]
    return {row[0]: ("".join(f"{f[0][i]:02x}" for f in found), sum(int(f[1][i]) for f in found)) for i, row in enumerate(rows)}, np.array(books)


def test_vector_codes_equal_plain_ones_whatever_the_partitions(spark):
    rng = np.random.default_rng(4)
    rows = [(i, np.round(rng.normal(0, 0.3, 8), 1 + i % 3).astype(np.float32).tolist(), None if i % 5 == 0 else i % 3) for i in range(700)]
    odd = [(-9, None, 1), (-8, [0.1] * 7 + [None], 1), (-7, [0.1] * 7 + [float("nan")], 1), (-6, [float("-inf")] * 8, 1), (-5, [], 1), (900, [0.5] * 4, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, code string").repartition(6)
    vectors = vector_codes.usable(table)
    books = vector_codes.train(vectors, entries=20, rounds=3)
    found = vector_codes.with_label_error(vector_codes.encode(vectors, books)).collect()
    want, want_books = plain_codes(rows, 20, 3)
    assert (books == want_books).all()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == want
    labels = {row[0]: row[2] for row in rows}
    for row in found:
        assert row["label_error"] == sum(error for i, (_, error) in want.items() if labels[i] == row["label"])


def test_vector_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.5] * 4, None)], "vec_id long, embedding array<float>, label int")
    vectors = vector_codes.usable(table)
    assert [tuple(r) for r in vector_codes.encode(vectors, vector_codes.train(vectors)).collect()] == [(1, None, "00000000", 0)] * 2
    nothing = vector_codes.usable(table.where("false"))
    assert vector_codes.encode(nothing, vector_codes.train(nothing)).collect() == []
