"""The stored files of a language model, with texts made up for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from avlkit.llm import language_model
from avlkit.llm.text import blocks

TEXTS = [(1, "a b a b c"), (2, "A b"), (3, None), (4, ""), (5, "d \n a")]


def test_base_columns_equal_plain_counts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    tokens = {i: [*(text or "").lower().split(), None] for i, text in TEXTS}
    counts = Counter(token for i in (1, 2, 3) for token in tokens[i])
    total, words = sum(counts.values()), len(counts)
    model = language_model.train(docs.where("doc_id <= 3"))
    assert model.statistics["tokens"] == total
    for row in language_model.score_texts(docs, model).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(token in counts for token in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (words + 1))) for t in own))


def test_a_model_with_a_missing_file_is_refused(spark):
    model = language_model.train(spark.createDataFrame(TEXTS, "doc_id long, text string"))
    folder = model.folder.removeprefix("file://")
    language_model.Scorer(model)
    lost = next(name for name in sorted(os.listdir(folder)) if name.startswith("pairs"))
    os.rename(f"{folder}/{lost}", f"{folder}/elsewhere")
    with pytest.raises(FileNotFoundError):
        language_model.Scorer(model)


def test_stored_hashes_are_searched_without_a_copy(spark):
    scorer = language_model.Scorer(language_model.train(spark.createDataFrame(TEXTS, "doc_id long, text string")))
    found = [columns["key"] for columns in (*scorer.pairs, *scorer.words) if len(columns["key"])]
    assert found and all(keys.flags.c_contiguous and keys.flags.aligned and not keys.flags.owndata for keys in found)


def test_counts_of_common_pairs_do_not_overflow():
    rows = np.array([(7, 8, 3_000_000_000)], language_model._TRIPLE)
    merged = language_model._merge_triples([rows, rows])
    assert merged["count"].tolist() == [6_000_000_000]
    assert language_model._pair_rows(merged)["count"][0] == pytest.approx(6e9)


def test_a_block_counts_each_pair_once():
    texts = [text for _, text in TEXTS]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    (block,) = blocks(batch)
    tokens = [["<begin>", *(text or "").lower().split(), "<end>"] for text in texts]
    expected = Counter(pair for text in tokens for pair in zip(text, text[1:], strict=False))
    rows = language_model._count_pairs(block)
    assert sorted(rows["count"]) == sorted(expected.values())
    assert len(np.unique(rows[["first", "second"]])) == len(rows)
    assert (np.diff(rows["first"].astype(object)) >= 0).all()
