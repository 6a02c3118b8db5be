"""Naming the language of texts with one Bloom filter of n-grams for all languages.

The model is an array of slots, each with one bit for every language. An n-gram sets its
language's bit in several slots; the bits that all its slots share are the languages that
have the n-gram, plus now and then a false positive. A text gets, for each language, the
number of its n-grams found there, less the false positives to be expected from how full
that language's bits are; the largest number decides.

Counting and filling the filter are Spark jobs over all training texts. The filter has a
fixed number of slots, whatever the corpus: that bounds what is collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from avlkit.llm.text import LOWER, Block, blocks, mix

UNKNOWN = "und"
GRAM_BYTES = 4
SLOT_BITS = 21
HASHES = 3
# An n-gram belongs to a language if it makes up this share of the language's n-grams, and
# at least this part of its share in the language where it is most common. The first bounds
# the n-grams of a language by its inverse; the second leaves out stray foreign words.
MIN_SHARE = 2e-6
MIN_RELATIVE = 0.2

# Letters as they are (ASCII ones in lower case), all else as a space. Bytes of other
# scripts and accented letters are 128 or more.
_FOLDED = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


@dataclass
class LanguageFilter:
    """languages[i] owns bit i of each slot, in slots[:, i // 64]."""

    languages: list[str]
    slots: np.ndarray

    def fill(self) -> np.ndarray:
        """For each language the chance that an n-gram it lacks is found all the same."""
        bits = [self.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1) for i in range(len(self.languages))]
        return np.array([b.mean() for b in bits]) ** HASHES


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block as integers, and for each text the index of its first one.

    Those with two spaces in a row or without any letter say nothing and are left out.
    """
    data = _FOLDED[block.data].astype(np.uint32)
    last = len(data) - GRAM_BYTES + 1
    if last <= 0:
        return np.zeros(0, np.uint32), np.zeros(block.rows + 1, np.int64)
    grams, use = np.zeros(last, np.uint32), np.ones(last, bool)
    for k in range(GRAM_BYTES):
        grams = grams << np.uint32(8) | data[k : k + last]
    space = data == 32
    double = space[:-1] & space[1:]
    for k in range(GRAM_BYTES - 1):
        use &= ~double[k : k + last]
    for k in range(1, GRAM_BYTES):  # n-grams that run into the next text
        joints = block.offsets[1:-1] - k
        use[joints[(joints >= 0) & (joints < last)]] = False
    where = np.flatnonzero(use)
    return grams[where], np.searchsorted(where, block.offsets)


def _slots_of(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    return [(hashes >> np.uint64(SLOT_BITS * k) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(HASHES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        codes, names = lang.indices.to_numpy(zero_copy_only=False), lang.dictionary.to_pylist()
        for block in blocks(batch):
            grams, bounds = _grams(block)
            of_gram = np.repeat(codes[block.first_row : block.first_row + block.rows], np.diff(bounds)).astype(np.uint64)
            keys, counts = np.unique(of_gram << np.uint64(32) | grams, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.array(names, pa.string()).take(pa.array((keys >> np.uint64(32)).astype(np.int32))),
                    "gram": (keys & np.uint64(0xFFFFFFFF)).astype(np.int64),
                    "n": counts.astype(np.int64),
                }
            )


def train(docs: DataFrame) -> LanguageFilter:
    """Learns from all rows with a text and a lang; with none, the filter knows no language."""
    spark = docs.sparkSession
    labelled = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counts = labelled.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(row.lang for row in totals.select("lang").collect())
    slots = np.zeros((1 << SLOT_BITS, len(languages) // 64 + 1), np.uint64)
    if not languages:
        return LanguageFilter(languages, slots)
    share = F.col("n") / F.col("total")
    known = (
        counts.join(F.broadcast(totals), "lang")
        .select("gram", F.struct(share.alias("share"), "lang").alias("at"))
        .where(F.col("at.share") >= MIN_SHARE)
        .groupBy("gram")
        .agg(F.collect_list("at").alias("at"), F.max("at.share").alias("top"))
        .select("gram", F.explode("at").alias("at"), "top")
        .where(F.col("at.share") >= MIN_RELATIVE * F.col("top"))
        .select("gram", "at.lang")
    )
    number = {name: i for i, name in enumerate(languages)}

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            index = rows["lang"].map(number).to_numpy(np.int64)
            for slot in _slots_of(rows["gram"].to_numpy()):
                yield pd.DataFrame({"slot": slot, "word": index // 64, "bits": np.left_shift(np.int64(1), index % 64)})

    filled = known.mapInPandas(fill, "slot long, word long, bits long").groupBy("slot", "word").agg(F.bit_or("bits").alias("bits"))
    rows = filled.toArrow()  # at most one row for each slot and 64 languages
    slots[rows["slot"].to_numpy(), rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, slots)


def _votes(model: LanguageFilter, false_share: np.ndarray, block: Block) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that the language has."""
    grams, bounds = _grams(block)
    sizes = np.diff(bounds)
    votes = np.zeros((block.rows, len(model.languages)))
    if not len(grams):
        return votes
    slots = _slots_of(grams)
    for word in range(model.slots.shape[1]):
        column = model.slots[:, word]
        shared = column[slots[0]]
        for slot in slots[1:]:
            shared &= column[slot]
        for i in range(64 * word, min(64 * word + 64, len(model.languages))):
            sums = np.concatenate([[0], np.cumsum(shared >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64)])
            votes[:, i] = sums[bounds[1:]] - sums[bounds[:-1]]
    votes -= sizes[:, None] * false_share
    return np.maximum(votes, 0) / np.maximum(sizes[:, None] * (1 - false_share), 1e-9)


def predict(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Adds lang_pred and score to the documents, replacing columns of these names.

    score is the winner's part of all languages' votes, 0 to 1, scaled by the share of the
    text's n-grams that the winner has; of equal votes the first language by name wins.
    lang_pred is "und", with score 0, for a null text, a text without a letter, and where
    the filter knows no language. A text whose n-grams no language has gets the first
    language by name and score 0. Nothing but the text is looked at.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def name_languages(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        false_share = model.fill()
        for batch in texts:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for block in blocks(batch):
                votes = _votes(model, false_share, block)
                best.append(votes.argmax(1))
                top = votes.max(1)
                score.append(np.minimum(top / np.maximum(votes.sum(1), 1e-9), 1) * np.minimum(top, 1))
            names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
            letters = batch.column("_letter")
            names = pa.compute.if_else(letters, names, UNKNOWN)
            scores = pa.compute.if_else(letters, pa.array(np.concatenate(score)), 0.0)
            rest = [batch.column(name) for name in columns]
            yield pa.record_batch([*rest, names, scores], names=[*columns, "lang_pred", "score"])

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    columns = docs.columns
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.withColumn("_letter", has_letter).mapInArrow(name_languages, schema)
