"""Short fingerprints of texts, whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once. The upper bits of the hash choose one
of 256 bins, and a bin keeps its least hash. An empty bin takes over the value of another one,
trying others in a random order until it meets one that had shingles (optimal densification),
so that short texts compare as well as long ones. Eight low-order bits of each bin are
stored; that bins of different shingles agree once in 256 times is taken out of the estimate.

All of it are column expressions: a fingerprint needs no shuffle and no Python worker.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
_REST = (1 << (64 - BIN_BITS)) - 1
_DISTANCES = [0, *Random(1).sample(range(1, BINS), BINS - 1)]
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once although use names it often."""
    return F.transform(F.array(value), use)[0]


def _bin_of(value: Column) -> Column:
    """0 to 255 by the upper bits, ascending with the signed value."""
    return F.shiftright(value, 64 - BIN_BITS) + BINS // 2


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of neighbouring words, or one for all words of a shorter text; none without words."""

    def hashes(found: Column) -> Column:
        runs = F.sequence(F.lit(0), F.size(found) - words)
        whole = F.when(F.size(found) > 0, F.array(F.xxhash64(found))).otherwise(F.array().cast("array<bigint>"))
        shingles = F.transform(runs, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(words)]))
        return F.when(F.size(found) >= words, shingles).otherwise(whole)

    return _let(F.filter(F.split(text, _WHITE_SPACE), lambda word: word != ""), hashes)


def _bins(hashes: Column) -> Column:
    """The low-order byte of the least hash of each bin; null in an empty bin."""
    # The largest value of each bin stands in for it if it is empty.
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(_REST)))
    least = _let(
        F.sort_array(F.concat(hashes, ends)),
        lambda all_: F.filter(all_, lambda value, i: (i == 0) | (_bin_of(value) != _bin_of(F.get(all_, i - 1)))),
    )
    return F.transform(least, lambda value: F.when(value.bitwiseAND(F.lit(_REST)) != _REST, value.bitwiseAND(F.lit(255)).cast("int")))


def _densified(bins: Column) -> Column:
    """Fills empty bins from those that had shingles.

    Bin b tries the bins b ^ distance, eight in a turn. The distances are all numbers up to 255
    in a fixed random order, so every bin gets round to all others.
    """

    def state(values: Column) -> Column:
        return _let(values, lambda v: F.struct(v.alias("values"), F.exists(v, lambda value: value.isNull()).alias("open")))

    def fill(own: Column) -> Column:
        def turn(before: Column, distances: Column) -> Column:
            tried = F.transform(before["values"], lambda value, b: F.coalesce(value, *[F.get(own, b.bitwiseXOR(distances[k])) for k in names]))
            return F.when(before["open"], state(tried)).otherwise(before)

        return F.aggregate(F.array(*turns), state(own), turn)["values"]

    names = "abcdefgh"
    turns = [F.struct(*[F.lit(d).alias(k) for k, d in zip(names, _DISTANCES[i : i + 8], strict=True)]) for i in range(0, BINS, 8)]
    return _let(bins, fill)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text, 512 hex digits; an empty one for a null or a text without words.

    Words are runs of anything but ASCII white space. Texts with the same shingles have the
    same fingerprint.
    """
    code = lambda hashes: F.array_join(F.transform(_densified(_bins(hashes)), lambda value: F.lpad(F.hex(value), 2, "0")), "")
    return F.coalesce(_let(shingle_hashes(text, words), lambda hashes: F.when(F.size(hashes) > 0, code(hashes)).otherwise("")), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles of two texts, 0 to 1, from their fingerprints.

    Its standard error is some 3 points for texts of hundreds of words, more for a few words.
    Two empty fingerprints are alike, an empty one and another are not.
    """
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    equal = F.size(F.filter(bins, lambda b_: F.substring(a, 2 * b_ + 1, F.lit(2)) == F.substring(b, 2 * b_ + 1, F.lit(2)))) / BINS
    chance = 1 / 256
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest((equal - chance) / (1 - chance), F.lit(0.0)))
