"""Counting the tokens of texts with finite-state transducers compiled from a tokenizer.

Two transducers stand for a byte-level BPE tokenizer:

* One reads classes of characters and marks where pre-tokens begin. It has twelve states,
  so a text can be cut into chunks that are read side by side from every state at once.
  That gives each chunk a map from the state before it to the state after it. A parallel
  prefix scan composes the maps, which tells each chunk the state it really begins in.
* One reads pre-tokens. Each transition is annotated with the number of tokens that it
  adds, so a pre-token's count is the sum along its path. States are compiled when a
  pre-token first needs them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from avlkit.llm.text import Block, blocks, mix, range_hashes

CHUNK = 256
# A worker forgets its compiled states and counts beyond these numbers, and starts anew.
MAX_STATES, MAX_COUNTS = 300_000, 500_000

# Classes of characters. The contractions 's 't 'm 'd 're 've 'll are pre-tokens.
_LETTER, _NUMBER, _OTHER, _SPACE, _WHITE, _QUOTE, _STMD, _R, _V, _L, _E, _END = range(12)
# States: between pre-tokens; in a run of letters, numbers, others; after one or more
# white-space characters, the last one a space or not; after a quote that may begin a
# contraction, and after 'r 'v 'l.
_BETWEEN, _IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _SPACE_1, _SPACE_N, _WHITE_1, _WHITE_N, _QUOTED, _QUOTED_R, _QUOTED_V, _QUOTED_L = range(12)
_HERE, _BEFORE = 1, 2  # a pre-token begins at this character, at the one before it
_END_CODE = 0x110000


def _step(state: int, char: int) -> tuple[int, int]:
    """(next state, marks) of the pre-token transducer."""
    white = char in (_SPACE, _WHITE)
    run = {_NUMBER: _IN_NUMBERS, _OTHER: _IN_OTHERS, _QUOTE: _QUOTED, _SPACE: _SPACE_1, _WHITE: _WHITE_1}.get(char, _IN_LETTERS)
    if char == _END:
        return _BETWEEN, _BEFORE if state in (_QUOTED_R, _QUOTED_V, _QUOTED_L) else 0
    if state in (_SPACE_1, _SPACE_N, _WHITE_1, _WHITE_N):
        if white:
            return (_SPACE_N if char == _SPACE else _WHITE_N), 0
        split = _BEFORE if state in (_SPACE_N, _WHITE_N) else 0  # the last one of a run stands apart
        if state in (_SPACE_1, _SPACE_N):  # a space goes with what follows, and a quote then begins nothing
            return (_IN_OTHERS if char == _QUOTE else run), split
        return run, split | _HERE
    if state == _QUOTED:
        after = {_STMD: _BETWEEN, _R: _QUOTED_R, _V: _QUOTED_V, _L: _QUOTED_L, _OTHER: _IN_OTHERS, _QUOTE: _IN_OTHERS}
        return (after[char], 0) if char in after else (run, _HERE)
    if state in (_QUOTED_R, _QUOTED_V, _QUOTED_L):
        if char == (_L if state == _QUOTED_L else _E):
            return _BETWEEN, 0
        after, marks = _step(_IN_LETTERS, char)
        return after, marks | _BEFORE
    if state == _IN_OTHERS and char in (_OTHER, _QUOTE):
        return _IN_OTHERS, 0
    return run, 0 if run == state else _HERE


_STEPS = [_step(state, char) for state in range(12) for char in range(12)]
_NEXT = np.array([12 * after for after, _ in _STEPS], np.uint8)
_MARKS = np.array([marks for _, marks in _STEPS], np.uint8)


@cache
def _classes() -> np.ndarray:
    """The class of every code point, and of the end mark."""
    found = np.full(_END_CODE + 1, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, _END_CODE)]))
    codes = np.frombuffer(every.encode("utf-32-le"), np.uint32)
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\p{White_Space}+", _WHITE)):
        for run in regex.finditer(pattern, every):
            found[codes[run.start() : run.end()]] = kind
    for char, kind in {" ": _SPACE, "'": _QUOTE, "s": _STMD, "t": _STMD, "m": _STMD, "d": _STMD, "r": _R, "v": _V, "l": _L, "e": _E}.items():
        found[ord(char)] = kind
    found[_END_CODE] = _END
    return found


def pre_token_starts(classes: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Where pre-tokens begin in a sequence of character classes that ends with an end mark."""
    padded = np.full(-(-len(classes) // chunk) * chunk, _END, np.uint8)
    padded[: len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(-1, chunk).T)
    maps = np.tile(12 * np.arange(12, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = _NEXT[maps + column[:, None]]
    maps //= 12
    reach = 1
    while reach < len(maps):  # maps[i] comes to cover the chunks from i back to the first
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    state = 12 * np.concatenate([[_BETWEEN], maps[:-1, _BETWEEN]]).astype(np.uint8)
    marks = np.empty_like(columns)
    for i, column in enumerate(columns):
        state += column
        marks[i] = _MARKS[state]
        state = _NEXT[state]
    marks = marks.T.ravel()
    here = marks & _HERE > 0
    here[:-1] |= marks[1:] & _BEFORE > 0
    return np.flatnonzero(here)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones themselves, then from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class TokenCounter:
    """Counts the tokens of pre-tokens. tokenizer is the content of a tokenizers JSON file."""

    def __init__(self, tokenizer: dict):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in tokenizer["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.halves = {left + right: (left, right) for left, right in reversed(pairs)}
        self.tokens = set(self.halves) | set(_byte_letters())
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in tokenizer.get("added_tokens", [])]
        self.letters = dict(enumerate(_byte_letters()))
        self.fits: dict[tuple[str, str], bool] = {}
        self.counts: dict[int, int] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        # For each state: the transitions out of it, the last token so far, all tokens so far.
        self.next: list[dict[str, int]] = [{}]
        self.last, self.total = [""], [0]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that lie at one edge of a token while it is merged, each with the rank at which it goes."""
        parts, gone = [], float("inf")
        while True:
            parts.append((token, gone))
            if token not in self.halves:
                return parts
            gone = self.ranks[self.halves[token]]
            token = self.halves[token][side]

    def _fit(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those within them."""
        if (known := self.fits.get((left, right))) is None:
            known = not any(
                (rank := self.ranks.get((a, b))) is not None and rank < a_gone and rank <= b_gone
                for a, a_gone in self._edge(left, 1)
                for b, b_gone in self._edge(right, 0)
            )
            self.fits[left, right] = known
        return known

    def count(self, pre_token: bytes) -> int:
        text = pre_token.decode("latin-1").translate(self.letters)
        if len(self.last) > MAX_STATES:
            self._forget_states()
        path = [0]
        for end, char in enumerate(text, 1):
            state = self.next[path[-1]].get(char)
            if state is None:
                state = self._compile(text[max(0, end - self.longest) : end], path, char)
            path.append(state)
        return self.total[path[-1]]

    def _compile(self, text: str, path: list[int], char: str) -> int:
        """Adds the state after char. The token that ends there is the one that fits those before it."""
        for size in range(len(text), 0, -1):
            token = text[-size:]
            if token in self.tokens:
                before = path[len(path) - size]
                if before == 0 or self._fit(self.last[before], token):
                    break
        self.next.append({})
        self.last.append(token)
        self.total.append(self.total[before] + 1)
        self.next[path[-1]][char] = len(self.last) - 1
        return len(self.last) - 1

    def count_block(self, block: Block) -> np.ndarray:
        """The number of tokens of each text of a block."""
        raw = block.data.tobytes()
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
        totals = np.zeros(block.rows, np.int64)
        for special in self.special:  # one token each, and nothing joins across it
            if special.encode() in raw:
                codes = codes.copy()
                for row in range(block.rows):
                    for hit in regex.finditer(regex.escape(special), block.text(row).decode("utf-8")):
                        codes[first[row] + hit.start() : first[row] + hit.end()] = _END_CODE
                        totals[row] += 1
        codes = np.insert(codes, first[1:], _END_CODE)
        first = first + np.arange(len(first))
        classes = _classes()[codes]
        starts, stops = pre_token_starts(classes), np.flatnonzero(classes == _END)
        if not len(starts):
            return totals
        ends = np.minimum(np.append(starts[1:], len(codes)), stops[np.searchsorted(stops, starts)])
        keys, where, place = np.unique(range_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts, ends), return_index=True, return_inverse=True)
        if len(self.counts) > MAX_COUNTS:
            self.counts = {}
        found = list(map(self.counts.get, keys.tolist()))
        for i in [i for i, n in enumerate(found) if n is None]:
            text = codes[starts[where[i]] : ends[where[i]]].tobytes().decode("utf-32-le")
            found[i] = self.counts[int(keys[i])] = self.count(text.encode())
        sums = np.concatenate([[0], np.cumsum(np.array(found, np.int64)[place])])
        at = np.searchsorted(starts, first)
        return totals + sums[at[1:]] - sums[at[:-1]]


@cache
def _counter(name: str) -> TokenCounter:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return TokenCounter(json.load(file))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds n_tokens, the number of tokens of each text, in place of a column of this name.

    tokenizer_path is a tokenizers JSON file of a byte-level BPE model with the usual split
    pattern; Spark hands it to every worker. No begin or end tokens are counted; special
    tokens written out in a text count as one each. A null or empty text has none.
    """
    docs = docs.drop("n_tokens")
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            counts = [np.zeros(0, np.int64), *(counter.count_block(block) for block in blocks(batch))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(counts))], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, StructType([*docs.schema.fields, StructField("n_tokens", LongType())]))
