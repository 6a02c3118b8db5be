"""Cleaning documents line by line, then judging them by what is left.

Each line is tested by itself: for punctuation that prose does not have, for menus and
link lists, and for boilerplate phrases. Failing lines are taken out. A document that
loses too much of its text this way is rejected as a whole, as are documents that are
too short or that repeat themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from avlkit.llm.text import Block, blocks, find_words, mix, word_hashes, word_ngrams

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
REPEAT_WINDOW = 3

_SYMBOLS = b"#*$%&|<>"
# Phrases of notices and calls to act, and the labels of menus, in English, French, German and Spanish.
_BOILERPLATE = re.compile(
    (
        r"all rights reserved|\blicen[sc]ed under\b|\breleased under the\b|\bcopyright (?:\(c\)|©|\d)|"
        r"\bterms (?:of (?:use|service)|and conditions)\b|\bprivacy policy\b|\b(?:use|uses|accept) cookies\b|"
        r"\benable javascript\b|\bsubscribe to (?:our|the)\b|\bsign up for\b|\bclick here\b|\bshare (?:this|on)\b|"
        r"tous droits réservés|politique de confidentialité|conditions (?:générales|d'utilisation)|cliquez ici|accepte[rz] les cookies|"
        r"alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|klicken sie hier|hier klicken|cookies (?:akzeptieren|zustimmen)|"
        r"todos los derechos reservados|política de privacidad|términos y condiciones|haga clic aquí|aceptar (?:las )?cookies"
    ).encode(),
    re.IGNORECASE,
)
_SEPARATORS = re.compile(rb"\s(?:\||>|\xc2\xbb|\xe2\x80\xba|\xc2\xb7|\xe2\x80\xa2)\s")
_NAVIGATION = re.compile(
    (
        r"(?:home|menu|next|previous|back to top|log ?in|log ?out|sign in|register|search|contact(?: us)?|about(?: us)?|"
        r"read more|comments?|older posts|newer posts|skip to content|"
        r"accueil|suivant|précédent|connexion|rechercher?|lire la suite|haut de page|"
        r"startseite|weiter|zurück|anmelden|suche|kontakt|impressum|weiterlesen|nach oben|"
        r"inicio|siguiente|anterior|iniciar sesión|buscar|contacto|leer más)\W*"
    ).encode(),
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(rb"(?<=[.!?])\s+")

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_fails(line: bytes) -> bool:
    """Whether a line with at least one word is not prose.

    Boilerplate phrases count for their sentences: a line fails if these are more than half
    of it, however long it is, so prose that mentions such a phrase stays.
    """
    size = len(line)
    marks = size - len(line.translate(None, b"#*$%&|<>{}[]\\=_~^@/+"))
    shouts = line.count(b"!") + line.count(b"?")
    if 10 * marks > size or shouts > 3 and 3 * shouts > line.count(b" "):
        return True
    if len(_SEPARATORS.findall(line)) >= 2 or _NAVIGATION.fullmatch(line):
        return True
    if _BOILERPLATE.search(line) is None:
        return False
    return 2 * sum(len(part) for part in _SENTENCE_END.split(line) if _BOILERPLATE.search(part)) > size


def _repeated_words(block: Block) -> np.ndarray:
    """For each text, the words in windows that the text holds more than once."""
    words = find_words(block)
    windows = word_ngrams(word_hashes(block.data, words), REPEAT_WINDOW)
    of_text = np.repeat(np.arange(block.rows), words.counts)
    inside = np.flatnonzero(of_text[: len(windows)] == of_text[REPEAT_WINDOW - 1 :])
    keys = mix(windows[inside] + of_text[inside].astype(np.uint64))
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.starts), bool)
    for k in range(REPEAT_WINDOW):
        covered[inside[counts[place] > 1] + k] = True
    return np.bincount(of_text[covered], minlength=block.rows)


def _clean(text: bytes) -> tuple[list[int], int, bytes]:
    """(words, their characters, symbols, repeated lines), the word bytes lost, and the lines that stay."""
    words = text.split()
    lines = text.split(b"\n")
    seen, repeated, lost, kept = set(), 0, 0, []
    for line in lines:
        bare = line.strip()
        if bare:
            repeated += line in seen
            seen.add(line)
            if line_fails(bare):
                lost += sum(map(len, bare.split()))
                continue
        kept.append(line)
    joined = b"".join(words)
    symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
    return [len(words), len(joined.decode("utf-8", "replace")), symbols, repeated], 100 * lost // max(len(joined), 1), b"\n".join(kept)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Cleans each document and adds what was measured and decided.

    text holds the lines that passed. Added, in place of columns of these names: n_words,
    word_chars, n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in runs of three found more than once), lost_percent (of the text, with the
    lines taken out), base_failed (too short or too repetitive) and kept (passed that and
    lost no more than half). A null text counts as empty, fails, and stays null.
    """
    docs = docs.drop(*_MEASURES, "lost_percent", "base_failed", "kept")
    where = docs.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = [_clean(block.text(row)) for row in range(block.rows)]
                n_words, chars, symbols, repeated = np.array([f[0] for f in found], np.int64).T
                lost = np.array([f[1] for f in found], np.int64)
                repeats = _repeated_words(block)
                failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
                rows = batch.slice(block.first_row, block.rows)
                texts = pa.array([f[2] for f in found], pa.binary()).cast(pa.string())
                columns = rows.columns
                columns[where] = pa.compute.if_else(rows.column("text").is_valid(), texts, None)
                columns += [pa.array(c) for c in (n_words, chars, symbols, repeated, repeats, lost, failed, ~failed & (lost <= MAX_LOST_PERCENT))]
                yield pa.record_batch(columns, names=schema.names)

    added = [StructField(name, LongType()) for name in [*_MEASURES, "lost_percent"]]
    fields = [StructField(f.name, StringType()) if f.name == "text" else f for f in docs.schema.fields]
    schema = StructType([*fields, *added, StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    return docs.mapInArrow(judge, schema)
