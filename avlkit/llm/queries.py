"""The corpus operators with production settings on whole stored tables.

Each function takes the session and the folder of the tables. Results name rows by their
id and stand for long texts by their SHA-256, so they stay small beside their input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from avlkit.llm import byte_bpe, decontamination, html_text, language_id, language_model, line_dedup, near_dedup, passage_dedup, quality_rules, token_counts, vector_codes
from avlkit.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def _fold(folds: int) -> Column:
    """Deals documents into folds by their id, the same way in every run and system."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    cleaned = line_dedup.dedupe_lines(_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same in SQL. Line keys ignore outer ASCII white space and the case of A-Z.
DOCUMENTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
  SELECT k.*, c.key IS NOT NULL AS dropped FROM keyed k LEFT JOIN common c ON k.key = c.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by 80 % overlap of four-word shingles."""
    found = near_dedup.near_duplicates(_documents(spark, folder), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edit distance."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontamination.find_leaks(_documents(spark, folder), benchmark).drop("row_key")


def _ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    ids = byte_bpe.encode_texts(_documents(spark, folder).select("doc_id", "text"), _ranks_path()).select("doc_id", "ids")
    return byte_bpe.decode_ids(ids, _ranks_path()).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the line rules measure on every document, and whether it is kept."""
    return quality_rules.apply_quality_rules(_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_percent"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_documents(spark, folder).select("doc_id", "text"), path)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of four fifths of them; the rest is held out."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.statistics["tokens"]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return html_text.extract_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that occur anywhere else, as a digest."""
    cleaned = passage_dedup.drop_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The short code of every vector that can be coded, its error, and the digest of the codebooks."""
    vectors = vector_codes.usable(spark.read.parquet(table_path(folder, "embeddings")))
    books = vector_codes.train(vectors)
    coded = vector_codes.with_label_error(vector_codes.encode(vectors, books))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
