"""The corpus operators applied to stored tables, one job each.

Every job takes a session and the folder that holds the tables as Parquet, and
works on whole tables and whole texts. Tokenizer files are found in ``tokenizers``, a
folder that defaults to the environment variable TOKENIZER_DIR; their content
travels with the tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm import (
    bpe_codec, contamination, licenses, line_dedup, mixture, near_duplicates, quality, search, token_counts, token_files, top_scores, warc,
)
from ridemart.llm.common import table
from ridemart.session import new_run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer(name: str, tokenizers: str | None = None) -> str:
    """The content of a tokenizer file."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a passage that repeats a benchmark item, with its place and similarity."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer(WORD_TOKENIZER))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because an earlier document holds them, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_scores.top_scores(table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight, and into which of its shards."""
    shards = F.array_sort(F.array_distinct(F.flatten("pieces.shards"))).alias("shards")
    return mixture.mixture(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", shards)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the stored token files."""
    path = token_files.write_token_files(table(spark, folder, "documents"), new_run_folder(spark, "token-files"), tokenizer(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, path).drop("ids")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the WARC archives that the pages are stored in."""
    index = warc.archive_pages(table(spark, folder, "pages"), new_run_folder(spark, "archives"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "start", "length")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labels of documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the least doc_id of its group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text that they decode to."""
    content = tokenizer(BYTE_TOKENIZER)
    decoded = bpe_codec.decode(bpe_codec.encode(table(spark, folder, "documents"), content), content)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
