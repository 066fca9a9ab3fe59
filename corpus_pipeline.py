"""From raw documents to token files: quality, near duplicates, benchmark leaks, source mix, token ids.

STAGES lists the steps in order. Each takes (spark, docs, folder), where docs is
what the step before it kept and folder holds the tables ``documents``,
``labels`` and ``benchmark``, and returns a DataFrame. ``run`` stores every
step's result as Parquet before the next one reads it, so that lost executors
never repeat finished steps.

NULL and empty texts pass through all filters like any other text, and each
filter keeps the columns that it gets. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm import contamination, mixture, near_duplicates, quality, token_files
from ridemart.llm.common import table
from ridemart.llm.jobs import BYTE_TOKENIZER, tokenizer
from ridemart.session import new_run_folder


def spare_name(docs: DataFrame) -> str:
    """A column name that no column of a table has."""
    return max(docs.columns, key=len) + "_"


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows as stored with a number each, and the name of its column.

    Ids may be repeated or NULL, so they can't tell rows apart. Rows are stored
    since a number must stay with its row.
    """
    path, row = f"{new_run_folder(spark, 'numbered')}/documents", spare_name(docs)
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), row


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the texts labelled good."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    spare = spare_name(docs)  # for a column that is named like the score
    scored = quality.score_quality(docs.withColumnRenamed("quality_score", spare), model)
    return scored.where("quality_score >= 0.5").drop("quality_score").withColumnRenamed(spare, "quality_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, with the least id; NULL ids come last."""
    rows, row = numbered(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicates.near_duplicate_groups(rows.select(place.alias("doc_id"), "text"))
    return rows.join(groups.select(F.col("component_id.row").alias(row)).distinct(), row, "left_semi").drop(row)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage that repeats a benchmark item."""
    rows, row = numbered(spark, docs)
    leaks = contamination.contaminated(rows.select(F.col(row).alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as a mix of all sources by weight takes them."""
    return mixture.mixed_documents(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, number and checksum of each document's ids in the stored token files."""
    path = token_files.write_token_files(docs, new_run_folder(spark, "token-files"), tokenizer(BYTE_TOKENIZER))
    return token_files.read_token_files(spark, path).drop("ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", store_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    work = new_run_folder(spark, "corpus")
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
