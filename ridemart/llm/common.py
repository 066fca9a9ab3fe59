"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ridemart.session import checkpoint_root, new_run_folder

#: Rows of one key that may meet in one task of a join.
ROWS_TOGETHER = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared checkpoint folder, safe from lost executors."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """A frame as read back from a new run folder. Plans that go on from it know nothing of how it was made."""
    path = new_run_folder(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, together: int = ROWS_TOGETHER) -> DataFrame:
    """Inner join of rows to a lookup that has one row for each key and ``n``, the number of rows with that key.

    Rows of a key with over ``together`` of them stay where they are and its
    lookup row is broadcast; of such keys there are at most the number of all
    rows / ``together``. All other rows are shuffled by key.
    """
    frequent = F.broadcast(lookup.where(F.col("n") > together))
    others = rows.join(frequent.select(key), key, "left_anti").join(lookup.where(F.col("n") <= together), key)
    return rows.join(frequent, key).unionByName(others)


def type_of(frame: DataFrame, column: str) -> str:
    """A column's type as DDL text, for the schema of a mapped result."""
    kind: DataType = frame.schema[column].dataType
    return kind.simpleString()


def texts_in(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of an Arrow batch, NULL as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches to at most ``rows`` rows, so that working memory stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def ascii_lower(column):
    """Lower-case A-Z and leave every other character."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
