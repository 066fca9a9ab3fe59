"""Headerless comma-separated feeds read as text bound by position.

Fields follow RFC 4180 quoting: a field holding a comma or a quote is quoted
and its quotes doubled. An empty field is NULL; a short record gets NULL in
its missing columns and fields past the last column are dropped. Text is kept
exactly, without trimming. Files are split by Spark across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(columns: Sequence[str] | T.StructType) -> T.StructType:
    names = [f.name for f in columns.fields] if isinstance(columns, T.StructType) else list(columns)
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def csv_scan(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | T.StructType,
             line_breaks: bool = False) -> DataFrame:
    """Read headerless CSV files as text columns bound by position; empty text becomes NULL.

    With ``line_breaks``, quoted fields may hold line breaks; each file is then
    read by one task.
    """
    schema = text_schema(columns)
    paths = [path] if isinstance(path, str) else list(path)
    options = CSV_OPTIONS | ({"multiLine": "true", "lineSep": "\n"} if line_breaks else {})
    df = spark.read.schema(schema).options(**options).csv(paths)
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schema.fields])


def csv_write(df: DataFrame, path: str) -> str:
    """Write rows as headerless CSV in the same quoting; NULL becomes an empty field, spaces are kept."""
    (df.write.mode("overwrite").option("header", "false").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path
