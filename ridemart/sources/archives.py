"""Uploaded zip archives, each holding one headerless CSV file of a feed.

Archives arrive as rows ``(archive_name, entry_name, modified, payload)``,
the payload being the zip file's bytes. A zip file cannot be split, so
parallelism comes from the number of archives: they are hash-partitioned by
name over the tasks, and each task decompresses its archives as a stream with
Python's ``zipfile`` and ``csv`` modules inside ``mapInArrow``, emitting
bounded Arrow batches of records. Binding the fields to a feed's columns,
NULL for empty fields, happens back in Spark expressions.

An archive is read to its end once before any record is emitted, so a damaged
one adds no rows. Every archive yields one marker row without fields; its
``readable`` is false for payloads that cannot be read, so they can be listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

RECORDS_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType(), True),
    T.StructField("entry_name", T.StringType(), True),
    T.StructField("readable", T.BooleanType(), True),
    T.StructField("record_no", T.LongType(), True),
    T.StructField("fields", T.ArrayType(T.StringType(), True), True),
])

# Records emitted per Arrow batch, so a large archive streams in bounded pieces.
RECORDS_PER_BATCH = 16384


def archive_records(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every CSV record of every archive: ``(archive_name, entry_name, readable, record_no, fields)``.

    Each archive also has one marker row without record_no and fields.
    """

    def unpack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Defined here so that Spark ships its code: workers need pyarrow, not this package.
        import csv
        import io
        import zipfile
        import zlib

        csv.field_size_limit(2**31 - 1)
        out_type = pa.schema([
            ("archive_name", pa.string()), ("entry_name", pa.string()), ("readable", pa.bool_()),
            ("record_no", pa.int64()), ("fields", pa.list_(pa.string())),
        ])

        def flush(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=t.type) for c, t in zip(zip(*rows), out_type)], schema=out_type)

        def records(archive, member):
            """Records end at LF or CR LF only. A lone CR is text, but csv would end a record there, so a stand-in takes its place."""
            def lines(text):
                for line in text:
                    end = "\r\n" if line.endswith("\r\n") else ""
                    yield line.removesuffix(end).replace("\r", lone) + end if "\r" in line else line

            lone = "\udc0d"  # never comes from decoding UTF-8
            with archive.open(member) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
                for record in filter(None, csv.reader(lines(text), delimiter=",", quotechar='"', doublequote=True, strict=False)):
                    yield [field.replace(lone, "\r") for field in record]

        for batch in batches:
            for name, entry, payload in zip(batch.column("archive_name").to_pylist(),
                                            batch.column("entry_name").to_pylist(), batch.column("payload")):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(payload.as_py() or b""))
                    members = archive.namelist()
                    member = entry if entry in members else (members[0] if len(members) == 1 else None)
                    if member is None:
                        raise zipfile.BadZipFile("no CSV entry")
                    with archive.open(member) as raw:
                        while raw.read(1 << 20):  # to its end, which also compares the checksum
                            pass
                except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, csv.Error, OSError, EOFError, KeyError,
                        ValueError, NotImplementedError, RuntimeError):
                    yield flush([(name, entry, False, None, None)])
                    continue
                entry = entry or member
                rows = [(name, entry, True, None, None)]
                for number, record in enumerate(records(archive, member), 1):
                    rows.append((name, entry, True, number, [f if f != "" else None for f in record]))
                    if len(rows) >= batch_rows:
                        yield flush(rows)
                        rows = []
                if rows:
                    yield flush(rows)

    batch_rows = RECORDS_PER_BATCH
    spark = archives.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    by_name = archives.select("archive_name", "entry_name", "payload").repartition(n, "archive_name")
    return by_name.mapInArrow(unpack_records, RECORDS_SCHEMA)


def bind_fields(records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Fields bound by position to text columns: missing ones NULL, extra ones dropped."""
    return records.select(*keep, *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(columns)])


def feed_of(entry_name: F.Column) -> F.Column:
    """The feed an archive belongs to: its CSV entry name without ``.csv``."""
    return F.regexp_replace(entry_name, r"\.csv$", "")


def zip_csv_ingest(archives: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """Records of the readable archives of one feed as ``archive_name`` plus text columns."""
    chosen = archives.where(F.col("entry_name") == F.lit(f"{feed}.csv"))
    records = archive_records(chosen).where(F.col("record_no").isNotNull())
    return bind_fields(records, columns, keep=["archive_name"])
