"""WARC archives of web pages: written, normalised to one gzip member per record, indexed and read back.

Spark's text writer makes one archive per task, each a single gzip stream of
records. The normaliser inflates such a stream once and writes every record as
a gzip member of its own, so that a reader can start at any record. An extra
field in each member's header holds the member's length; the sidecar index
lists where each record begins.

Pages with equal payloads are stored once: the one with the greatest page_id is
the response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.common import cut_lineage, type_of

LINE = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
#: A gzip header with an extra field "RL" of four bytes: the member's length.
MEMBER_HEAD = "<4sIBBHccHI"
EMPTY = b"\x03\x00"
INFLATE_STEP = 1 << 20
#: Rewritten members are handed on to the writer once they have so many bytes.
BYTES_TOGETHER = 1 << 20
#: Pages in one archive at most. An archive is read back whole, so it must stay below 2 GiB.
PAGES_PER_ARCHIVE = 50_000


def base32_sha1(content: Column) -> Column:
    """The upper-case base32 SHA-1 of a text: every five hexadecimal digits make four of base 32."""
    digits = F.sha1(content.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """(record): every page as the text of a WARC record, up to the blank lines that end it."""
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    # Stored first, so that the join can split a payload that very many pages share over several tasks.
    newest = cut_lineage(own.groupBy("digest").agg(F.max("page_id").alias("response_id")))
    size = F.octet_length("payload")
    revisit = (size >= least_bytes) & F.coalesce(~F.col("page_id").eqNullSafe(F.col("response_id")), F.lit(False))
    head = F.lit(HTTP_HEAD)
    id_text = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    lines = [
        F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string("WARC-Record-ID: <urn:page:%s>", id_text), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), size.cast("string")),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%s>", F.col("response_id").cast("string"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.when(revisit, 0).otherwise(size) + len(HTTP_HEAD)).cast("string")),
    ]
    body = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    return own.join(newest, "digest").select(F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), body).alias("record"))


def member(content: bytes) -> bytes:
    """A gzip member that ends with a zero byte: an empty member follows where the content's size gives another end."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush() if content else EMPTY
    whole = struct.pack(MEMBER_HEAD, b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"R", b"L", 4, struct.calcsize(MEMBER_HEAD) + len(packed) + 8)
    whole += packed + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)
    return whole if whole[-1] == 0 else whole + member(b"")


def inflated(content: bytes) -> Iterator[bytes]:
    """The stream inside a gzip file, in steps of bounded size."""
    view, unpacker = memoryview(content), zlib.decompressobj(31)
    rest = view
    while len(rest):
        piece = unpacker.decompress(rest, INFLATE_STEP)
        if piece:
            yield piece
        if unpacker.eof:
            rest = unpacker.unused_data
            unpacker = zlib.decompressobj(31)
        elif unpacker.unconsumed_tail:
            rest = unpacker.unconsumed_tail
        elif not piece:
            raise ValueError("the archive ends within a gzip stream")
        else:
            rest = b""
            yield unpacker.flush()


def records_in(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated archive, by the length that each one states."""
    held = bytearray()
    need = 0
    for piece in stream:
        held += piece
        while held and len(held) >= need:
            end = held.find(b"\r\n\r\n")
            if end < 0:
                break
            need = end + 8 + int(fields_of(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends within a record")


def fields_of(head: bytes) -> dict[str, str]:
    """A record's header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def normalise_archives(spark: SparkSession, source: str, path: str) -> str:
    """Rewrite archives that are one gzip stream each as files of one member per record; returns ``path``."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                members, size = [], 0
                for record in records_in(inflated(content.as_py())):
                    # The writer ends each row with a zero byte, which is the last one of the member.
                    members.append(member(record)[:-1])
                    size += len(members[-1])
                    if size >= BYTES_TOGETHER:
                        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])
                        members, size = [], 0
                if members:
                    yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    archives = spark.read.format("binaryFile").load(source).select("content")
    members = archives.mapInArrow(rewrite, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)
    return path


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row per record of normalised archives, with its place: the content of the sidecar index.

    archive, start and length name the record's gzip member. payload_bytes and
    payload_digest are those of the full payload: taken from the stored payload
    of a response, which must agree with its header, and from the header of a
    revisit. refers_to: the response's page_id for revisits.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                content, at, rows = memoryview(content.as_py()), 0, []
                while at < len(content):
                    length = struct.unpack_from(MEMBER_HEAD, content, at)[-1]
                    if record := zlib.decompress(content[at:at + length], 31):
                        head, _, block = record.partition(b"\r\n\r\n")
                        fields = fields_of(head)
                        kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                        size = int(fields["warc-payload-length"])
                        if kind == "response":
                            payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]
                            if (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                                raise ValueError(f"{name}: the payload at {at} does not match its digest")
                        ids = [fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") or None for k in ("warc-record-id", "warc-refers-to")]
                        rows.append((name, at, length, ids[0], size, digest, kind, ids[1]))
                    at += length
                names = ["archive", "start", "length", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(zip(*rows), kinds)], names=names)

    schema = ("archive string, start long, length long, page_id string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to string")
    found = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)
    return found.withColumns({name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0, pages_per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """Store pages under ``path``, a new folder, and return the index read back from the archives.

    ``path`` then holds ``streams`` (one gzip stream per archive), ``records``
    (one member per record) and ``index`` (a Parquet table, the frame returned).
    Payloads of fewer than ``least_bytes`` bytes are always responses. A NULL
    html is an empty payload. Rows that share a page_id and a payload have the
    same type; a NULL page_id only names a response where no other page has its
    payload. Other columns are not read; an empty table gives an empty index.
    A task begins a new archive after ``pages_per_archive`` pages; ask for fewer
    where pages are very long.
    """
    spark = pages.sparkSession
    records = page_records(pages.select("page_id", "url", "html"), least_bytes)
    records.write.option("compression", "gzip").option("lineSep", LINE * 2).option("maxRecordsPerFile", pages_per_archive).text(f"{path}/streams")
    normalise_archives(spark, f"{path}/streams", f"{path}/records")
    index = read_archives(spark, f"{path}/records", type_of(pages, "page_id"))
    index.write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")
