"""Write pages as WARC archives and read them with filters pushed down.

Archives are written by Spark's text writer: a record is one string and the
blank line that ends it is the line separator, so any file system Spark knows
will do.  Reading is a Python data source, ``warc``.  It plans partitions
from file sizes, takes filters on header fields, reads a record's header
first and passes over the payload when the header already rules it out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from .shared import qualified, stored

RECORD_END = "\r\n\r\n"
#: Columns that come from a record's header, with the header they hold.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
PARTITION_BYTES = 64 << 20


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 of a binary column."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    # 40 hex digits are eight groups of five, and each group is four base32 digits.
    groups = []
    for at in range(1, 41, 5):
        value = F.conv(F.substring(F.sha1(data), at, 5), 16, 10).cast("int")
        groups += [F.substring(F.lit(alphabet), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*groups)


def _record(row_id: str, kind: Column) -> Column:
    """A record's text up to the blank line that ends it.  A revisit has headers only."""
    reply = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n")
    )
    body = F.when(kind == "revisit", F.lit("")).otherwise(F.col("_html"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20]", "")
    refers = F.when(
        kind == "revisit",
        F.concat(
            F.lit("WARC-Refers-To: <urn:page:"),
            F.col("_first"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        ),
    ).otherwise("")
    return F.concat(
        *(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(row_id).cast("string"), F.lit("none"))),
        *(F.lit(">\r\nWARC-Target-URI: "), uri, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        *(F.lit("\r\n"), refers, F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: ")),
        *((F.octet_length(reply) + F.octet_length(body)).cast("string"), F.lit("\r\n\r\n"), reply, body),
    )


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """One record per page (``page_id``, ``url``, ``html``) into gzipped archives in a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it.  Null html
    is an empty payload.  Rows that repeat a ``page_id`` are written each, and
    a page without one gets the record id ``urn:page:none``.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(html).cast("long")
    digests = pages.select("page_id", base32_sha1(html.cast("binary")).alias("payload_digest"), size.alias("payload_bytes"))
    digests = stored(digests, "warc-digests")
    # Only pages that share a payload take part in the joins that follow.
    firsts = digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    firsts = stored(firsts.agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"), "warc-firsts")
    revisits = digests.join(firsts, "payload_digest").where("page_id <> _first").select("page_id", "payload_digest", "_first").distinct()
    revisits = stored(revisits, "warc-revisits")
    whole = pages.select("page_id", "url", html.alias("_html"), base32_sha1(html.cast("binary")).alias("payload_digest"), size.alias("payload_bytes"))
    # Rows that share an id may have different payloads, of which only some are known from elsewhere.
    whole = whole.join(revisits, ["page_id", "payload_digest"], "left")
    kind = F.when(F.col("_first").isNull(), "response").otherwise("revisit")
    records = whole.select(_record("page_id", kind).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


@dataclass
class ArchiveFiles(InputPartition):
    """Archives that one task reads."""

    paths: tuple[str, ...]


def _files(path: str) -> tuple[fs.FileSystem, list[fs.FileInfo]]:
    system, root = fs.FileSystem.from_uri(path)
    found = system.get_file_info(fs.FileSelector(root, recursive=True))
    return system, sorted((f for f in found if f.is_file and not f.base_name.startswith(("_", "."))), key=lambda f: f.path)


class Archive:
    """A stream of records that is read forward, header by header."""

    def __init__(self, stream: pa.NativeFile, packed: bool):
        # One gzip member or many in a row, as archives often have, read alike.
        self._stream = gzip.GzipFile(fileobj=stream) if packed else io.BufferedReader(stream)

    def header(self) -> dict[str, str] | None:
        """The next record's header fields by lower-case name, or None at the end."""
        line = self._stream.readline()
        while line and not line.strip():
            line = self._stream.readline()
        if not line:
            return None
        fields = {}
        while (line := self._stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        return fields

    def block(self, size: int, wanted: bool) -> bytes:
        """The record's block; passed over without being kept when not ``wanted``."""
        if wanted:
            return self._stream.read(size)
        while size > 0 and (part := self._stream.read(min(size, 1 << 20))):
            size -= len(part)
        return b""


class WarcReader(DataSourceReader):
    """Plans archives into partitions and reads the records that pass the pushed filters."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._payload = options.get("payload", "true").lower() == "true"
        self._allowed: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN on header columns; hand the others back."""
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = (f.value,) if isinstance(f, EqualTo) else f.value
                self._allowed.append((f.attribute[0], frozenset(values)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        """Neighbouring files together up to ``PARTITION_BYTES``."""
        _, found = _files(self._path)
        parts: list[list[str]] = []
        size = PARTITION_BYTES
        for f in found:
            if size + f.size > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(f.path)
            size += f.size
        return [ArchiveFiles(tuple(p)) for p in parts] or [ArchiveFiles(())]

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        system, _ = fs.FileSystem.from_uri(self._path)
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as stream:
                archive = Archive(stream, path.endswith(".gz"))
                while (header := archive.header()) is not None:
                    row = {c: header.get(name) for c, name in HEADERS.items()}
                    for c in ("record_id", "refers_to"):
                        row[c] = row[c] and row[c].strip("<>")
                    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                    wanted = all(row[c] in values for c, values in self._allowed)
                    block = archive.block(int(header.get("content-length", 0)), wanted)
                    if wanted:
                        yield (*row.values(), *self._content(row, block))

    def _content(self, row: dict, block: bytes) -> tuple[int, bytes | None]:
        """Payload size and bytes.  A response's payload must have its declared digest."""
        head, _, payload = block.partition(b"\r\n\r\n")
        if row["record_type"] == "revisit":
            sizes = (v for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")) if k.lower() == b"content-length")
            return int(next(sizes, 0)), None
        if row["payload_digest"] and base64.b32encode(hashlib.sha1(payload).digest()).decode() != row["payload_digest"]:
            raise ValueError(f"payload of {row['record_id']} doesn't match its digest")
        return len(payload), payload if self._payload else None


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Records of all archives in a folder.  Turns on filter pushdown for Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").options(**options).load(qualified(spark, path))


def page_records(records: DataFrame) -> DataFrame:
    """Records written by :func:`write_warc`, by page id; null for pages without one."""
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
        "target_uri",
    )
