"""Write web pages as WARC archives, and index gzipped archives for random access to their records.

An archive compressed as a single gzip stream can only be read sequentially. `normalise_archives` decompresses it
once, writes each record as a separate gzip member, and stores its offset and length in a sidecar index.
`read_records` then fetches each selected record with one ranged read. Tasks process one record at a time.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import storage
from tillhouse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    rows_of,
    to_batches,
    to_utf8_bytes,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import materialize

ARCHIVE_BYTES = 1 << 30
INDEX_SUFFIX = ".index.jsonl"

_MAX_LINE_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Characters allowed unescaped in a URI, in addition to letters, digits and `-._~`.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_ARCHIVE_SCHEMA = pa.schema([("path", pa.string()), ("records", pa.int64())])
_NORMALISED_SCHEMA = pa.schema(
    [("source", pa.string()), *_ARCHIVE_SCHEMA, ("error", pa.string())]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


class MalformedRecordError(Exception):
    """Raised when the next WARC record in a stream is invalid or truncated."""


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw header (`head`), including its trailing blank line, and the content `block`."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> "Record":
        """Build a record from header fields and a content block, omitting fields set to None."""
        lines = [
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ]
        return cls(
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
        )

    def __bytes__(self) -> bytes:
        return self.head + self.block + _BLANK_LINE


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Record]]:
    """Yield `(fields, record)` pairs from an uncompressed WARC stream, delimiting blocks by Content-Length only."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedRecordError(f"expected a record, found {version[:40]!r}")
        lines = [version]
        while lines[-1] not in (b"\r\n", b"\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        fields = _parse_header_fields(header)
        length = _parse_int(fields.get("content-length"))
        if not lines[-1] or length is None or length < 0:
            raise MalformedRecordError("a record's head is cut off or has no length")
        block = stream.read(length)
        if len(block) < length:
            raise MalformedRecordError("a record's block is cut off")
        yield fields, Record(header, block)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 6,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row, compressing each archive as a single gzip stream.

    Returns each archive's `path` and number of `records`. The output folder must be empty. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` is written as a response
    record, and the others as revisit records that refer to it and contain only the HTTP headers.

    Null html becomes an empty payload and a null URL becomes `about:blank`. A null id sorts lowest and is omitted
    from its record. Rows that share a response's id are also written as responses. Other columns are ignored.
    """
    folder = storage.make_output_folder(pages.sparkSession, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise_with_paths(batches: Batches) -> Iterator[tuple[str, bytes]]:
        bytes_written = 0
        for partition_id, *page in itertools.chain.from_iterable(
            map(rows_of, rebatch_by_bytes(batches, "html"))
        ):
            record = bytes(_build_page_record(*page, warc_date))
            yield f"{folder}/pages-{partition_id:07d}-{bytes_written // archive_bytes:05d}.warc.gz", record
            bytes_written += len(record)

    def write_partition(batches: Batches) -> Batches:
        for path, records in itertools.groupby(
            serialise_with_paths(batches), itemgetter(0)
        ):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            with storage.new_file(path) as archive:
                for count, (_, record) in enumerate(records, 1):
                    archive.write(compressor.compress(record))
                archive.write(compressor.flush())
            yield pa.record_batch([[path], [count]], _ARCHIVE_SCHEMA)

    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    hashed = pages.select(
        "page_id", to_utf8_bytes("url"), to_utf8_bytes("html")
    ).withColumn("sha256", unhex(sha2("html", 256)))
    by_payload = hashed.where(F.length("html") >= min_revisit_bytes).groupBy("sha256")
    originals = by_payload.agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(originals.where(col("copies") > 1).drop("copies"))
    joined = lookup_join(hashed, originals, ["sha256"], "left", spread_by="page_id")
    # Sort so that a retried task writes identical files.
    joined = joined.sortWithinPartitions("page_id", "url", "sha256")
    rows = joined.select(spark_partition_id(), "page_id", "url", "html", "original")
    return materialize(
        map_batches(rows, write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every `.warc.gz` file under `folder`, searching recursively."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, *, level: int = 6
) -> DataFrame:
    """Rewrite the gzipped archive at each `path` to an empty folder, with one gzip member per record and an index.

    Headers and blocks are preserved byte for byte, and inputs may have any number of gzip members. Returns each
    `source` with its new `path` and number of `records`. If an archive is truncated or corrupt, the complete records
    before that point are kept and `error` describes the failure. Null paths are ignored and paths are deduplicated.
    """
    spark = archives.sparkSession
    folder = storage.make_output_folder(spark, folder)

    def normalise_partition(batches: Batches) -> Batches:
        for (source,) in itertools.chain.from_iterable(map(rows_of, batches)):
            # Prefix a hash of the source path, since archives in different folders may share a file name.
            path = f"{folder}/{hashlib.sha256(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
            count, error = _normalise_archive(source, path, level)
            yield pa.record_batch(
                [[source], [path], [count], [error]], _NORMALISED_SCHEMA
            )

    sources = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return materialize(
        map_batches(sources, normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )
    return entries.withColumn(
        "archive", concat(lit(f"{filesystem.qualify_path(spark, folder)}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by the given `read_index` rows.

    Returns `record_type`, `record_id`, `url`, `page_id`, `refers_to` (a revisit's original page id), `payload`,
    `payload_bytes` and `payload_digest` (base32 SHA-1). Revisit records have a null payload and report the size
    and digest of the original payload.
    """

    def fetch_records(entries: Iterable[tuple]) -> Iterator[tuple]:
        for path, archive_entries in itertools.groupby(entries, itemgetter(0)):
            with storage.open_file(path) as archive:
                for _, offset, length in archive_entries:
                    record_bytes = zlib.decompress(
                        archive.read_at(length, offset), _GZIP_WBITS
                    )
                    yield _record_to_row(*next(split_records(io.BytesIO(record_bytes))))

    def read_partition(batches: Batches) -> Batches:
        records = fetch_records(itertools.chain.from_iterable(map(rows_of, batches)))
        return to_batches(
            records, _RECORD_SCHEMA, lambda record: len(record[-1] or b"")
        )

    return map_batches(
        index.select("archive", "offset", "length"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _normalise_archive(
    source_path: str, output_path: str, level: int
) -> tuple[int, str | None]:
    count, offset, error = 0, 0, None
    # Commit the archive before its index, so an index never references a missing file.
    with storage.open_file(source_path) as file, storage.new_file(
        output_path + INDEX_SUFFIX
    ) as index:
        with storage.new_file(output_path) as archive, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as decompressed:
            try:
                for fields, record in split_records(decompressed):
                    member = zlib.compress(bytes(record), level, _GZIP_WBITS)
                    entry = {
                        "archive": posixpath.basename(output_path),
                        "offset": offset,
                        "length": len(member),
                        "record_type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"),
                        "url": fields.get("warc-target-uri"),
                    }
                    archive.write(member)
                    index.write(f"{json.dumps(entry)}\n".encode())
                    count, offset = count + 1, offset + len(member)
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as exc:
                error = str(exc)
    return count, error


def _build_page_record(
    page_id: int | None, url: bytes, html: bytes, original: dict | None, warc_date: str
) -> Record:
    digest = _sha1(html)
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    return Record.of(fields, http_header.encode() + (b"" if is_revisit else html))


def _record_to_row(fields: dict[str, str], record: Record) -> tuple:
    http_header, payload = b"", record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(_BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        content = (
            size,
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            None,
        )
    else:
        content = len(payload), _sha1(payload), payload
    metadata = [
        fields.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri")
    ]
    return (
        *metadata,
        _parse_int(fields.get("page-id")),
        _parse_int(fields.get("refers-to-page-id")),
        *content,
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lower-case name."""
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _sha1(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _encode_uri(url: bytes) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _record_id(page_id: int | None, url: bytes, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_uri(url)} {page_id} {digest}').urn}>"
