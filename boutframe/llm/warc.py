"""Write WARC archives (ISO 28500), make them seekable, and read them by index.

An archive compressed as a single gzip stream is small but not splittable. Normalisation decompresses it once,
writes each record as a separate gzip member, and adds a sidecar index of the members. Any task can then seek to
any record without reading the whole file.

Tasks stream files through Arrow's file systems and hold one record at a time. Files are renamed to their final
path only when complete, and only files reported by successful tasks are used, so task retries are safe.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, iter_rows
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_page_html,
    repartition_if_small,
    store,
)
from boutframe.operators.joins import lookup
from boutframe.session import get_shuffle_partitions
from boutframe.sources.files import literal_glob, make_folder

INDEX_SUFFIX = ".index.jsonl"

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_BLANK_LINE = b"\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

_ARCHIVE_SCHEMA = pa.schema({"path": pa.string()})
_NORMALISED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "source": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(("record_id", "record_type", "url"), pa.string())
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class WarcRecord(NamedTuple):
    """A raw WARC record: the header lines, including the trailing blank line, and the content block."""

    head: bytes
    block: bytes

    def __bytes__(self) -> bytes:
        return self.head + self.block + _BLANK_LINE


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` to single-stream archives and return each archive's ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the rest as revisits. Archives roll over after ``archive_bytes`` of uncompressed data. Null
    html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Empty input produces no archives. See :func:`~boutframe.llm.corpus.select_page_html` for how
    null ids, duplicate ids and extra columns are handled.
    """
    pages = select_page_html(pages).withColumn("html", F.col("html").cast("binary"))
    base_uri = make_folder(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in iter_rows(batch, "page_id", "url", "html", "response_id")
        )
        records = (bytes(_build_page_record(crawl_id, warc_date, *row)) for row in rows)
        for file_number, first_record in enumerate(records):
            path = f"{base_uri}/{crawl_id.hex}-{TaskContext.get().partitionId():05d}-{file_number:03d}.warc.gz"
            with _create_file(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= archive_bytes:
                        break
            yield to_record_batch([(path,)], _ARCHIVE_SCHEMA)

    with_response_ids = join_with_auto_broadcast(
        repartition_if_small(pages, "page_id"),
        _find_revisits(pages, min_revisit_bytes),
        "page_id",
        "left",
    )
    return store(
        with_response_ids.mapInArrow(
            write_partition, from_arrow_schema(_ARCHIVE_SCHEMA)
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file in a directory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(literal_glob(input_dir))
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def normalise_archives(
    archives: DataFrame, output_dir: str, gzip_level: int = 3
) -> DataFrame:
    """Rewrite each ``path`` to ``output_dir`` with one gzip member per record and a sidecar index.

    Returns ``(path, source, records, error)``. Sources may be single-stream gzip, multi-member gzip or
    uncompressed. Records are copied byte for byte. For a corrupt file, records before the corruption are kept and
    ``error`` describes the failure. Null paths are dropped, paths are deduplicated, and empty input returns no rows.
    """
    spark = archives.sparkSession
    base_uri = make_folder(spark, output_dir)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (source,) in iter_rows(batch, "path"):
                stem = (
                    source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
                )
                target = f"{base_uri}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
                yield to_record_batch(
                    [(target, source, *_normalise_file(source, target, gzip_level))],
                    _NORMALISED_SCHEMA,
                )

    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return store(
        paths.mapInArrow(normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA))
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Return ``(path, offset, length, record_id, record_type, url)`` for every record in the normalised archives."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (path,) in iter_rows(batch, "path"):
                with _open_file(path + INDEX_SUFFIX) as file:
                    while lines := file.readlines(_BATCH_BYTES):
                        yield pa.RecordBatch.from_pylist(
                            [json.loads(line) | {"path": path} for line in lines],
                            _INDEX_ENTRY_SCHEMA,
                        )

    return archives.select("path").mapInArrow(
        read_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )


def read_records(index: DataFrame, split_bytes: int = 1 << 20) -> DataFrame:
    """Read ``(path, offset, headers, payload)`` for each index entry. Filter the index to read a subset.

    Header names are lowercased. The payload is the body for HTTP messages and the content block for other records.
    Byte ranges of ``split_bytes`` are distributed across tasks, so large archives are read in parallel.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            row
            for batch in batches
            for row in iter_rows(batch, "path", "offset", "length")
        )
        rows, buffered_bytes = [], 0
        for path, file_entries in groupby(entries, itemgetter(0)):
            with _open_file(path) as file:
                for _, offset, length in file_entries:
                    file.seek(offset)
                    (record,) = parse_records(
                        io.BytesIO(zlib.decompress(file.read(length), _GZIP_FORMAT))
                    )
                    headers = _parse_headers(record.head)
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    payload = (
                        record.block.partition(_BLANK_LINE)[2]
                        if is_http
                        else record.block
                    )
                    rows.append((path, offset, headers, payload))
                    if (
                        buffered_bytes := buffered_bytes
                        + len(record.head)
                        + len(payload)
                    ) >= _BATCH_BYTES:
                        yield to_record_batch(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield to_record_batch(rows, _RECORD_SCHEMA)

    split_id = F.expr(f"offset div {split_bytes}")
    num_partitions = get_shuffle_partitions(index.sparkSession)
    locations = index.select("path", "offset", "length").repartition(
        num_partitions, "path", split_id
    )
    return locations.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for pages read from archives.

    Size and SHA-1 are computed from the stored payload. Revisits use the payload of the response they refer to.
    """
    headers = F.col("headers")
    metadata = store(
        records.select(
            headers["warc-page-id"].cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = metadata.where("record_type = 'response'")
    originals = responses.select(
        "response",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = metadata.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = revisits.join(originals, "response", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a decompressed archive. Records are length-delimited, so blocks may contain any bytes."""
    while version_line := stream.readline(_BUFFER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {version_line[:40]!r}.")
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        raw_headers = b"".join(lines)
        content_length = _parse_headers(raw_headers).get("content-length", "")
        if not lines[-1] or not content_length.isdecimal():
            raise ValueError("A record's header is cut off or gives no length.")
        yield WarcRecord(raw_headers, _read_exactly(stream, int(content_length)))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file's size."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _BUFFER_BYTES)))
        if not chunks[-1]:
            raise ValueError("A record's block is cut off.")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":") for line in raw_headers.decode(errors="replace").split("\n")
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, response_id)`` for duplicate pages to store as revisits. Only digests are shuffled."""
    digests = store(
        pages.where(F.length("html") >= min_bytes).select(
            "page_id", F.sha2("html", 256).alias("digest")
        )
    )
    responses = digests.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    return store(
        lookup(digests, responses, "digest")
        .where("page_id != response_id")
        .drop("digest")
    )


def _build_page_record(
    crawl_id: uuid.UUID,
    warc_date: str,
    page_id: int,
    url: str | None,
    html: bytes,
    response_id: int | None,
) -> WarcRecord:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(html)
    )
    headers = {
        "WARC-Type": "response" if response_id is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid5(crawl_id, str(page_id)).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(html).hexdigest()}",
        "WARC-Page-ID": page_id,
    }
    if response_id is None:
        block += html
    else:
        headers |= {
            "WARC-Refers-To": f"<{uuid.uuid5(crawl_id, str(response_id)).urn}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return WarcRecord("\r\n".join(lines).encode() + _BLANK_LINE, block)


def _normalise_file(
    source: str, target: str, gzip_level: int
) -> tuple[int, str | None]:
    """Rewrite one archive in a single pass. Return the record count and an error message if it is corrupt."""
    count = offset = 0
    with _open_file(source) as file, _create_file(
        target + INDEX_SUFFIX
    ) as index, _create_file(target) as archive:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        try:
            for record in parse_records(stream):
                length = archive.write(
                    zlib.compress(bytes(record), gzip_level, _GZIP_FORMAT)
                )
                headers = _parse_headers(record.head)
                header_values = (
                    headers.get(name)
                    for name in ("warc-record-id", "warc-type", "warc-target-uri")
                )
                entry = dict(
                    zip(
                        _INDEX_ENTRY_SCHEMA.names[1:],
                        (offset, length, *header_values),
                        strict=True,
                    )
                )
                index.write(json.dumps(entry).encode() + b"\n")
                count, offset = count + 1, offset + length
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            return count, str(exc)
    return count, None


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_file(uri: str) -> io.BufferedReader:
    file_system, path = _resolve_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def _create_file(uri: str) -> Iterator[BinaryIO]:
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, path)
