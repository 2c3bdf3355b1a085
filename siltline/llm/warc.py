"""Write WARC files and split existing ones into records, streaming with bounded memory.

Files are written in the standard web archive format, `.warc.gz`, with one gzip member per record.
Uncompressed `.warc` files can also be read. Tasks access files through PyArrow file systems, so a directory can be
on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, substr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltline.frames import materialize, union_all
from siltline.llm.shipping import ship_library
from siltline.storage import Storage

SUFFIX = ".warc.gz"
PLAIN_SUFFIX = ".warc"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 20
_SEGMENTS_PER_BATCH = 10_000
_HEADER = re.compile(
    rb"(?im)^(warc-record-id|warc-target-uri|warc-block-digest|content-length):[ \t]*([^\r\n]*)"
)
_BLOCK_DIGEST = re.compile(r"(md5|sha1|sha256|sha512):([0-9a-z]+)=*")
_SEGMENT_COLUMNS = (
    "replica string, file string, offset bigint, length bigint, digest binary, readable boolean, "
    "record_id string, target_uri string"
)


class Segment(NamedTuple):
    """A byte range of a file with the SHA-256 of its stored bytes: either a complete record or unreadable data."""

    offset: int
    length: int
    digest: bytes
    readable: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def format_record(
    name: str, url: str | None, html: str | None, captured_at: datetime
) -> bytes:
    """Serialize a page as a WARC resource record with an id derived from `name`.

    A null `url` becomes `about:blank`, and null `html` becomes an empty content block.
    """
    block = (html or "").encode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{field}: {value}\r\n" for field, value in headers.items())
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new directory.

    Returns each `file` and its count of `records`. Files roll over once they reach `file_bytes`. Each file is
    committed atomically and a retried task rewrites the same files, so executor loss causes no gaps or duplicates.
    """
    storage = Storage(pages_df.sparkSession, output_dir)
    if storage.matching("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    ship_library(pages_df.sparkSession)
    root = storage.root

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = locate(root)
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        records = (
            format_record(f"{key} {url}", url.as_py(), html.as_py(), captured_at)
            for key, url, html in rows
        )
        members = (
            gzip.compress(record, compresslevel=3, mtime=0) for record in records
        )
        for index, first_member in enumerate(members):
            name = f"{TaskContext.get().partitionId():05d}-{index:05d}{SUFFIX}"
            tmp_path = f"{path}/.{uuid.uuid4().hex}"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                tmp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as out:
                size, num_records = out.write(first_member), 1
                while size < file_bytes and (member := next(members, None)):
                    size, num_records = size + out.write(member), num_records + 1
            filesystem.move(tmp_path, f"{path}/{name}")
            yield pa.record_batch({"file": [name], "records": [num_records]})

    sorted_df = pages_df.select("page_id", "url", "html").sortWithinPartitions(
        "page_id", "url", "html"
    )
    return materialize(
        sorted_df.mapInArrow(write_files, "file string, records bigint"), "warc-files"
    )


def read_segments(
    spark: SparkSession, replicas: Mapping[str, str], *, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read the segments of all WARC files in each replica directory, as `replica`, `file` and the `Segment` fields.

    Segments cover every byte of a file. Large compressed files are split across tasks. Uncompressed files are
    streamed from the start, which is the only way to distinguish top-level records from those embedded in a payload.
    """
    ship_library(spark)
    splits_df = union_all(
        _plan_splits(spark, name, directory, split_bytes)
        for name, directory in replicas.items()
    )
    spark_schema = StructType.fromDDL(_SEGMENT_COLUMNS)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = locate(split["path"])
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                segments = scan(
                    file,
                    split["start"],
                    split["start"] + split["bytes"],
                    compressed=path.endswith(SUFFIX),
                )
                rows = (
                    (split["replica"], split["file"], *segment) for segment in segments
                )
                while chunk := list(itertools.islice(rows, _SEGMENTS_PER_BATCH)):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
                    )

    total_bytes = splits_df.agg(F.sum("bytes")).first()[0] or 0
    num_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // split_bytes)
    return splits_df.repartition(num_tasks).mapInArrow(read_splits, spark_schema)


def _plan_splits(
    spark: SparkSession, replica: str, directory: str, split_bytes: int
) -> DataFrame:
    root = Storage(spark, directory).root
    glob_pattern = f"*{{{SUFFIX},{PLAIN_SUFFIX}}}"
    files_df = spark.read.load(
        root, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    step = when(col("path").endswith(SUFFIX), split_bytes).otherwise(col("length"))
    starts = explode(sequence(lit(0), col("length") - 1, step)).alias("start")
    relative_path = substr("path", lit(len(root) + 2)).alias("file")
    splits_df = files_df.where(col("length") > 0).select(
        lit(replica).alias("replica"), relative_path, "path", "length", starts
    )
    return splits_df.withColumn("bytes", least(col("length") - col("start"), step))


def scan(
    file: BinaryIO, start: int, end: int, *, compressed: bool = True
) -> Iterator[Segment]:
    """Yield each record that starts in [`start`, `end`), followed by a segment for any unreadable bytes after it."""
    file_size = file.seek(0, io.SEEK_END)
    record = _next_record(
        file, start, min(end, file_size) if start else file_size, compressed
    )
    if start == 0 and (first_offset := record.offset if record else file_size):
        yield _unreadable_segment(file, 0, first_offset)
    while record and record.offset < end:
        yield record
        position = record.offset + record.length
        record = _next_record(file, position, file_size, compressed)
        if (next_offset := record.offset if record else file_size) > position:
            yield _unreadable_segment(file, position, next_offset)


def _unreadable_segment(file: BinaryIO, start: int, end: int) -> Segment:
    digest = hashlib.sha256()
    file.seek(start)
    for position in range(start, end, _BUFFER_BYTES):
        digest.update(file.read(min(_BUFFER_BYTES, end - position)))
    return Segment(start, end - start, digest.digest())


def _next_record(
    file: BinaryIO, position: int, end: int, compressed: bool
) -> Segment | None:
    """Return the first complete record that starts in [`position`, `end`), or None."""
    read_record, magic = (
        (_gzip_record_at, _GZIP_MAGIC)
        if compressed
        else (_plain_record_at, _WARC_MAGIC)
    )
    while position < end:
        if record := read_record(file, position):
            return record
        file.seek(position + 1)
        magic_index = file.read(_READ_BYTES).find(magic)
        position += 1 + (magic_index if magic_index >= 0 else _READ_BYTES - len(magic))
    return None


def _gzip_record_at(file: BinaryIO, offset: int) -> Segment | None:
    """Parse the gzip member at `offset`. Return None unless it has a valid checksum and contains exactly one record."""
    decompressor = zlib.decompressobj(wbits=31)
    digest = hashlib.sha256()
    header = b""
    compressed_size = 0
    uncompressed_size = 0
    file.seek(offset)
    while not decompressor.eof:
        data = file.read(_READ_BYTES)
        try:
            decompressed = decompressor.decompress(data)
        except zlib.error:
            return None
        if not data:
            return None
        bytes_consumed = len(data) - len(decompressor.unused_data)
        digest.update(data[:bytes_consumed])
        header += decompressed[: _MAX_HEADER_BYTES - len(header)]
        compressed_size = compressed_size + bytes_consumed
        uncompressed_size = uncompressed_size + len(decompressed)

    header, separator, _ = header.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    if not header.startswith(_WARC_MAGIC):
        return None
    if fields.get(b"content-length") != str(
        uncompressed_size - len(header) - 2 * len(separator)
    ):
        return None
    return Segment(
        offset,
        compressed_size,
        digest.digest(),
        True,
        fields.get(b"warc-record-id"),
        fields.get(b"warc-target-uri"),
    )


def _plain_record_at(file: BinaryIO, offset: int) -> Segment | None:
    """Parse the record at `offset`. Return None unless its block matches the declared length and digest, if any."""
    file.seek(offset)
    header = bytearray(file.read(len(_WARC_MAGIC)))
    if header != _WARC_MAGIC:
        return None
    while not header.endswith(_BLANK_LINE):
        if not (line := file.readline(_MAX_HEADER_BYTES - len(header))):
            return None
        header += line
    fields = _parse_header_fields(bytes(header))
    if not re.fullmatch("[0-9]{1,18}", fields.get(b"content-length", "")):
        return None

    content_length = int(fields[b"content-length"])
    declared_digest = _BLOCK_DIGEST.fullmatch(
        fields.get(b"warc-block-digest", "").lower()
    )
    digest = hashlib.sha256(header)
    block_digest = hashlib.new(declared_digest[1] if declared_digest else "sha1")
    for bytes_read in range(0, content_length, _BUFFER_BYTES):
        if not (data := file.read(min(_BUFFER_BYTES, content_length - bytes_read))):
            return None
        digest.update(data)
        block_digest.update(data)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE or (
        declared_digest
        and _is_digest_mismatch(declared_digest[2], block_digest.digest())
    ):
        return None
    digest.update(_BLANK_LINE)
    record_size = len(header) + content_length + len(_BLANK_LINE)
    return Segment(
        offset,
        record_size,
        digest.digest(),
        True,
        fields.get(b"warc-record-id"),
        fields.get(b"warc-target-uri"),
    )


def _is_digest_mismatch(expected: str, digest: bytes) -> bool:
    """Check whether `expected` (lowercase hex or base32) differs from `digest`. Unrecognized lengths return False."""
    encodings = (digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower())
    return any(
        len(encoded) == len(expected) and encoded != expected for encoded in encodings
    )


def _parse_header_fields(header: bytes) -> dict[bytes, str]:
    return {
        name.lower(): value.strip().decode(errors="replace")
        for name, value in _HEADER.findall(header)
    }
