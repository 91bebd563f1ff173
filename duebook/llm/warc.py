"""Write WARC files and scan their records, tolerating corruption.

Files are streamed one record at a time through Arrow file systems, and large files are split across
tasks. A file named ``*.gz`` has one gzip member per record, as the standard recommends.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import reduce
from itertools import chain, groupby, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from duebook.session import shuffle_partitions
from duebook.sources.folders import (
    create_folder,
    materialize,
    qualified_uri,
    require_new_path,
)

RECORD_COLUMNS = (
    "replica string, archive string, offset bigint, length bigint, digest binary, "
    "intact boolean, record_id string, target_uri string"
)

# Input split size: the number of bytes of a file assigned to one task.
SPLIT_BYTES = 64 << 20

_SPLIT_KEY = ["replica", "archive", "start"]
_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_BATCH_ROWS = 4_096

# Characters that would break a header line.
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class ArchiveSegment(NamedTuple):
    """A byte range of an archive: either one record or an unparseable gap between records."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    record_id: str | None = None
    target_uri: str | None = None


def write_archives(
    pages_df: DataFrame, folder: str, n_archives: int, captured_at: datetime
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as resource records of WARC files in a new folder.

    A null ``html`` becomes an empty block, and a null ``url`` becomes ``about:blank``.
    ``captured_at`` is in UTC. Output is deterministic and each file is moved into place only once
    complete, so task retries are idempotent.
    """
    spark = pages_df.sparkSession
    require_new_path(spark, folder)
    create_folder(spark, folder)
    uri = qualified_uri(spark, folder)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_uri(uri)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for archive, pages in groupby(rows, lambda row: row["archive"]):
            temp_path = f"{path}/_{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as stream:
                for idx, page in enumerate(pages):
                    name = f"{date}/{archive}/{idx}/{page['page_id']}"
                    record = _build_resource_record(
                        name, page["url"], page["html"] or b"", date
                    )
                    stream.write(gzip.compress(record, compresslevel=1, mtime=0))
            file_system.move(temp_path, f"{path}/pages-{archive:05}.warc.gz")
        yield from ()

    partitioned_df = pages_df.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(n_archives))
        .cast("int")
        .alias("archive"),
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        F.col("html").cast("binary"),
    ).repartitionById(n_archives, "archive")
    sorted_df = partitioned_df.sortWithinPartitions(*partitioned_df.columns)
    sorted_df.mapInArrow(write_partition, "archive int").write.format("noop").mode(
        "append"
    ).save()


def scan_records(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Scan all WARC files under each replica's folder into a materialized table.

    The schema is :data:`RECORD_COLUMNS`. ``archive`` is the file path relative to its folder. A
    file's rows cover its bytes without gaps, and ``digest`` is the SHA-256 of the bytes as stored.
    A record is ``intact`` unless its block digest check fails. An unparseable byte range produces a
    row that is not intact and has no ``record_id``. An empty file produces no rows.

    Each split is read from the first record found in it. That record may be embedded in another
    record's payload, so a split that does not start where the preceding splits ended is re-read
    from that offset. The result therefore matches a sequential scan regardless of ``split_bytes``.
    """
    splits_df = materialize(_plan_splits(spark, replicas, split_bytes), "warc-splits")
    records_df = _read_splits(splits_df.withColumn("resume", F.col("start")))
    while not (
        misaligned_df := materialize(
            _find_misaligned_splits(splits_df, records_df), "warc-splits"
        )
    ).isEmpty():
        records_df = records_df.join(
            misaligned_df, _SPLIT_KEY, "left_anti"
        ).unionByName(_read_splits(misaligned_df))
    return records_df.drop("start")


def iter_segments(
    stream: BinaryIO, compressed: bool, start: int = 0, end: int | None = None
) -> Iterator[ArchiveSegment]:
    """Yield segments for the records that start in ``[start, end)``, by default the whole file.

    After a corrupt range, resume at the next complete record. A corrupt range is yielded by the
    scan that covers the preceding record or, if there is none, the start of the file.
    """
    offset, size = start, stream.seek(0, io.SEEK_END)
    end = size if end is None else min(end, size)
    if start:
        first_record = _next_record(stream, start, end, compressed)
        offset = first_record.offset if first_record else size
    while offset < size:
        record = _next_record(stream, offset, size, compressed)
        next_offset = record.offset if record else size
        if offset < next_offset:
            yield ArchiveSegment(
                offset,
                next_offset - offset,
                _digest_range(stream, offset, next_offset),
                False,
            )
        if next_offset >= end:
            return
        yield record
        offset = next_offset + record.length


def _plan_splits(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int
) -> DataFrame:
    """Return one row per file split: ``replica``, ``archive``, ``uri`` and ``[start, end)``."""
    uri = F.col("_metadata.file_path")
    # Escape plus signs, which url_decode would turn into spaces.
    path = F.url_decode(
        F.replace(F.parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )

    def list_archives(replica: str) -> DataFrame:
        folder = unquote(urlsplit(qualified_uri(spark, replicas[replica])).path).rstrip(
            "/"
        )
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
        files_df = (
            spark.read.format("binaryFile").options(**options).load(replicas[replica])
        )
        archives_df = files_df.select(
            F.lit(replica), F.substr(path, F.lit(len(folder) + 2)), uri, "length"
        )
        return archives_df.toDF("replica", "archive", "uri", "size").where("size > 0")

    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    return (
        reduce(DataFrame.union, map(list_archives, replicas))
        .withColumn("start", F.explode(starts))
        .withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    )


def _read_splits(splits_df: DataFrame) -> DataFrame:
    """Read each split from its ``resume`` offset and materialize the rows with its ``start``."""
    schema = DataType.fromDDL(f"{RECORD_COLUMNS}, start bigint")
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = _resolve_uri(split["uri"])
            replica, archive, start = map(split.get, _SPLIT_KEY)
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as stream:
                segments = iter_segments(
                    stream, path.endswith(".gz"), split["resume"], split["end"]
                )
                row_iter = ((replica, archive, *segment, start) for segment in segments)
                while rows := list(islice(row_iter, _BATCH_ROWS)):
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    n_bytes = splits_df.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    n_partitions = max(
        shuffle_partitions(splits_df.sparkSession), n_bytes // SPLIT_BYTES
    )
    return materialize(
        splits_df.repartition(n_partitions).mapInArrow(scan_partition, schema),
        "warc-records",
    )


def _find_misaligned_splits(splits_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return splits not contiguous with the preceding ones, with the offset to ``resume`` at.

    The offset is correct for each file's first misaligned split, so every pass fixes at least one.
    """
    coverage_df = records_df.groupBy(*_SPLIT_KEY).agg(
        F.min("offset").alias("entry"),
        F.max(F.col("offset") + F.col("length")).alias("exit"),
    )
    file_window = Window.partitionBy("replica", "archive").orderBy("start")
    previous_end = F.max("exit").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        splits_df.join(coverage_df, _SPLIT_KEY, "left")
        .withColumn("resume", F.greatest(previous_end, "start"))
        .where("entry IS DISTINCT FROM IF(resume < `end`, resume, NULL)")
        .drop("entry", "exit")
    )


def _build_resource_record(
    name: str, url: str | None, block: bytes, date: str
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


class _ContentReader:
    """Reads uncompressed bytes from an offset, limited to one gzip member in a compressed file."""

    def __init__(self, stream: BinaryIO, offset: int, compressed: bool) -> None:
        stream.seek(offset)
        self._stream = stream
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if compressed else None
        self._held = b""

    def header(self) -> bytes:
        while (end := self._held.find(_BLANK_LINE)) < 0:
            if len(self._held) > _MAX_HEADER_BYTES or not self._fill():
                raise ValueError("the header does not end")
        return self.read(end + len(_BLANK_LINE))

    def read(self, n_bytes: int) -> bytes:
        while len(self._held) < n_bytes:
            if not self._fill():
                raise ValueError("the record is cut off")
        data, self._held = self._held[:n_bytes], self._held[n_bytes:]
        return data

    def end(self) -> int:
        """Return the offset after the bytes read. A gzip member must end there with a valid CRC."""
        if self._inflater is None:
            return self._stream.tell() - len(self._held)
        while not self._held and self._fill():
            pass
        if self._held or not self._inflater.eof:
            raise ValueError("the gzip member does not end with the record")
        return self._stream.tell() - len(self._inflater.unused_data)

    def _fill(self) -> bool:
        if self._inflater and self._inflater.eof:
            return False
        chunk = self._stream.read(_READ_BYTES)
        self._held += self._inflater.decompress(chunk) if self._inflater else chunk
        return bool(chunk)


def _next_record(
    stream: BinaryIO, offset: int, end: int, compressed: bool
) -> ArchiveSegment | None:
    while offset < end:
        if record := _read_record_at(stream, offset, compressed):
            return record
        offset = _find_marker(
            stream, _GZIP_MAGIC if compressed else _VERSION, offset + 1, end
        )
    return None


def _read_record_at(
    stream: BinaryIO, offset: int, compressed: bool
) -> ArchiveSegment | None:
    reader = _ContentReader(stream, offset, compressed)
    try:
        if reader.read(len(_VERSION)) != _VERSION:
            return None
        header = reader.header().decode(errors="replace")
        lines = (line.partition(":") for line in header.split("\r\n"))
        fields = {field.lower(): value.strip() for field, _, value in lines}
        length = int(fields.get("content-length", ""))
        algorithm, _, expected_digest = (
            fields.get("warc-block-digest", "").lower().partition(":")
        )
        is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
        hasher = hashlib.new(algorithm if is_supported else "md5")
        for bytes_read in range(0, length, _READ_BYTES):
            hasher.update(reader.read(min(_READ_BYTES, length - bytes_read)))
        if length < 0 or reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        end = reader.end()
    except (ValueError, zlib.error):
        return None
    digests = hasher.hexdigest(), base64.b32encode(
        hasher.digest()
    ).decode().lower().rstrip("=")
    intact = not is_supported or expected_digest.rstrip("=") in digests
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return ArchiveSegment(
        offset, end - offset, _digest_range(stream, offset, end), intact, *identifiers
    )


def _find_marker(stream: BinaryIO, marker: bytes, start: int, end: int) -> int:
    for offset in range(start, end, _READ_BYTES):
        stream.seek(offset)
        if (idx := stream.read(_READ_BYTES + len(marker) - 1).find(marker)) >= 0:
            return offset + idx
    return end


def _digest_range(stream: BinaryIO, start: int, end: int) -> bytes:
    stream.seek(start)
    hasher = hashlib.sha256()
    for offset in range(start, end, _BUFFER_BYTES):
        hasher.update(stream.read(min(_BUFFER_BYTES, end - offset)))
    return hasher.digest()


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path.

    Spark leaves non-ASCII characters unescaped and uses the ``s3a`` and ``s3n`` schemes for S3.
    """
    escaped = quote(uri, safe=string.punctuation)
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", escaped))
