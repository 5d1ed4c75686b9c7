"""Read and write WARC 1.1 files, with each record compressed as a separate gzip member."""

import gzip
import io
import itertools
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from airweft import folders
from airweft.errors import AirweftError

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 31
GZIP_LEVEL = 3
MAX_FILE_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
RECORD_SCHEMA = "file string, fields map<string, string>, block binary"
RECORD_TYPES = {
    "file": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()),
    "block": pa.binary(),
}


def write_records(
    records: DataFrame, folder: str, max_file_bytes: int = MAX_FILE_BYTES
) -> int:
    """Write rows of ``header`` (WARC fields, one per line) and ``block``; return the record count.

    ``folder`` must not exist yet. Each task rolls over to a new file after ``max_file_bytes`` of
    uncompressed data. Files are written under a temporary name and renamed once complete. A retried
    task reuses the same final names, so row order must be deterministic. A ``_SUCCESS`` marker is
    created when the whole write finishes.
    """
    hadoop_fs, hadoop_path = folders.resolve_hadoop_path(records.sparkSession, folder)
    if hadoop_fs.exists(hadoop_path):
        raise AirweftError(f"{folder} exists already; archives go to a new folder.")
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, output_dir = _resolve_filesystem(output_uri)
        task_context, count = TaskContext.get(), 0
        members = _encode_gzip_members(batches, max_file_bytes)
        for file_index, file_members in itertools.groupby(
            members, key=lambda member: member[0]
        ):
            filename = f"part-{task_context.partitionId():06d}-{file_index:05d}.warc.gz"
            temp_path = f"{output_dir}/.{filename}.{task_context.taskAttemptId()}.open"
            with arrow_fs.open_output_stream(temp_path, None, BATCH_BYTES) as file:
                for _, member in file_members:
                    file.write(member)
                    count += 1
            arrow_fs.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch({"records": [count]})

    partition_counts = records.select("header", "block").mapInArrow(
        write_partition, "records long"
    )
    total = partition_counts.groupBy().sum().collect()[0][0] or 0
    hadoop_fs.create(
        folders.resolve_hadoop_path(records.sparkSession, f"{folder}/_SUCCESS")[1]
    ).close()
    return total


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record in ``folder`` as ``file``, ``fields`` (lowercase keys) and ``block``.

    Files may be uncompressed or gzipped, and of any size: each task streams one file at a time and
    buffers only a few records. A corrupt or truncated record fails the read.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(_parse_files, RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}.")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name = line.partition(":")[0].lower()
                fields[name] = line.partition(":")[2].strip(" \t")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off.")
        yield fields, block


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], max_file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    uncompressed_bytes = 0
    for batch in batches:
        blocks = (block.as_py() for block in batch["block"])
        for header, block in zip(batch["header"].to_pylist(), blocks):
            encoded_header = (
                f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            )
            record = b"".join([VERSION_LINE, encoded_header, block, RECORD_END])
            yield uncompressed_bytes // max_file_bytes, zlib.compress(
                record, GZIP_LEVEL, GZIP_WINDOW
            )
            uncompressed_bytes += len(record)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def _stream_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    arrow_fs, file_path = _resolve_filesystem(path)
    with io.BufferedReader(arrow_fs.open_input_file(file_path), BATCH_BYTES) as stream:
        if stream.peek(2).startswith(GZIP_MAGIC):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
        yield from parse_records(stream)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    buffered_bytes = 0
    schema = pa.schema(RECORD_TYPES)
    for batch in batches:
        for path in batch["path"].to_pylist():
            for fields, block in _stream_records(path):
                rows.append((path, list(fields.items()), block))
                buffered_bytes += len(block) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
