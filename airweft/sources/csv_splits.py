"""Read CSV files of any name and size in byte-range splits, preserving line order.

Spark's readers treat paths as globs, skip names that start with a dot or an underscore, and cannot
split a file whose quoted fields may contain newlines. Tasks therefore open the files directly.

Whether a newline ends a record depends on all preceding quotes, so each split is first scanned for
both possible start states: at a record boundary, and inside a quoted field. These small scan results
are then chained in file order to find the offset of the first record in each split.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from airweft.models.shipping import register_pickle_by_value
from airweft.operators.frames import with_expressions, project

# Split size: the number of bytes of a CSV file that a task reads at once.
SPLIT_BYTES_CONF_KEY = "spark.airweft.csvSplitBytes"
DEFAULT_SPLIT_BYTES = 8 << 20

# A field may start with a quoted section, in which commas and newlines are literal characters.
_QUOTED_FIELD_TAIL_PATTERN = rb'(?:[^"]++|"")*+"'
_FIELD_PATTERN = rb' *+(?:"' + _QUOTED_FIELD_TAIL_PATTERN + rb'|(?!"))[^,\n]*+'
_REMAINING_FIELDS_PATTERN = rb"(?:," + _FIELD_PATTERN + rb")*+(?:\n|\Z)"
_RECORD_RE = re.compile(_FIELD_PATTERN + _REMAINING_FIELDS_PATTERN)
_RECORDS_RE = re.compile(rb'(?:[^"\n]*+\n|' + _RECORD_RE.pattern + rb")*+")
_RECORD_TAIL_RE = re.compile(
    _QUOTED_FIELD_TAIL_PATTERN + rb"[^,\n]*+" + _REMAINING_FIELDS_PATTERN
)
_PROBE_BYTES = 1 << 12
_SPLIT_SCAN_SCHEMA = """
    uri STRING, start BIGINT, end BIGINT, resume BIGINT, closes BOOLEAN, opens ARRAY<BOOLEAN>"""
_RANGE_SCHEMA = "uri STRING, offset BIGINT, length BIGINT"

RecordBatchIterator = Iterator[pa.RecordBatch]


def get_split_bytes(files_df: DataFrame) -> int:
    """Return the split size in bytes configured for the session of ``files_df``."""
    return int(
        files_df.sparkSession.conf.get(SPLIT_BYTES_CONF_KEY, str(DEFAULT_SPLIT_BYTES))
    )


def read_csv_splits(files_df: DataFrame) -> DataFrame:
    """Read the files listed by ``uri`` and ``length``, returning one row per split.

    ``csv_text`` holds the file's header and the records that start in the split, from byte
    ``offset`` on. Other columns are passed through. An empty file yields one empty ``csv_text``.
    """
    split_bytes = get_split_bytes(files_df)
    n_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        _estimate_split_count(files_df, split_bytes),
    )

    def scan_splits(batches: RecordBatchIterator) -> RecordBatchIterator:
        for split in (row for batch in batches for row in batch.to_pylist()):
            scan_result = _scan_split(
                split["uri"], split["start"], split["start"] + split_bytes
            )
            yield pa.RecordBatch.from_pylist([{"uri": split["uri"], **scan_result}])

    def read_splits(batches: RecordBatchIterator) -> RecordBatchIterator:
        for split in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            text = _text(
                *(split[name][0].as_py() for name in ("uri", "offset", "length"))
            )
            yield split.append_column("csv_text", pa.array([text], pa.string()))

    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L))"
    splits_df = project(
        files_df.filter(f"length > {split_bytes}").dropDuplicates(["uri"]),
        "uri",
        start=start_expr,
    )
    scans_df = splits_df.repartition(n_partitions, "uri", "start").mapInArrow(
        scan_splits, _SPLIT_SCAN_SCHEMA
    )
    ranges_df = scans_df.groupBy("uri").applyInArrow(
        _resolve_record_ranges, _RANGE_SCHEMA
    )
    small_files_df = with_expressions(
        files_df.filter(f"length <= {split_bytes}"), offset="0L"
    )
    all_ranges_df = small_files_df.unionByName(
        files_df.drop("length").join(ranges_df, "uri")
    )
    repartitioned_df = all_ranges_df.repartition(n_partitions, "uri", "offset")
    text_df = repartitioned_df.mapInArrow(
        read_splits, f"{repartitioned_df.schema.toDDL()}, csv_text STRING"
    )
    return text_df.drop("uri", "length")


def _estimate_split_count(files_df: DataFrame, split_bytes: int) -> int:
    return (files_df.selectExpr("sum(length)").first()[0] or 0) // split_bytes


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system.open_input_file(path)


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line start at or after ``position``, or else the file size."""
    while 0 < position < file.size():
        newline_index = file.read_at(_PROBE_BYTES, position - 1).find(b"\n")
        if newline_index >= 0:
            return position + newline_index
        position += _PROBE_BYTES
    return min(position, file.size())


def _scan_split(uri: str, start: int, end: int) -> dict:
    """Align a byte range to line boundaries and scan it for quoting state.

    ``opens`` says whether the range ends inside a quoted field, for each start state: at a record
    boundary, and inside a quoted field. For the latter, ``closes`` says whether the range contains
    the closing quote, and ``resume`` is the offset just past that record, or -1 if it does not end here.
    """
    with _open_input_file(uri) as file:
        start, end = _find_line_start(file, start), _find_line_start(file, end)
        data = file.read_at(end - start, start)
    tail_match = _RECORD_TAIL_RE.match(data)
    bom_length = 0 if start else len(data) - len(data.removeprefix(codecs.BOM_UTF8))
    ends_in_quotes = [
        position is None or _RECORDS_RE.match(data, position).end() < len(data)
        for position in (bom_length, tail_match and tail_match.end())
    ]
    resume_offset = start + tail_match.end() if tail_match else -1
    has_closing_quote = bool(re.match(_QUOTED_FIELD_TAIL_PATTERN, data))
    return {
        "start": start,
        "end": end,
        "resume": resume_offset,
        "closes": has_closing_quote,
        "opens": ends_in_quotes,
    }


def _resolve_record_ranges(surveys: pa.Table) -> pa.Table:
    """Resolve one file's split scans into record-aligned ranges. An unclosed quote is a literal."""
    splits = surveys.sort_by([("start", "ascending"), ("end", "ascending")]).to_pylist()
    last_closing_split_end = max(
        (split["end"] for split in splits if split["closes"]), default=0
    )
    boundaries, in_quotes = {splits[-1]["end"]}, False
    for split in splits:
        in_quotes &= split["start"] < last_closing_split_end
        boundaries.add(split["resume"] if in_quotes else split["start"])
        in_quotes = split["opens"][in_quotes]
    *offsets, _ = boundaries = sorted(boundaries - {-1})
    lengths = [end - offset for offset, end in zip(offsets, boundaries[1:])]
    return pa.table(
        {"uri": surveys["uri"][: len(offsets)], "offset": offsets, "length": lengths}
    )


def _text(uri: str, offset: int, length: int) -> str:
    with _open_input_file(uri) as file:
        data = file.read_at(length, offset)
        if len(data) < length:
            raise OSError(f"{uri} has become shorter while it was being read.")
        return ((_read_header(file, offset) if offset else b"") + data).decode(
            errors="replace"
        )


def _read_header(file: pa.NativeFile, limit: int) -> bytes:
    """Read the first record within ``limit`` bytes, or the first line if a quote is left unclosed."""
    end = 0
    while end < limit:
        end = min(limit, _find_line_start(file, 2 * end + 1))
        if header_match := _RECORD_RE.match(
            file.read_at(end, 0).removeprefix(codecs.BOM_UTF8)
        ):
            return header_match[0]
    return file.read_at(_find_line_start(file, 1), 0)


register_pickle_by_value(__name__)
