"""Archive web pages as WARC files, deduplicating payloads with revisit records."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from airweft.llm.tables import with_group_aggregates
from airweft.llm.warc_files import MAX_FILE_BYTES, read_records, write_records
from airweft.session import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Airweft-Page-ID"
UNKNOWN_URL = "about:blank"
REPEATS_PER_RUN = 100_000
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> int:
    """Write one record with generated headers per ``page_id, url, html`` row; return the count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id``
    becomes the response record and the rest become revisit records. Only headers are shuffled by
    payload digest, using partial aggregation and salting, so heavy duplication causes no skew.

    A null ``html`` is written as an empty payload, and long payloads are not truncated. A null
    ``url`` is written as ``about:blank``; whitespace and control characters in URLs are
    percent-encoded. A null ``page_id`` sorts last, and ties are broken by record id. Duplicate rows
    each get their own record, like any other duplicate payload. Other columns are ignored. Empty
    input produces a folder with no archives.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = _build_captures(pages, date)
    is_large = col("size") >= min_revisit_bytes
    headers = captures.withColumn("payload", when(~is_large, col("payload")))
    headers = materialize(headers.groupBy(*captures.columns).count())
    originals = materialize(_find_original_records(headers.filter(is_large)))

    revisits = originals.filter("record_id != original.record_id")
    distinct_records = captures.dropDuplicates(["record_id"]).join(
        revisits, "record_id", "left"
    )
    duplicate_records = _replicate_headers(
        headers.filter("count > 1").join(originals, "record_id", "left")
    )
    # Shuffling and sorting by record id keep a task's rows and their order stable across retries.
    records = distinct_records.unionByName(duplicate_records).sortWithinPartitions(
        "record_id"
    )
    http_header = format_string(HTTP_HEADER_TEMPLATE, "size").cast("binary")
    block = when(col("original").isNull(), concat(http_header, "payload")).otherwise(
        http_header
    )
    return write_records(
        records.select(_format_header(date).alias("header"), block.alias("block")),
        folder,
        max_file_bytes,
    )


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in ``folder``. Only responses have a ``payload``."""
    http_header_end = "instr(decode(block, 'ISO-8859-1'), '\r\n\r\n')"
    return (
        read_records(spark, folder)
        .filter("fields['warc-type'] IN ('response', 'revisit')")
        .selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS BIGINT) AS page_id",
            f"nullif(fields['warc-target-uri'], '{UNKNOWN_URL}') AS url",
            "fields['warc-type'] AS record_type",
            "fields['warc-record-id'] AS record_id",
            "fields['warc-refers-to'] AS original_id",
            f"if(fields['warc-type'] = 'response', substr(block, {http_header_end} + 4), NULL) AS payload",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each capture with its full payload's size and SHA-256, computed from the stored bytes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``url``. For a revisit, the size and digest come from the original response and ``refers_to`` is
    that response's ``page_id``; all three are null if the response is not in the folder.
    """
    content = expr(
        "struct(bigint(octet_length(payload)) AS payload_bytes,"
        " sha2(payload, 256) AS payload_digest)"
    )
    resolved = _resolve_revisits(read_captures(spark, folder), content)
    return resolved.select("page_id", "content.*", "record_type", "refers_to", "url")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read back ``page_id, url, html``, resolving each revisit to its response's payload."""
    resolved = _resolve_revisits(
        read_captures(spark, folder), col("payload").cast("string")
    )
    return resolved.selectExpr("page_id", "url", "content AS html")


def _resolve_revisits(captures: DataFrame, content: Column) -> DataFrame:
    """Join revisits to their responses. Both sides are plain scans, so AQE can handle hot keys."""
    captures = materialize(captures.withColumn("content", content).drop("payload"))
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "content"
    )
    revisits = captures.filter("record_type = 'revisit'").drop("content")
    revisits = revisits.join(originals, "original_id", "left")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    """Return pages with their payload, payload digest and a deterministic, content-based record id."""
    encoded_chars = "transform(split(url, ''), c -> if(c <= ' ', '%' || hex(c), c))"
    encoded_url = rf"if(url RLIKE r'[\x00-\x20]', array_join({encoded_chars}, ''), url)"
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"coalesce({encoded_url}, '{UNKNOWN_URL}') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})
    return captures.withColumn(
        "record_id", _record_id(lit(date), "page_id", "url", "digest")
    )


def _record_id(*cols: Column | str) -> Column:
    digest = md5(concat_ws(" ", *cols))
    uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return concat(lit("<urn:uuid:"), uuid, lit(">"))


def _find_original_records(headers: DataFrame) -> DataFrame:
    """Map each record with a duplicated payload to the first record that has that payload."""
    original = expr("min(struct(page_id IS NULL, page_id, record_id, url))").alias(
        "original"
    )
    copies = F.sum("count").alias("copies")
    duplicates = with_group_aggregates(
        headers, ["digest"], "record_id", original, copies, having="copies > 1"
    )
    return duplicates.select("record_id", "original")


def _replicate_headers(headers: DataFrame) -> DataFrame:
    """Generate ``count - 1`` copies of each header with unique ids, chunked to spread across tasks."""
    chunk_starts = expr(f"explode(sequence(1L, count - 1, {REPEATS_PER_RUN}L))")
    copy_numbers = expr(
        f"explode(sequence(start, least(start + {REPEATS_PER_RUN}, count) - 1))"
    )
    chunks = headers.withColumn("start", chunk_starts).repartition("record_id", "start")
    copies = chunks.withColumn("number", copy_numbers)
    copies = copies.withColumn("record_id", _record_id("record_id", "number"))
    return copies.drop("count", "start", "number")


def _format_header(date: str) -> Column:
    is_revisit = col("original").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    return concat_ws(
        "\r\n", *(concat(lit(f"{name}: "), value) for name, value in fields.items())
    )
