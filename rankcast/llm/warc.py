"""Read and write WARC (ISO 28500) files as DataFrames of records.

Each record is a row with two binary columns. `head` holds the exact bytes before the payload: the WARC
header and, if the block is an HTTP message, the HTTP header. `payload` holds the rest of the block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    substring_index,
    to_json,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
)

from rankcast.llm.frames import releasing_shuffles, stage
from rankcast.llm.texts import SLICE_BYTES, column, scalar_text_udf, utf8
from rankcast.operators.skew import join_lookup
from rankcast.sources import files

PAGE_ID_HEADER = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH_PATTERN = re.compile(rb"^content-length:[ \t]*(\d+)", re.I | re.M)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.I | re.M
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32hex = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def header_field(name: str, head: str | Column = "head") -> Column:
    """Extract the value of a WARC header field, or null if it is missing or empty."""
    header = substring_index(column(head).cast("string"), _BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _line(name: str, value: str | Column) -> Column:
    """Format a header line. A null value gives null, so the line is omitted from the header."""
    return concat(lit(f"{name}: "), lit(value).cast("string"), lit("\r\n"))


def _record_id(*parts: Column) -> Column:
    """Build a deterministic version 8 UUID from `parts`, so that a retried task writes the same record."""
    digest = sha2(to_json(array(*(part.cast("string") for part in parts))), 256)
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def pages_to_warc_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    captured_at: str | Column = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert each page to a WARC record, with its UTF-8 HTML as the payload and its id in the header.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id
    becomes a response record, and the others become revisit records that refer to it and have no payload.
    Rows tied on the smallest id are all responses. A page with a null id becomes a revisit if one of its
    duplicates has an id. Null HTML is treated as empty, a null or empty URL becomes about:blank, and
    whitespace and control characters in URLs are replaced with %20.
    """
    page_id = column(id_column)
    payload = utf8(html_column)
    url = regexp_replace(
        coalesce(nullif(column(url_column), lit("")), lit("about:blank")),
        r"[\x00-\x20]",
        "%20",
    )
    rows = pages.select(
        page_id.alias("id"),
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("sha256"),
    )
    rows = rows.withColumn("record", _record_id(col("id"), col("url"), col("sha256")))

    captures = stage(
        rows.filter(length("payload") >= min_revisit_bytes).select(
            "sha256", "id", "url", "record"
        )
    )
    first_capture = expr(
        "min(struct(id, url, record)) FILTER (WHERE id IS NOT NULL) AS first"
    )
    duplicates = (
        captures.groupBy("sha256")
        .agg(first_capture, count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    rows = join_lookup(rows, duplicates, ["sha256"], sized_by=captures)

    is_revisit = col("first").isNotNull() & ~col("id").eqNullSafe(col("first.id"))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\n"),
        _line("Content-Type", "text/html; charset=utf-8"),
        _line("Content-Length", length("payload")),
        lit("\r\n"),
    )
    head = concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        _line("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", col("record")),
        _line("WARC-Date", captured_at),
        _line("WARC-Target-URI", col("url")),
        _line(PAGE_ID_HEADER, url_encode(col("id").cast("string"))),
        _line(
            "WARC-Payload-Digest", concat(lit("sha1:"), payload_digest(col("payload")))
        ),
        _line("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        _line("WARC-Refers-To", when(is_revisit, col("first.record"))),
        _line("WARC-Refers-To-Target-URI", when(is_revisit, col("first.url"))),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", octet_length(http_header) + length(stored_payload)),
        lit("\r\n"),
        http_header,
    )
    return rows.select(
        head.cast("binary").alias("head"), stored_payload.alias("payload")
    )


def serialize_record() -> Column:
    """Serialize a record to its uncompressed WARC bytes."""
    return concat(utf8("head"), utf8("payload"), lit(_BLANK_LINE))


def _gzip_without_last_byte(record: bytes, compression_level: int) -> bytes:
    """Compress a record as a gzip member and strip the trailing NUL byte.

    Members for records of 16 MiB or more may not end in NUL, so an empty member is appended to supply one.
    """
    member = gzip.compress(record, compression_level, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 5_000,
    compression_level: int = 1,
) -> None:
    """Write records to a new directory of .warc.gz files, with one gzip member per record.

    Spark's text writer concatenates the members, restoring each trailing NUL as the line separator. The files
    therefore use the normal commit protocol on any file system, and failed tasks leave no partial output.
    """
    spark = records.sparkSession
    gzip_udf = scalar_text_udf(
        lambda record: _gzip_without_last_byte(record, compression_level), "binary"
    )
    with releasing_shuffles(spark):
        writer = records.select(gzip_udf(serialize_record()).cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            output_dir, compression="none", lineSep="\0"
        )
    for name in files.list_folder(spark, output_dir):
        if name.endswith(".txt"):
            fs, part_path = files.resolve_hadoop_path(spark, f"{output_dir}/{name}")
            if not fs.rename(
                part_path,
                files.resolve_hadoop_path(
                    spark, f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
                )[1],
            ):
                raise OSError(f"could not name {output_dir}/{name} as an archive")


def parse_warc(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) for each record in an uncompressed stream. Raises ValueError on a malformed record."""
    while version := stream.readline():
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"a record does not end where its length says: {header[:200]!r}"
            )
        payload_start = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            payload_start = (
                header_end.end()
                if (header_end := _HEADER_END_PATTERN.search(block))
                else len(block)
            )
        yield header + block[:payload_start], block[payload_start:]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"head": pa.binary(), "payload": pa.binary()})
    records = []
    buffered_bytes = 0
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        raw = io.BytesIO(content)
        for head, payload in parse_warc(
            io.BufferedReader(gzip.open(raw)) if content[:2] == b"\x1f\x8b" else raw
        ):
            records.append({"head": head, "payload": payload})
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the .warc and .warc.gz files at `path`. Each task holds one raw file in memory at a time."""
    contents = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return contents.select("content").mapInArrow(
        _parse_files, "head binary, payload binary"
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return one metadata row per record, resolving revisits to the responses they refer to.

    The columns are `record_id`, `record_type`, `url`, `page_id` (as a string), `payload_bytes` and
    `payload_digest` (of the full payload), `verified` (whether the header's digest matches) and, for
    revisits, `refers_to` (the response's page id). The last four are null if a revisit's response is missing.
    """
    fields = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "page_id": PAGE_ID_HEADER,
    }
    metadata = stage(
        records.select(
            *(header_field(field).alias(name) for name, field in fields.items()),
            header_field("WARC-Refers-To").alias("target"),
            header_field("WARC-Payload-Digest").alias("declared"),
            length(utf8("payload")).cast("long").alias("payload_bytes"),
            payload_digest(utf8("payload")).alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = metadata.filter(~is_revisit).groupBy(col("record_id").alias("target"))
    responses = responses.agg(
        expr(
            "min(struct(payload_bytes, payload_digest, page_id AS refers_to)) AS original"
        )
    )
    resolved_revisits = join_lookup(
        metadata.filter(is_revisit), responses, ["target"]
    ).select(*fields, "declared", "original.*")
    captures = (
        metadata.filter(~is_revisit)
        .drop("target")
        .unionByName(resolved_revisits, allowMissingColumns=True)
    )
    is_verified = expr("declared = 'sha1:' || payload_digest")
    decoded_ids = {name: url_decode(name) for name in ("page_id", "refers_to")}
    return captures.withColumns({**decoded_ids, "verified": is_verified}).drop(
        "declared"
    )
