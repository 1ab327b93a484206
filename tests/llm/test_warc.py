import base64
import gzip
import hashlib
import io
import shutil
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rankcast.llm import warc
from rankcast.llm.content_store import read_archive, write_archive
from rankcast.llm.jobs import archive_pages
from tests.helpers import large_data_conf, settings
from tests.llm.corpora import generate_text, sort_rows, with_colliding_columns

# The third page's body mimics a WARC record, and the fourth page's URL attempts header injection.
PAGES = [
    (5, "http://a.invalid/", "<p>é</p>"),
    (2, "http://b.invalid/ü", "<p>é</p>"),
    (3, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (4, "http://c.invalid/\r\nWARC-Type: revisit", generate_text(0, 200_000)),
    (7, "", None),
    (6, "", ""),
    (None, "http://d.invalid/", "<p>é</p>"),
    (None, None, "alone"),
    (-8, "http://e.invalid/", "twice"),
    (-8, "http://e.invalid/", "twice"),
    *(
        (page_id, "http://f.invalid/", "a heap of copies")
        for page_id in range(100, 160)
    ),
]


def make_pages_df(spark, pages):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, page)) for page in pages], schema
    )
    return with_colliding_columns(spark.createDataFrame(table))


def record(headers, block):
    return b"WARC/1.0\r\n%bcontent-LENGTH:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


def test_job_lists_every_page_with_its_first_capture(spark, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_page_id = min(
            (
                other_id
                for other_id, _, other_html in PAGES
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        capture_fields = (
            ("response", None)
            if page_id == first_page_id
            else ("revisit", first_page_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *capture_fields,
                True,
            )
        )
    with settings(spark, large_data_conf(20)):
        assert sort_rows(
            archive_pages(spark, str(tmp_path), f"{tmp_path}/out")
            .drop("record_id")
            .collect()
        ) == sort_rows(expected)
    gzip_members = [
        member
        for path in (tmp_path / "out/warc").glob("*.warc.gz")
        for member in members(path.read_bytes())
    ]
    assert len(gzip_members) == len(PAGES) and all(
        len(list(warc.parse_warc(io.BytesIO(member)))) == 1 for member in gzip_members
    )


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark):
    captures_df = warc.list_captures(
        warc.pages_to_warc_records(make_pages_df(spark, PAGES[:7]), min_revisit_bytes=1)
    )
    assert sort_rows(
        captures_df.filter("record_type = 'revisit'")
        .select("page_id", "refers_to")
        .collect()
    ) == [("5", "2"), (None, "2")]


def test_external_records_round_trip_losslessly_with_deduplicated_payloads(
    spark, tmp_path
):
    headers = b"Content-Type: application/http\r\nX-Odd:\tfolded\r\n line\r\n"
    image = bytes(range(256))
    originals = [
        record(b"WARC-Type: warcinfo\r\n", b"software: made up\r\n\r\n"),
        record(headers, b"HTTP/1.0 200 OK\nServer: \xff\n\n" + image),
        record(headers, b"HTTP/1.1 404 Gone\r\n\r\n" + image),
        record(headers, b"GET / HTTP/1.1"),
        record(b"WARC-Type: resource\r\n", bytes(17 * 2**20)),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(originals[:3]))
    (tmp_path / "in/packed.warc.gz").write_bytes(gzip.compress(b"".join(originals[2:])))
    write_archive(warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    warc.write_warc(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out")
    restored = [
        member
        for path in (tmp_path / "out").glob("*.warc.gz")
        for member in members(path.read_bytes())
        if member
    ]
    assert sorted(restored) == sorted([*originals, originals[2]])


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.withColumn("payload", lit(b"other")), lambda df: df.limit(0)],
)
def test_read_archive_raises_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    write_archive(
        warc.pages_to_warc_records(make_pages_df(spark, PAGES[:1])), f"{tmp_path}/sound"
    )
    shutil.copytree(
        tmp_path / "sound",
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns("payloads"),
    )
    damage(spark.read.parquet(f"{tmp_path}/sound/payloads")).write.parquet(
        f"{tmp_path}/damaged/payloads"
    )
    with pytest.raises(Exception, match="no sound payload"):
        read_archive(spark, f"{tmp_path}/damaged").collect()


@pytest.mark.parametrize(
    "damaged",
    [record(b"", b"whole")[:-6], b"<html>\r\n\r\n", b"WARC/1.0\r\nWARC-Type: resp"],
)
def test_parse_warc_raises_on_malformed_file(damaged):
    with pytest.raises(ValueError):
        list(warc.parse_warc(io.BytesIO(damaged)))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).count() == 0
