"""Tests for WARC round trips and consistent reads across split sizes."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fluxloom.llm import queries
from fluxloom.llm.warc import read_archives, resolve_revisits, write_archives
from fluxloom.llm.warc_records import ArchiveFile, pack_record
from tests.builders import make_df
from tests.llm.corpora import generate_text, count_by_columns

SCHEMA = "page_id long, url string, html string"
OUTPUT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
# Synthetic pages. One URL attempts header injection, and one payload looks like a WARC record.
PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (7, "http://b.example/\r\nWARC-Type: warcinfo", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, "http://c.example/", None),
    (3, None, ""),
    (-4, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://e.example/", generate_text(5, 60_000)),
    (6, "http://f.example/", "twice"),
    (6, "http://f.example/", "twice"),
]


def reference_warc_records(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            n
            for n, _, other in pages
            if (other or "") == (html or "") and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


def read_in_ranges(content, size):
    archive = ArchiveFile(pa.BufferReader(content))
    starts = range(0, len(content), size)
    return [
        record for start in starts for record in archive.records(start, start + size)
    ]


def make_record(block, level=6):
    return pack_record({"WARC-Type": "resource"}, block, level)


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    pages_df = make_df(spark, SCHEMA, PAGES).withColumns(
        {"page": lit(1), "sha1": lit(2)}
    )
    assert write_archives(pages_df.coalesce(2), str(tmp_path), min_bytes) == len(PAGES)
    records_df = read_archives(spark, str(tmp_path), split_bytes=50_000)
    assert count_by_columns(resolve_revisits(records_df), *OUTPUT_COLUMNS) == Counter(
        reference_warc_records(PAGES, min_bytes)
    )
    assert records_df.where("page_id = 5").first().payload.decode() == PAGES[6][2]
    for path in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


def test_round_trip_query_returns_every_page(spark, small_tables):
    pages_df = spark.read.parquet(f"{small_tables}/pages.parquet").select(
        "page_id", "url", "html"
    )
    actual = count_by_columns(queries.warc_round_trip(spark, small_tables), "*")
    assert actual == Counter(reference_warc_records(pages_df.collect()))


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_nested_archive_is_not_parsed_as_records(size):
    inner = make_record(b"inner one") + make_record(b"inner two")
    blocks = [b"first", inner, b"\x1f\x8b\x08" * 5, b"last"]
    content = b"".join(make_record(block, level=0) for block in blocks)
    assert inner in content
    assert [record.block for record in read_in_ranges(content, size)] == blocks


@pytest.mark.parametrize("size", [9_000, 50_000, 10**6])
def test_corruption_is_reported_once_without_losing_valid_records(size):
    rng = random.Random(1)
    blocks = [rng.randbytes(3000) for _ in range(80)]
    members = [make_record(block) for block in blocks]
    # Deliberately corrupt one gzip member and truncate the last.
    members[40], members[-1] = (
        members[40][:99] + bytes(50) + members[40][149:],
        members[-1][:-9],
    )
    records = read_in_ranges(b"".join(members), size)
    assert [record.block for record in records] == [
        *blocks[:40],
        b"",
        *blocks[41:-1],
        b"",
    ]


def test_reads_archives_with_hidden_or_special_filenames(spark, tmp_path):
    names = ["a.warc.gz", "_a.warc.gz", ".a.warc.gz", "a:b %20.warc.gz"]
    for name in [*names, "a.warc.gz.bak"]:
        (tmp_path / name).write_bytes(make_record(b"one") + make_record(b"two"))
    assert count_by_columns(read_archives(spark, str(tmp_path)), "file") == Counter(
        zip(names * 2)
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    empty_df = make_df(spark, SCHEMA, [])
    assert write_archives(empty_df, str(tmp_path)) == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_archives(empty_df, str(tmp_path))
