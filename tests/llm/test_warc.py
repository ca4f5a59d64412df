"""Tests for WARC archives and their capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import shutil
from datetime import datetime, timezone
from http.client import parse_headers

import pytest
from pyspark.sql import functions as F

from ordermart.errors import ConfigError
from ordermart.llm.capture_index import to_surt_key
from ordermart.llm.warc import read_pages, write_archive
from tests.llm.texts import generate_text, create_dirty_df
from tests.support import assert_rows_equal

COLUMNS = "page_id long, url string, html string"
HOT_URL = "http://hot.example/"
SAMPLE_PAGES = [
    (1, "http://a.example/long", generate_text(1, 200_000)),
    (2, None, "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (3, "http://a.example/ü x\r\nWARC-Type: revisit", None),
    (4, '{"no": "url"}', ""),
    (5, "http://a.example/long!", "📦\x00"),
    *((n, HOT_URL, f"<p>{n % 25}</p>") for n in range(100, 160)),
    *(
        (n, f"https://s{n % 7}.example/{n}", generate_text(n % 90, 30))
        for n in range(200, 320)
    ),
]


def build_expected_pages(pages, min_revisit_bytes=0):
    latest_id_by_html = {html or "": page_id for page_id, _, html in sorted(pages)}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        response_page_id = latest_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = response_page_id != page_id and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", response_page_id) if is_revisit else ("response", None)
        )
        yield page_id, url, payload, digest, *type_and_reference


def create_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive") / "with space"
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    write_archive(
        create_dirty_df(spark, SAMPLE_PAGES, COLUMNS),
        str(path),
        captured_at,
        lines_per_block=8,
    )
    return path


def test_surt_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "http://www.Example.com:80/A?y=2&x=1#top": "com,example)/A?x=1&y=2",
        "https://me@m.blog.example.org:8080": "org,example,blog,m:8080)/",
        "example.org./a b?": "org,example)/a%20b",
        "http://[::1]:81/x": "[::1]:81)/x",
        None: ")/",
    }
    assert_rows_equal(
        create_urls_df(spark, *expected_keys).select("url", to_surt_key(F.col("url"))),
        expected_keys.items(),
    )


def test_archive_round_trip_preserves_all_pages(spark, archive):
    assert_rows_equal(
        read_pages(create_dirty_df(spark, SAMPLE_PAGES, COLUMNS), str(archive)),
        build_expected_pages(SAMPLE_PAGES),
    )


def test_files_are_valid_warc_when_read_sequentially(archive):
    files = (archive / "records").glob("*.warc.gz")
    stream = io.BytesIO(gzip.decompress(b"".join(f.read_bytes() for f in files)))
    records = {}
    while version := stream.readline():
        headers = parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert (
            block.startswith(b"HTTP/1.1 200 OK\r\n")
            and len(headers.get_all("WARC-Type")) == 1
        )
        assert headers["WARC-Date"] == "2020-01-02T03:04:05Z"
        records[headers["WARC-Record-ID"]] = headers
    assert len(records) == len(SAMPLE_PAGES)
    for revisit in (
        headers for headers in records.values() if headers["WARC-Type"] == "revisit"
    ):
        response = records[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_lookup_reads_only_blocks_with_matching_key_range(spark, archive, tmp_path):
    """Index blocks whose key range excludes the lookup key are overwritten with zeros."""
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    num_intact_blocks = 0
    for part in spark.read.parquet(str(archive_copy / "index" / "parts")).collect():
        with (archive_copy / "index" / part.blocks).open("r+b") as blocks_file:
            for line in (
                (archive_copy / "index" / part.directory).read_bytes().splitlines()
            ):
                first_key, last_key, offset, length = line.split()
                if first_key <= b"example,hot)/" <= last_key:
                    num_intact_blocks += 1
                else:
                    blocks_file.seek(int(offset))
                    blocks_file.write(bytes(int(length)))
    result_df = read_pages(
        create_urls_df(spark, "https://WWW.hot.example#top", HOT_URL, "http://~/"),
        str(archive_copy),
    )
    assert_rows_equal(
        result_df,
        [page for page in build_expected_pages(SAMPLE_PAGES) if page[1] == HOT_URL],
    )
    assert 8 <= num_intact_blocks <= 10


def test_small_payloads_are_stored_as_responses_with_multipart_index(
    spark, like_a_cluster, tmp_path
):
    pages_df = spark.createDataFrame(SAMPLE_PAGES[1:], COLUMNS)
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=9)
    assert len(list((tmp_path / "index").glob("*.idx"))) > 1
    assert_rows_equal(
        read_pages(pages_df, str(tmp_path)), build_expected_pages(SAMPLE_PAGES[1:], 9)
    )


def test_overwriting_existing_archive_raises(spark, archive):
    with pytest.raises(ConfigError, match="already holds an archive"):
        write_archive(create_dirty_df(spark, [], COLUMNS), str(archive))


def test_lookup_in_empty_archive_returns_no_rows(spark, tmp_path):
    write_archive(create_dirty_df(spark, [], COLUMNS), str(tmp_path))
    assert_rows_equal(read_pages(create_urls_df(spark, HOT_URL), str(tmp_path)), [])
