"""Store web pages as WARC 1.1 archives, with a capture index to fetch any page in two small reads.

An archive is a directory containing ``records/*.warc.gz``, where each record is a separate gzip
member, and ``index/`` (see ``capture_index``). It is complete once ``index/parts`` exists.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.errors import ConfigError
from ordermart.llm.arrays import BATCH_BYTES, Batches, split_batches_by_size
from ordermart.llm.capture_index import LINES_PER_BLOCK, find_captures, write_index
from ordermart.llm.corpus import deduplicate_by_key
from ordermart.llm.task_files import resolve_folder
from ordermart.operators.columns import select_columns
from ordermart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from ordermart.scratch import Materializer, working_tables
from ordermart.session import shuffle_partitions
from ordermart.sources import files

_COMPRESSION_LEVEL = 3
# Records in the same file chunk of this size are read sequentially by a single task.
_CHUNK_BYTES = 1 << 18

_LOCATION_TYPE = "struct<filename: string, offset: long, length: long>"
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write a record for each row (``page_id``, ``url``, ``html``) into a new archive.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    stored once: the page with the largest id is a response, and the rest are revisits of it.

    Null HTML becomes an empty payload. A page without a URL gets the target URI ``urn:page:<id>``
    and is looked up by a null URL. Rows are deduplicated on ``page_id`` with
    ``deduplicate_by_key``, and other columns are ignored.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{path}/index/parts"):
        raise ConfigError(f"{path} already holds an archive")
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    pages = deduplicate_by_key(
        select_columns(pages, ["page_id", "url", "html"]), "page_id", "html"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    with working_tables(spark) as materialize:
        revisits = broadcast_if_small(
            _find_revisits(pages, min_revisit_bytes, materialize)
        )
        written_records = _write_records(
            pages.join(revisits, "page_id", "left"), path, captured_at
        )
        captures = materialize(written_records).withColumn(
            "record", F.struct("filename", "offset", "length")
        )
        originals = captures.select("page_id", "record").toDF("refers_to", "original")
        capture_json = F.to_json(F.struct("url", "record", "original"))
        entry = F.concat(F.lit(f"{captured_at:%Y%m%d%H%M%S} "), capture_json)
        entries = materialize(
            lookup_join(captures, originals, "refers_to").select(
                "url", entry.alias("entry")
            )
        )
        write_index(entries, f"{path}/index", lines_per_block)


def read_pages(urls: DataFrame, path: str) -> DataFrame:
    """Look up each ``url`` in an archive's index, and range-read every record under its key.

    Returns one row per matching page: ``page_id``, ``url``, ``payload`` (the original response's,
    for a revisit), ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to`` (the
    response's id, for a revisit). Unknown URLs produce no rows. A digest mismatch fails the job.
    """
    spark = urls.sparkSession
    folder = resolve_folder(spark, f"{path}/records")

    def read_records(batches: Batches) -> Batches:
        read_range = folder.range_reader()
        pages = []
        buffered_bytes = 0
        for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
            pages.append(_read_page(capture, read_range))
            buffered_bytes += len(pages[-1]["payload"]) + capture["record"]["length"]
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)

    capture_json = F.substring("entry", F.instr("entry", "{"), F.length("entry"))
    capture = F.from_json(
        capture_json, f"url string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
    )
    chunk_id = F.floor(F.col("record.offset") / _CHUNK_BYTES)
    return (
        find_captures(select_columns(urls, "url"), f"{path}/index")
        .select(F.inline(F.array(capture)))
        .repartition(shuffle_partitions(spark), "record.filename", chunk_id)
        .sortWithinPartitions("record")
        .mapInArrow(read_records, from_arrow_schema(_PAGE_SCHEMA))
    )


def _find_revisits(
    pages: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    candidates = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        candidates.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    references = with_group_aggregates(digests, "digest", refers_to=F.max("page_id"))
    return materialize(
        references.where(F.col("page_id") < F.col("refers_to")).drop("digest")
    )


def _write_records(pages: DataFrame, path: str, captured_at: datetime) -> DataFrame:
    folder = resolve_folder(pages.sparkSession, f"{path}/records")
    archive_id = uuid.uuid4()
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        batches = split_batches_by_size(batches, "payload")
        if (first_batch := next(batches, None)) is None:
            return
        with folder.new_file(".warc.gz") as (filename, stream):
            for batch in chain([first_batch], batches):
                captures = batch.to_pylist()
                for page in captures:
                    record = gzip.compress(
                        _serialize_record(page, archive_id, warc_date),
                        _COMPRESSION_LEVEL,
                    )
                    page.update(
                        filename=filename, offset=stream.tell(), length=len(record)
                    )
                    stream.write(record)
                yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)

    return pages.mapInArrow(write_partition, from_arrow_schema(_CAPTURE_SCHEMA))


def _serialize_record(page: Mapping, archive_id: uuid.UUID, warc_date: str) -> bytes:
    def build_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(archive_id, str(page_id)).urn}>"

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{_compute_payload_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        warc_headers["WARC-Refers-To"] = build_record_id(page["refers_to"])
    return _serialize_header("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_page(
    capture: Mapping, read_range: Callable[[str, int, int], bytes]
) -> dict[str, object]:
    warc_headers, payload = _parse_record(read_range(*capture["record"].values()))
    page_id = int(warc_headers["WARC-Page-ID"])
    refers_to = None
    if warc_headers["WARC-Type"] == "revisit":
        original_headers, payload = _parse_record(
            read_range(*capture["original"].values())
        )
        refers_to = int(original_headers["WARC-Page-ID"])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if digest != _compute_payload_digest(payload):
        raise OSError(f"the payload of page {page_id} does not match its digest")
    values = [
        page_id,
        capture["url"],
        payload,
        digest,
        warc_headers["WARC-Type"],
        refers_to,
    ]
    return dict(zip(_PAGE_SCHEMA.names, values))


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and HTTP body."""
    header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
    warc_headers = dict(
        line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
    )
    return (
        warc_headers,
        block[: int(warc_headers["Content-Length"])].partition(b"\r\n\r\n")[2],
    )
