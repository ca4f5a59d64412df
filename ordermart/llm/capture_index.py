"""A two-level index from URLs to their captures, in the style of ZipNum.

Index lines (``<key> <entry>``) are sorted and written as gzip blocks. A sparse directory has one
line per block, with its first and last key. A lookup binary-searches the directory, range-reads the
blocks that may contain its key, and binary-searches their lines.

Keys are range-partitioned, and each task writes one *part* with its own directory. The ``parts``
table lists them, so a reader only holds a few directories in memory at a time.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import Batches
from ordermart.llm.task_files import resolve_folder
from ordermart.session import shuffle_partitions

LINES_PER_BLOCK = 256

_ROWS_PER_BATCH = 10_000
# The groups are host, port, path and query. Scheme, user and fragment are skipped.
_URL_PATTERN = r"^(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"


def to_surt_key(url: Column) -> Column:
    """Convert a URL to a SURT key, reversing the host so that a site's pages sort together.

    ``http://www.Example.com:80/a?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. A null URL is
    treated as empty, and an invalid URL still gets a key.
    """
    url = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        F.array_join(F.reverse(labels), ","),
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


def write_index(
    captures: DataFrame, path: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index each capture's ``entry`` (a single line of text) by the SURT key of its ``url``."""
    folder = resolve_folder(captures.sparkSession, path)

    def write_partition(batches: Batches) -> Batches:
        blocks = _iter_chunks(
            (line for (line,) in _iter_rows(batches)), lines_per_block
        )
        if not (first_block := next(blocks, None)):
            return
        directory = []
        with folder.new_file(".cdxj.gz") as (blocks_file, stream):
            for block in chain([first_block], blocks):
                compressed = gzip.compress(
                    b"\n".join([*block, b""]), compresslevel=6, mtime=0
                )
                keys = (line.partition(b" ")[0] for line in (block[0], block[-1]))
                directory.append((*keys, stream.tell(), len(compressed)))
                stream.write(compressed)
        with folder.new_file(".idx") as (directory_file, stream):
            size = stream.write(
                b"".join(b"%s %s %d %d\n" % entry for entry in directory)
            )
        first_key = directory[0][0]
        last_key = directory[-1][1]
        yield from _iter_batches(
            [(first_key, last_key, blocks_file, directory_file, size)]
        )

    line = F.concat_ws(" ", to_surt_key(F.col("url")), "entry").cast("binary")
    partitioned = captures.select(line.alias("line")).repartitionByRange("line")
    partitioned.sortWithinPartitions("line").mapInArrow(
        write_partition,
        "first_key binary, last_key binary, blocks string, directory string, size long",
    ).write.parquet(f"{path}/parts")


def find_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return the ``entry`` of every capture whose key matches an input ``url``, once per capture.

    Work is partitioned by block, so a URL may have any number of captures.
    """
    spark = urls.sparkSession
    folder = resolve_folder(spark, path)
    # One row for each task that wrote the index.
    parts = sorted(
        _iter_rows(spark.read.parquet(f"{path}/parts").toArrow().to_batches())
    )

    def search_directories(batches: Batches) -> Batches:
        read_range = folder.range_reader()
        load_directory = lru_cache(4)(
            lambda *args: [x.split(b" ") for x in read_range(*args).splitlines()]
        )
        return _iter_batches(
            (blocks_file, int(offset), int(length), key)
            for (key,) in _iter_rows(batches)
            for _, _, blocks_file, directory_file, size in _find_covering_ranges(
                parts, key
            )
            for _, _, offset, length in _find_covering_ranges(
                load_directory(directory_file, 0, size), key
            )
        )

    def search_blocks(batches: Batches) -> Iterator[tuple[str]]:
        read_range = folder.range_reader()
        for block, lookups in groupby(_iter_rows(batches), itemgetter(0, 1, 2)):
            lines = gzip.decompress(read_range(*block)).splitlines()
            for *_, key in lookups:
                # A space sorts before every character of a key, and "!" comes right after it.
                for line in lines[
                    bisect_left(lines, key + b" ") : bisect_left(lines, key + b"!")
                ]:
                    yield (line[len(key) + 1 :].decode(),)

    return (
        urls.select(to_surt_key(F.col("url")).cast("binary").alias("key"))
        .distinct()
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            search_directories, "file string, offset long, length long, key binary"
        )
        .repartition(shuffle_partitions(spark), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda batches: _iter_batches(search_blocks(batches)), "entry string"
        )
    )


def _find_covering_ranges(ranges: Sequence[Sequence], key: bytes) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that cover ``key``."""
    start = bisect_left(ranges, key, key=itemgetter(1))
    return ranges[start : bisect_right(ranges, key, key=itemgetter(0))]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_batches(rows: Iterable[tuple]) -> Batches:
    for chunk in _iter_chunks(rows, _ROWS_PER_BATCH):
        yield pa.record_batch({str(i): values for i, values in enumerate(zip(*chunk))})


def _iter_chunks(values: Iterable, size: int) -> Iterator[list]:
    values = iter(values)
    return iter(lambda: list(islice(values, size)), [])
