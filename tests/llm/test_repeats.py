"""Tests for deep-shallow suffix sorting and repeated passage removal."""

import os
import random
import re

import numpy as np
import pytest

from ordermart.llm import repeats
from ordermart.llm.corpus import select_document_texts
from ordermart.llm.deep_shallow import sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    create_dirty_df,
)
from tests.support import assert_rows_equal

PASSAGE = generate_text(1, 40, "cc")


def make_corpus():
    rng = random.Random(4)
    long_text = generate_text(2, 12_000)
    short_text = generate_text(3, 20)
    texts = {
        1: long_text,
        2: replace_words(long_text, range(0, 12_000, 11), "e"),
        3: long_text,
    }
    texts |= {
        4: short_text[:30],
        5: short_text[30:],
        6: short_text,
        7: f"#{short_text[:49]}#",
        8: f"%{short_text[:50]}%",
    }
    texts |= {
        9: "a" * 400,
        10: "ab" * 99 + "a" * 50,
        11: "\x00" * 60,
        12: "\x00" * 49 + "ab" * 25,
    }
    texts |= {
        13: generate_text(13, 30) * 3,
        14: ("zxy" * 17)[:50],
        15: "a" * 300_000 + "xyz" * 99,
    }
    texts |= {60 + n: generate_text(n, 9)[: 3 + 4 * n] * 9 for n in range(12)}
    texts |= {80 + n: (generate_text(n, 9)[: 3 + 4 * n] * 20)[n:] for n in range(12)}
    texts |= {n: "".join(rng.choices("xy", [30, 1], k=200)) for n in range(20, 60)}
    texts |= {
        n: f"{generate_text(n, 3)}{PASSAGE[: rng.randrange(40, 99)]}{n}"
        for n in range(100, 900)
    }
    return texts | EDGE_CASE_TEXTS


def brute_force_spans(texts, min_bytes):
    """Return the byte spans in each text that repeat content from an earlier document."""
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        seen.update(windows)
    return spans


@pytest.mark.parametrize("weights", [(1, 1, 1), (200, 1, 1)])
def test_sort_suffixes_returns_order_and_common_prefix_lengths(weights):
    data = bytes(random.Random(5).choices(b"\x00a\xff", weights, k=2_000))
    suffixes = [data[offset : offset + 61] for offset in range(len(data) - 60)]
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(b"".join(suffixes), np.uint8).reshape(-1, 61)
    )
    expected = sorted(suffixes)
    assert [suffixes[index] for index in order] == expected
    assert list(lcp_lengths) == [
        0,
        *map(len, map(os.path.commonprefix, zip(expected, expected[1:]))),
    ]


def test_strip_repeated_bytes_matches_brute_force(spark):
    texts, expected = make_corpus(), []
    for doc_id, spans in brute_force_spans(texts, 50).items():
        data, boundaries = (texts[doc_id] or "").encode(), [0, *sum(spans, ()), None]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append((doc_id, len(data), retained_bytes))
    assert_rows_equal(
        repeats.strip_repeated_bytes(documents(spark, texts)).drop("spans"), expected
    )


@pytest.mark.parametrize(("min_bytes", "passes"), [(50, 3), (16, 1)])
def test_skewed_buckets_are_redistributed_without_losing_spans(
    spark, min_bytes, passes
):
    texts = {doc_id: text for doc_id, text in make_corpus().items() if doc_id > 3}
    docs_df = documents(spark, texts)
    assert repeats._plan_buckets(
        select_document_texts(docs_df), min_bytes, 200, passes
    ).crowded.size
    rows = repeats.find_repeated_spans(docs_df, min_bytes, 200, passes).collect()
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_spans(texts, min_bytes).items()
        if spans
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in rows} == expected


def test_remove_repeats_strips_whole_characters_and_drops_emptied_documents(spark):
    # The accented characters in the first two texts have the same leading UTF-8 byte.
    texts = [f"{PASSAGE}é", f"new {PASSAGE}è!", PASSAGE, None, ""]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    docs_df = create_dirty_df(spark, rows, "doc_id int, text string, n_chars int")
    deduplicated_df = repeats.remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(0, texts[0], -1), (1, "new !", 5), (3, None, -1), (4, "", -1)]
    assert sorted(row[:3] for row in deduplicated_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(repeats.strip_repeated_bytes(documents(spark, {})), [])
