"""Tests that Python workers use little memory outside the executor's JVM heap."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ordermart.llm import arrays, repeats, tokens
from ordermart.llm.packing import pack_pieces

# Defined at module level because a memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_packing_limits_arrow_batch_size(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["id"], "sent": [batch.nbytes] * len(batch)}
            )

    texts = spark.range(0, 200, 1, 1).withColumn(
        "text", F.repeat(F.lit("word "), 20_000)
    )
    pieces = texts.mapInArrow(measure_batch_sizes, "doc_id long, sent long")
    packed = pack_pieces(
        pieces.withColumns({"piece": F.lit(0), "length": F.lit(1)}), 8
    ).collect()
    assert len(packed) == 200
    assert max(row.sent for row in packed) < 2 * arrays.BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_caching_a_new_word_does_not_copy_existing_entries():
    words = [f"{i:040}" for i in range(100_000)]
    tokenizer = Tokenizer(models.WordLevel({word: int(word) for word in words}))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = tokens._WordEncoder(tokenizer)
    assert encoder.encode(pa.array(words[1:]))[0].tolist() == list(range(1, 100_000))

    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        for _ in range(2):
            token_ids, offsets = encoder.encode(
                pa.array([f"{words[-1]} {words[0]}", "", words[7]])
            )
            assert (token_ids.tolist(), offsets.tolist()) == (
                [99_999, 0, 7],
                [0, 2, 2, 3],
            )
    finally:
        pa.set_memory_pool(original_pool)
    assert 0 < COUNTING_POOL.max_memory() < sum(map(len, words)) / 4


def test_removes_spans_in_batches_and_releases_memory(monkeypatch):
    release_calls = []
    monkeypatch.setattr(
        arrays, "_return_freed_memory", lambda: release_calls.append(True)
    )
    remaining_text = "b" * (arrays.BATCH_BYTES // 2 - 1)
    texts = pa.array([f"a{remaining_text}"] * 6)
    spans = pa.array([[{"start": 0, "end": 1}]] * 6)
    output_batches = [
        batch.to_pylist()
        for batch in repeats._remove_spans_as_text(iter([(texts, spans)]))
    ]
    assert output_batches == [[remaining_text] * 2] * 3
    assert release_calls == [True]


def test_sorting_a_full_bucket_has_bounded_peak_memory():
    # Synthetic text of random letters. The second document duplicates a substring of the first.
    text = (
        np.random.default_rng(0)
        .integers(97, 123, 1_800_000, np.uint8)
        .tobytes()
        .decode()
    )
    docs = pa.record_batch({"doc_id": [1, 2], "text": [text, f"#{text[500:9_500]}#"]})
    fragment_batches = list(
        repeats._FragmentPartitioner(50, 1, 1, np.zeros(0), 0).parcels(0, iter([docs]))
    )
    tracemalloc.start()
    try:
        spans = np.concatenate(
            list(repeats._find_repeats_in_bucket(iter(fragment_batches), 50, 200_000))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    covered_offsets = {
        (doc_id, offset)
        for doc_id, start, end in spans.tolist()
        for offset in range(start, end)
    }
    assert covered_offsets == {(2, offset) for offset in range(1, 9_001)}
    assert peak_bytes < 25 * len(text)
