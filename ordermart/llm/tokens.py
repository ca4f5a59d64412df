"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermart.llm.arrays import (
    WORD_BATCH_BYTES,
    Batches,
    to_binary_array,
    split_batches_by_size,
    enumerate_segments,
    lengths_to_offsets,
    split_words,
)
from ordermart.llm.corpus import select_document_texts

ID_TYPE = np.dtype("<u4")
# Each cached word takes about 30 bytes.
MAX_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CHUNK = 1 << 16
_WORDS_PER_CALL = 256
_BYTES_PER_CALL = 1 << 18


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library, needed only on the driver.
    If the tokenizer splits on whitespace and discards it, set ``by_word``: each worker then caches
    token ids per word, which gives the same ids several times faster.

    A null or empty text produces only ``eos_id``. Rows are deduplicated by ``doc_id``, and other
    columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Batches) -> Batches:
        # Python workers cache broadcast values, so an encoder stored there is reused across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _create_encoder(
                broadcast.value["definition"], by_word
            )
        encoder = broadcast.value["encoder"]
        for batch in split_batches_by_size(batches, "text", encoder.batch_bytes):
            ids, offsets = encoder.encode(batch["text"])
            yield _split_into_pieces(batch["doc_id"], ids, offsets, max_tokens, eos_id)

    return select_document_texts(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _create_encoder(definition: str, by_word: bool) -> "_WordEncoder | _TextEncoder":
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if by_word else _TextEncoder(tokenizer)


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    eos_id: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], eos_id)
    token_counts = np.diff(offsets) + 1
    doc_indices, piece_indices = enumerate_segments(-(-token_counts // max_tokens))
    starts = piece_indices * max_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.cast(pa.int64()).take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(ids_with_eos, lengths_to_offsets(lengths)),
        }
    )


class _TextEncoder:
    """Encodes full texts directly with the tokenizer."""

    batch_bytes = _BYTES_PER_CALL

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


class _WordEncoder:
    """Caches token ids per word, and clears the cache when it exceeds its size limit.

    The cache is stored in chunks so that adding words does not copy all existing entries.
    """

    batch_bytes = WORD_BATCH_BYTES

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        max_token_id = max(tokenizer.get_vocab().values(), default=0)
        self._id_type = pa.from_numpy_dtype(np.min_scalar_type(max_token_id))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts)
        ids = self._ids_of(words.vocabulary.cast(pa.string())).take(words.codes)
        return (
            ids.flatten().to_numpy().astype(ID_TYPE),
            ids.offsets.to_numpy()[words.offsets],
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        # Build the hash table on the batch vocabulary, which is much smaller than the cache.
        vocab_indices = pc.index_in(self._words, vocabulary)
        cached_ids = self._ids.filter(vocab_indices.is_valid())
        lookup_indices = np.full(len(vocabulary), -1)
        lookup_indices[vocab_indices.drop_null().to_numpy()] = np.arange(
            len(cached_ids)
        )
        cache_misses = np.flatnonzero(lookup_indices < 0)
        lookup_indices[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(vocabulary.take(cache_misses))]
        )
        return ids.take(lookup_indices).cast(pa.large_list(self._id_type))

    def _forget(self) -> None:
        self._words = pa.chunked_array([[]], pa.string())
        self._ids = pa.chunked_array([[]], pa.list_(self._id_type))

    def _learn(self, words: pa.Array) -> pa.Array:
        id_batches = [pa.array([], self._ids.type)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoding = self._tokenizer.encode(
                " ".join(word_batch), add_special_tokens=False
            )
            word_starts = lengths_to_offsets([len(word) + 1 for word in word_batch])
            offsets = np.searchsorted(
                [begin for begin, _ in encoding.offsets], word_starts
            )
            ids = pa.array(encoding.ids, self._id_type)
            id_batches.append(pa.ListArray.from_arrays(offsets.astype(np.int32), ids))
        ids = pa.concat_arrays(id_batches)
        self._words, self._ids = _append_to_chunked_array(
            self._words, words
        ), _append_to_chunked_array(self._ids, ids)
        return ids


def _append_to_chunked_array(
    values: pa.ChunkedArray, new_values: pa.Array
) -> pa.ChunkedArray:
    """Append ``new_values`` to the last chunk, or as a new chunk if the last one is full."""
    *full_chunks, last_chunk = values.chunks
    tail_chunks = (
        [pa.concat_arrays([last_chunk, new_values])]
        if len(last_chunk) < _WORDS_PER_CHUNK
        else [last_chunk, new_values]
    )
    return pa.chunked_array([*full_chunks, *tail_chunks])
