"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

The class-based model (Brown et al., 1992) is trained on the whole corpus and predicts a word in two
steps. A network first predicts its token: the most frequent words have their own, and the rest map
to a token for their *shape* (whether they start with A to Z, and their last two bytes). The word's
probability given that token is then computed exactly from a table of all word counts.

Training is one epoch of local SGD. Documents are hash-partitioned into shards of bounded size. In
each of a few rounds, a subset of shards train network replicas, averaged by tree aggregation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    BATCH_BYTES,
    Batches,
    to_binary_array,
    split_batches_by_size,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
    split_words,
)
from ordermart.llm.corpus import select_document_texts
from ordermart.llm.window_network import (
    VOCAB_SIZE,
    initialize_weights,
    log_probabilities,
    train,
)
from ordermart.operators.joins import lookup_join
from ordermart.scratch import store, working_tables

TOKENS_PER_SHARD = 1_000_000
ROUNDS = 4
# Counts are broadcast for words with a relative frequency of at least 1/N, so for at most N words.
MAX_BROADCAST_WORDS = 2_000_000
# Pseudo-count that makes an unseen word less likely than any observed word with the same token.
UNSEEN_COUNT = 0.5

_WORD_TOKENS = VOCAB_SIZE * 3 // 4
_NUM_WORD_SHAPES = 2 << 16
_AVERAGING_FAN_IN = 64
# Log counts are summed in fixed point so that the result does not depend on shuffle order.
_STEPS_PER_NAT = 1 << 28
_REPLICA_SCHEMA = "shard long, tokens long, weights binary"


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to tokens. ``ids`` holds the token id of each shape, then of each of ``words``.

    For each token, ``counts`` holds its frequency and ``spellings`` its number of distinct words.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray
    spellings: np.ndarray

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Return the token id of each word."""
        indices = pc.coalesce(
            pc.add(pc.index_in(words, self.words), _NUM_WORD_SHAPES),
            _encode_word_shapes(words),
        )
        return self.ids[indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        return (
            self.tokens(words)[is_word],
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        )


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary, the weights of a ``window_network`` and the ``count`` of every ``word``.

    ``word_counts`` grows with the corpus and is stored as a table in the session's shared folder.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    word_counts: DataFrame


def fit_masked_model(
    docs: DataFrame, num_rounds: int = ROUNDS, tokens_per_shard: int = TOKENS_PER_SHARD
) -> MaskedModel:
    """Count all words, then train for one epoch. The result is independent of input partitioning.

    Input rows are handled as in ``score_documents``. A corpus with no words gives an untrained model.
    """
    texts = select_document_texts(docs)
    word_counts = store(_count_words(texts))
    vocabulary = _build_vocabulary(word_counts)
    with working_tables(docs.sparkSession) as materialize:
        num_shards = math.ceil(vocabulary.counts.sum() / tokens_per_shard)
        encoded = materialize(_encode(texts, vocabulary))
        encoded = encoded.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
        )
        weights = initialize_weights(vocabulary.counts)
        for round_index in range(min(num_rounds, num_shards)):
            round_docs = encoded.filter(F.col("shard") % num_rounds == round_index)
            weights = _train_round(
                round_docs, num_shards, weights, damping=10.0**round_index
            )
    return MaskedModel(vocabulary, weights, word_counts)


def score_documents(
    docs: DataFrame, model: MaskedModel, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each document by predicting every word from its left and right context tokens.

    Returns ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` (summed over words, in nats) and
    ``pseudo_perplexity`` (per word; lower is closer to the training corpus). Word counts that are
    not broadcast are joined, so ``max_broadcast_words`` affects performance but not the scores.

    A text that is null or has no words gets 0 tokens, a sum of 0 and a null perplexity. Rows are
    deduplicated by ``doc_id``, and other columns are ignored.
    """
    total_tokens = int(model.vocabulary.counts.sum())
    broadcast_counts = model.word_counts.filter(
        F.col("count") * max_broadcast_words >= total_tokens
    ).toArrow()
    log_count = F.log(F.coalesce("count", F.lit(UNSEEN_COUNT)))
    log_likelihood = (
        F.col("partial_sum") + F.coalesce("steps", F.lit(0)) / _STEPS_PER_NAT
    )
    with working_tables(docs.sparkSession) as materialize:
        texts = select_document_texts(docs)
        partial_scores = materialize(
            _compute_partial_scores(
                texts, model.vocabulary, model.weights, broadcast_counts
            )
        )
        rare_words = partial_scores.select("doc_id", F.explode("pending").alias("word"))
        rare_word_scores = (
            lookup_join(rare_words, model.word_counts, "word")
            .groupBy("doc_id")
            .agg(F.sum(F.rint(log_count * _STEPS_PER_NAT).cast("long")).alias("steps"))
        )
        return store(
            partial_scores.join(rare_word_scores, "doc_id", "left").select(
                "doc_id",
                "n_tokens",
                log_likelihood.alias("pseudo_log_likelihood"),
                F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias(
                    "pseudo_perplexity"
                ),
            )
        )


def _compute_partial_scores(
    texts: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    broadcast_counts: pa.Table,
) -> DataFrame:
    """Score each text, omitting the log counts of non-broadcast words (listed in ``pending``)."""

    def score(batches: Batches) -> Batches:
        log_token_counts = np.log(np.maximum(vocabulary.counts, 1))
        for batch in split_batches_by_size(batches, "text"):
            words, codes, offsets = split_words(batch["text"])
            tokens = vocabulary.tokens(words)
            counts = broadcast_counts["count"].take(
                pc.index_in(words, broadcast_counts["word"])
            )
            emission_log_probs = (
                np.log(counts.fill_null(1).to_numpy()) - log_token_counts[tokens]
            )
            word_log_probs = (
                log_probabilities(weights, tokens[codes], offsets)
                + emission_log_probs[codes]
            )
            is_pending = counts.is_null().to_numpy()[codes]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_tokens": np.diff(offsets),
                    "partial_sum": segment_sums(word_log_probs, offsets),
                    "pending": pa.ListArray.from_arrays(
                        lengths_to_offsets(is_pending)[offsets],
                        words.take(codes[is_pending]),
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, partial_sum double, pending array<string>"
    return texts.mapInArrow(score, schema)


def _encode_word_shapes(words: pa.Array) -> pa.Array:
    """Encode shapes as integers: capitalization, last byte, second-to-last byte (high to low)."""
    data, offsets = flatten_bytes(words)
    data = np.pad(data, (0, 2))
    starts = offsets[:-1]
    ends = offsets[1:]
    first = data[starts]
    last = data[ends - 1].astype(np.int64)
    is_capitalized = (first >= ord("A")) & (first <= ord("Z"))
    return pa.array(
        (is_capitalized * 256 + last) * 256 + data[ends - 2] * (ends - starts > 1)
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", 2 * BATCH_BYTES):
            words = split_words(batch["text"])
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
                counts > 0
            )

    return (
        texts.select("text")
        .mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(word_counts: DataFrame) -> Vocabulary:
    top_words = (
        word_counts.orderBy(F.desc("count"), "word").limit(_WORD_TOKENS).toArrow()
    )
    with_shapes = word_counts.withColumn(
        "shape", F.arrow_udf(_encode_word_shapes, "long")("word")
    )
    shape_counts = (
        with_shapes.groupBy("shape").agg(F.sum("count"), F.count("*")).toArrow()
    )
    return _assign_token_ids(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy(), shape_counts
    )


def _assign_token_ids(
    words: pa.Array, counts: np.ndarray, shape_counts: pa.Table
) -> Vocabulary:
    """Assign ids to ``words`` and the most frequent shapes of other words. The rest map to id 1."""
    shape_totals = np.zeros((_NUM_WORD_SHAPES, 2), np.int64)
    shape_ids, *sums = (column.to_numpy() for column in shape_counts.columns)
    shape_totals[shape_ids] = np.stack(sums, 1)
    word_totals = np.stack([counts, np.ones_like(counts)], 1)
    word_shapes = _encode_word_shapes(words).to_numpy()
    np.subtract.at(shape_totals, word_shapes, word_totals)
    top_shapes = np.argsort(-shape_totals[:, 0], kind="stable")[
        : VOCAB_SIZE - _WORD_TOKENS - 2
    ]
    top_shapes = top_shapes[shape_totals[top_shapes, 0] > 0]

    # Tokens with the same suffix tend to have similar usage, so they share a network grid row.
    indices = np.r_[top_shapes, _NUM_WORD_SHAPES + np.arange(len(words))]
    indices = indices[np.argsort(np.r_[top_shapes, word_shapes], kind="stable")]
    ids = np.ones(_NUM_WORD_SHAPES + len(words), np.uint16)
    ids[indices] = 2 + np.arange(len(indices))
    token_totals = np.zeros((VOCAB_SIZE, 2), np.int64)
    np.add.at(token_totals, ids, np.vstack([shape_totals, word_totals]))
    return Vocabulary(words, ids, *token_totals.T)


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            ids = to_binary_array(*vocabulary.encode(batch["text"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), "ids": ids}
            )

    return texts.mapInArrow(encode, "doc_id long, ids binary")


def _train_round(
    encoded: DataFrame, num_shards: int, weights: np.ndarray, damping: float
) -> np.ndarray:
    """Train one replica per shard and return their average weights, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(shard.sort_by("doc_id")["ids"].combine_chunks())
        ids = data.view(np.uint16)
        trained_weights = train(weights, ids, offsets // ids.itemsize, damping)
        return _build_replica_table(
            shard["shard"][0].as_py(), len(ids), trained_weights
        )

    non_empty_docs = encoded.filter(F.length("ids") > 0)
    replicas = non_empty_docs.groupBy("shard").applyInArrow(
        train_shard, _REPLICA_SCHEMA
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / _AVERAGING_FAN_IN)
        parents = replicas.withColumn(
            "shard", F.floor(F.col("shard") / _AVERAGING_FAN_IN)
        )
        replicas = parents.groupBy("shard").applyInArrow(
            _average_replicas, _REPLICA_SCHEMA
        )
    averaged = replicas.collect()
    return np.frombuffer(averaged[0].weights, np.float32) if averaged else weights


def _average_replicas(replicas: pa.Table) -> pa.Table:
    replicas = replicas.sort_by("weights")
    token_counts = replicas["tokens"].to_numpy()
    weights = [
        np.frombuffer(packed, np.float32) for packed in replicas["weights"].to_pylist()
    ]
    return _build_replica_table(
        replicas["shard"][0].as_py(),
        token_counts.sum(),
        np.average(weights, 0, token_counts),
    )


def _build_replica_table(
    shard_id: int, num_tokens: int, weights: np.ndarray
) -> pa.Table:
    packed = weights.astype(np.float32).tobytes()
    return pa.table({"shard": [shard_id], "tokens": [num_tokens], "weights": [packed]})
