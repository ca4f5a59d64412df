"""Tests for the masked window network and document scoring."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import window_network as network
from ordermart.llm.scoring import fit_masked_model, score_documents
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal

PHRASES = [generate_text(seed, 6) for seed in range(12)]


def make_fluent_text(seed, num_phrases):
    """Generate text from fixed phrases, each followed by a word that is likely to be rare."""
    sampled_phrases = random.Random(seed).choices(PHRASES, k=num_phrases)
    return " ".join(
        map(
            " ".join,
            zip(sampled_phrases, generate_text(seed, num_phrases, "bb").split()),
        )
    )


CORPUS = {n: make_fluent_text(n, 50) for n in range(300)} | EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def weights():
    return network.initialize_weights(np.arange(network.VOCAB_SIZE))


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(documents(spark, CORPUS), tokens_per_shard=20_000)


def middle_token_scores(weights, sequences):
    token_ids = np.array(sequences, np.uint16)
    offsets = np.arange(len(token_ids) + 1) * token_ids.shape[1]
    scores = network.log_probabilities(weights, token_ids.ravel(), offsets)
    return scores.reshape(token_ids.shape)[:, token_ids.shape[1] // 2]


def test_masked_token_probabilities_sum_to_one(weights):
    sequences = [[5, 6, token, 7, 8] for token in range(1, network.VOCAB_SIZE)]
    assert np.exp(middle_token_scores(weights, sequences)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_context_window_is_two_tokens_on_each_side(weights):
    sequences = 9 + 90 * np.eye(8, 7, k=-1, dtype=int)
    baseline_score, *perturbed_scores = middle_token_scores(weights, sequences)
    assert [abs(score - baseline_score) > 1e-5 for score in perturbed_scores] == [
        0,
        1,
        1,
        1,
        1,
        1,
        0,
    ]
    single_token_score = middle_token_scores(weights, [[9]])[0]
    assert middle_token_scores(weights, [[1], [9], [2]])[1] == pytest.approx(
        single_token_score
    )


def test_gradient_matches_finite_differences(weights):
    rng, weights = np.random.default_rng(1), weights.astype(np.float64)
    token_ids = rng.integers(1, 200, 30).astype(np.uint16)
    offsets = np.array([0, 12, 30])
    gradient = network.compute_gradient(weights, *network._pad(token_ids, offsets))
    for name in vars(network._unpack_layers(weights)):
        step = np.zeros_like(weights)
        layer_gradient = getattr(network._unpack_layers(gradient), name)
        getattr(network._unpack_layers(step), name)[:] = (
            0.01 * layer_gradient / np.linalg.norm(layer_gradient)
        )
        scores_plus, scores_minus = (
            network.log_probabilities(weights + delta, token_ids, offsets)
            for delta in (step, -step)
        )
        assert (scores_minus - scores_plus).sum() / 2 == pytest.approx(
            gradient @ step, rel=0.01
        ), name


def test_vocabulary_counts_all_corpus_words(model):
    words = " ".join(filter(None, CORPUS.values())).split()
    assert len(set(words)) > network.VOCAB_SIZE
    assert model.vocabulary.spellings.sum() == len(set(words))
    token_ids, _ = model.vocabulary.encode(pa.array(list(CORPUS.values())))
    assert (
        np.bincount(token_ids, minlength=network.VOCAB_SIZE) == model.vocabulary.counts
    ).all()


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_text(spark, model):
    texts = {n: make_fluent_text(n, 20) for n in range(1_000, 1_050)}
    shuffled = {
        -n: " ".join(random.Random(n).sample(text.split(), 140))
        for n, text in texts.items()
    }
    docs_df = documents(
        spark, texts | shuffled | EDGE_CASE_TEXTS | {1: make_fluent_text(1, 30_000)}
    )
    scores_pdf = score_documents(docs_df, model).toPandas().set_index("doc_id")
    perplexity = scores_pdf.pseudo_perplexity
    assert len(scores_pdf) == 101 + len(EDGE_CASE_TEXTS)
    assert 2 * perplexity[[1, *texts]].max() < perplexity[list(shuffled)].min()
    assert list(scores_pdf.n_tokens[[1, -1, -2, -3, -4, -5]]) == [
        210_000,
        1,
        1,
        0,
        0,
        0,
    ]
    assert (perplexity.isna() == (scores_pdf.n_tokens == 0)).all()
    assert ((scores_pdf.pseudo_log_likelihood < 0) == (scores_pdf.n_tokens > 0)).all()


def test_rare_words_score_higher_than_gibberish_with_same_token_ids(spark, model):
    common_words = set(model.vocabulary.words.to_pylist())
    words = CORPUS[0].split()
    # The corrupted words are synthetic test data.
    gibberish = " ".join(
        word if word in common_words else f"zxq{word[-2:]}" for word in words
    )
    token_ids, _ = model.vocabulary.encode(pa.array([CORPUS[0], gibberish]))
    assert gibberish != CORPUS[0] and np.array_equal(*np.split(token_ids, 2))
    scores_df = score_documents(documents(spark, {1: CORPUS[0], 2: gibberish}), model)
    clean_score, corrupted_score = (
        row.pseudo_log_likelihood for row in sorted(scores_df.collect())
    )
    assert clean_score > corrupted_score + 0.69 * sum(
        word not in common_words for word in words
    )


@pytest.mark.parametrize("max_carried_words", [0, 20_000, 10**9])
def test_word_probability_is_scaled_by_share_of_token_count(
    spark, model, like_a_cluster, max_carried_words
):
    word_counts = Counter(" ".join(filter(None, CORPUS.values())).split())
    rare_words = word_counts.keys() - set(model.vocabulary.words.to_pylist())
    assert len(rare_words) > 1_000
    texts = CORPUS | {999: "Unseen unseen unseen Lone"}
    token_ids, offsets = model.vocabulary.encode(pa.array(list(texts.values())))
    smoothed_counts = [
        word_counts[word] or 0.5
        for text in texts.values()
        for word in (text or "").split()
    ]
    word_shares = smoothed_counts / np.maximum(model.vocabulary.counts[token_ids], 1)
    word_log_probs = network.log_probabilities(
        model.weights, token_ids, offsets
    ) + np.log(word_shares)
    expected = dict(zip(texts, map(sum, np.split(word_log_probs, offsets[1:-1]))))

    rows = score_documents(documents(spark, texts), model, max_carried_words).collect()
    assert {row.doc_id: row.pseudo_log_likelihood for row in rows} == pytest.approx(
        expected
    )


def test_words_sharing_a_token_are_scored_by_frequency(spark):
    common_text = "".join(f"w{n} " for n in range(network.VOCAB_SIZE))
    model = fit_masked_model(
        documents(spark, {1: common_text * 9 + "nation " * 8 + "lemon"})
    )
    scores_df = score_documents(documents(spark, {1: "nation", 2: "lemon"}), model)
    frequent_perplexity, rare_perplexity = (
        row.pseudo_perplexity for row in sorted(scores_df.collect())
    )
    assert rare_perplexity == pytest.approx(8 * frequent_perplexity, rel=1e-5)


def test_partitioning_does_not_change_the_model(spark, model):
    repartitioned_model = fit_masked_model(
        documents(spark, CORPUS).repartition(7), tokens_per_shard=20_000
    )
    assert np.allclose(repartitioned_model.weights, model.weights, atol=1e-5)


def test_empty_input_returns_untrained_model_and_no_scores(spark):
    model = fit_masked_model(documents(spark, {}))
    assert_rows_equal(score_documents(documents(spark, {}), model), [])
    assert (
        score_documents(documents(spark, {1: "new"}), model).first().pseudo_perplexity
        > 1
    )
