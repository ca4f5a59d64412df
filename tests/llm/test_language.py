"""Tests for Kneser-Ney character models and language identification."""

import math
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.kneser_ney import CharacterModel, extract_char_ngrams
from ordermart.llm.language import (
    fit_language_identifier,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    create_dirty_df,
)
from tests.support import assert_rows_equal

LABELLED_COLUMNS = "doc_id long, text string, lang string"


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def encode_ngrams(ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


@pytest.fixture(scope="module")
def counts():
    padded_words = (f"  {word} " for word in generate_text(1, 40, "bb").split())
    return Counter(
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(n, 5 + n % 80, lang), lang)
        for lang in SYLLABLES
        for n in range(200)
    ]
    rows += [(0, None, "no text"), (0, "123", "no letter"), (0, "unlabelled", None)]
    return fit_language_identifier(create_dirty_df(spark, rows, LABELLED_COLUMNS))


def test_char_ngrams_are_lowercased_and_padded_at_word_boundaries():
    extracted = extract_char_ngrams(pa.array(["Éa,--b", "42", "", "c"]), 3)
    ngrams = ["".join(map(chr, ngram)) for ngram in extracted.grams[extracted.codes]]
    assert ngrams == ["  é", " éa", "éa ", "  b", " b ", "  c", " c "]
    assert (list(extracted.offsets), list(extracted.letters)) == (
        [0, 5, 5, 5, 7],
        [3, 0, 0, 1],
    )


def test_probabilities_match_the_recursive_definition(counts):
    model = CharacterModel.fit(encode_ngrams(counts), np.array(list(counts.values())))
    ngrams = [*counts, "sc?", "?ch", "???", " sz"]
    expected = [-math.log2(reference_probability(counts, ngram)) for ngram in ngrams]
    assert list(model.bits(encode_ngrams(ngrams))) == pytest.approx(expected)


@pytest.mark.parametrize("context", ["sc", "?e"])
def test_probabilities_sum_to_one(counts, context):
    model = CharacterModel.fit(encode_ngrams(counts), np.array(list(counts.values())))
    ngrams = np.repeat(encode_ngrams([context + " "]), sys.maxunicode + 1, axis=0)
    ngrams[:, -1] = np.arange(len(ngrams))
    assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1)


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    assert list(identifier.models) == list(SYLLABLES)
    languages = {n: list(SYLLABLES)[n % 3] for n in range(1_000, 1_300)}
    texts = {
        n: generate_text(n, 3 + n % 100, language) for n, language in languages.items()
    }
    languages[1], texts[1] = (
        "cc",
        f"{generate_text(1, 5_000, 'aa')} {generate_text(1, 100_000, 'cc')}",
    )
    unknown_language_texts = {2: "это совсем другой язык", 3: "xwq zzgh vvvj qqxw hjkl"}
    docs = documents(spark, texts | unknown_language_texts | EDGE_CASE_TEXTS)
    predictions = identify_languages(docs, identifier).toPandas().set_index("doc_id")

    assert sorted(predictions.index) == sorted(
        texts | unknown_language_texts | EDGE_CASE_TEXTS
    )
    assert dict(predictions.lang_pred[list(languages)]) == languages
    assert predictions.rejected[list(languages)].mean() <= 0.01
    assert predictions.rejected[list(unknown_language_texts)].all()
    assert predictions.score.between(0, 1).all()
    for doc_id in (-5, -4, -3):
        assert list(predictions.loc[doc_id, ["lang_pred", "score", "rejected"]]) == [
            "und",
            0,
            True,
        ]

    identified_docs = filter_identified_documents(docs, identifier)
    assert identified_docs.columns == docs.columns
    assert sorted(row[0] for row in identified_docs.collect()) == sorted(
        predictions.index[~predictions.rejected]
    )


def test_limits_training_sample_and_breaks_ties_alphabetically(spark):
    rows = [
        (0, letter * 10, lang) for lang in ("second", "first") for letter in "abcdefgh"
    ]
    identifier = fit_language_identifier(
        create_dirty_df(spark, rows, LABELLED_COLUMNS), sample_bytes=25
    )
    unigrams, _ = identifier.models["first"].levels[0]
    assert len(unigrams.hashes) == 4, "three letters and the boundary"
    result = identify_languages(documents(spark, {1: "abc"}), identifier)
    assert_rows_equal(
        result.select("lang_pred", "score", "rejected"), [("first", 0.5, False)]
    )


def test_language_is_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(create_dirty_df(spark, [], LABELLED_COLUMNS))
    result = identify_languages(documents(spark, {1: "word"}), identifier)
    assert_rows_equal(result, [(1, "und", 0.0, None, 5, True)])
    assert_rows_equal(identify_languages(documents(spark, {}), identifier), [])
