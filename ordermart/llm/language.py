"""Language identification by the cross-entropy of a text under each language's character model."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    WORD_BATCH_BYTES,
    Batches,
    split_batches_by_size,
    segment_sums,
    split_words,
)
from ordermart.llm.corpus import select_document_texts, exclude_documents
from ordermart.llm.kneser_ney import CharacterModel, extract_char_ngrams
from ordermart.operators.columns import select_columns
from ordermart.operators.joins import broadcast_if_small
from ordermart.operators.ordering import running_totals
from ordermart.scratch import Materializer, working_tables

UNDETERMINED = "und"

ORDER = 4
SAMPLE_BYTES = 8 << 20
REJECT_RATE = 0.005
MAX_LANGUAGES = 1_000
CALIBRATE_EVERY = 5
# At this text length, sampling noise affects cross-entropy as much as topic and style do.
_STABLE_SYMBOL_COUNT = 500
# Minimum rejection threshold, in median absolute deviations (about five standard deviations).
_MIN_REJECT_THRESHOLD = 7.5
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits_per_symbol double, n_symbols long"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and median bits per symbol, with a shared rejection threshold."""

    order: int
    models: dict[str, CharacterModel]
    typical_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = float("inf")


def fit_language_identifier(
    labelled: DataFrame,
    order: int = ORDER,
    sample_bytes: int = SAMPLE_BYTES,
    reject_rate: float = REJECT_RATE,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``. No other column is read.

    For each language, distinct whole texts are sampled in hash order until they reach
    ``sample_bytes``, which bounds the model size. Every fifth text is held out to calibrate the
    rejection threshold, so that at most about ``reject_rate`` of such texts are rejected.

    Rows with no label or no letters are skipped, and texts are deduplicated. A language with fewer
    than five texts is not calibrated, and its predictions are never rejected.
    """
    with working_tables(labelled.sparkSession) as materialize:
        sample = _sample_per_language(labelled, sample_bytes, materialize)
        models = _fit_models(sample.filter(~F.col("calibrates")), order)
        identifier = LanguageIdentifier(order, models)
        holdout = sample.filter("calibrates").select(
            F.col("hash").alias("doc_id"), "text"
        )
        return _calibrate_reject_threshold(
            identifier, materialize(_predict(holdout, identifier)), reject_rate
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each document's language from its full text, without shuffling the texts.

    Returns ``doc_id``, ``lang_pred`` (the language with the lowest ``bits_per_symbol``, with ties
    broken by name), ``score`` (confidence relative to other languages, from 0 to 1), ``n_symbols``
    and ``rejected`` (the text is an outlier even for the predicted language).

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as is every
    text if the identifier has no models. Rows are deduplicated with ``deduplicate_by_key``, and
    other columns are ignored.
    """
    is_outlier = F.coalesce(
        _normalized_excess_bits(identifier) > identifier.max_excess, F.lit(False)
    )
    predictions = _predict(select_document_texts(docs), identifier)
    return predictions.withColumn(
        "rejected", F.col("bits_per_symbol").isNull() | is_outlier
    )


def filter_identified_documents(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Drop the documents that ``identify_languages`` rejects, preserving all columns."""
    return exclude_documents(
        docs, identify_languages(docs, identifier).filter("rejected")
    )


def _sample_per_language(
    labelled: DataFrame, sample_bytes: int, materialize: Materializer
) -> DataFrame:
    keys = ["lang", "hash"]
    texts = (
        select_columns(labelled, ["lang", "text"])
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("hash"))
    )
    sizes = materialize(
        texts.groupBy(*keys).agg(F.max(F.octet_length("text")).alias("size"))
    )
    if sizes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    sampled_keys = materialize(
        running_totals(
            sizes, ["lang"], ["hash"], {"number": F.lit(1), "so_far": F.col("size")}
        )
        .filter(F.col("so_far") - F.col("size") < sample_bytes)
        .select(*keys, (F.col("number") % CALIBRATE_EVERY == 0).alias("calibrates"))
    )
    return materialize(
        texts.join(broadcast_if_small(sampled_keys), keys).dropDuplicates(keys)
    )


def _fit_models(sample: DataFrame, order: int) -> dict[str, CharacterModel]:
    def count_ngrams(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", WORD_BATCH_BYTES):
            for language in pc.unique(batch["lang"]):
                words = split_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                word_ngrams = extract_char_ngrams(words.vocabulary, order)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                counts = np.bincount(
                    word_ngrams.codes,
                    np.repeat(word_counts, np.diff(word_ngrams.offsets)),
                )
                ngrams = pa.array(
                    [ngram.tobytes() for ngram in word_ngrams.grams], pa.binary()
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams,
                    counts.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

    ngram_counts = (
        sample.mapInArrow(count_ngrams, "lang string, gram binary, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    models = {}
    for language in sorted(pc.unique(ngram_counts["lang"]).to_pylist()):
        language_rows = ngram_counts.filter(pc.equal(ngram_counts["lang"], language))
        ngrams = np.frombuffer(
            b"".join(language_rows["gram"].to_pylist()), np.uint32
        ).reshape(-1, order)
        models[language] = CharacterModel.fit(ngrams, language_rows["count"].to_numpy())
    return models


def _calibrate_reject_threshold(
    identifier: LanguageIdentifier, predictions: DataFrame, reject_rate: float
) -> LanguageIdentifier:
    predictions = predictions.filter(F.col("bits_per_symbol").isNotNull())
    median_bits = dict(
        predictions.groupBy("lang_pred").agg(F.median("bits_per_symbol")).collect()
    )
    if not median_bits:
        return identifier
    identifier = replace(identifier, typical_bits=median_bits)
    excess = _normalized_excess_bits(identifier)
    threshold = F.greatest(
        F.percentile(excess, 1 - reject_rate),
        _MIN_REJECT_THRESHOLD * F.median(F.abs(excess)),
    )
    # A threshold of 0 means there were too few texts to estimate dispersion, so disable it.
    return replace(
        identifier, max_excess=predictions.agg(threshold).first()[0] or float("inf")
    )


def _normalized_excess_bits(identifier: LanguageIdentifier) -> Column:
    """Return bits per symbol above the median, scaled to equalize variance across text lengths."""
    entries = [
        F.lit(value) for entry in identifier.typical_bits.items() for value in entry
    ]
    median_bits = F.create_map(*entries).cast("map<string, double>")[F.col("lang_pred")]
    scale = F.sqrt(F.try_divide(F.lit(1), "n_symbols") + 1 / _STABLE_SYMBOL_COUNT)
    return (F.col("bits_per_symbol") - median_bits) / scale


def _predict(texts: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", WORD_BATCH_BYTES):
            columns = _score_languages(batch["text"], identifier)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].cast(pa.int64()), **columns}
            )

    return texts.mapInArrow(predict_batches, _PREDICTION_SCHEMA)


def _score_languages(
    texts: pa.Array, identifier: LanguageIdentifier
) -> dict[str, pa.Array]:
    words = split_words(texts)
    word_ngrams = extract_char_ngrams(words.vocabulary, identifier.order)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[words.codes], words.offsets)

    n_symbols = sum_per_text(np.diff(word_ngrams.offsets))
    bits = np.zeros((max(len(identifier.models), 1), len(texts)))
    for row, model in zip(bits, identifier.models.values()):
        row[:] = sum_per_text(
            segment_sums(
                model.bits(word_ngrams.grams)[word_ngrams.codes], word_ngrams.offsets
            )
        )
    bits /= np.maximum(n_symbols, 1)

    is_scorable = (sum_per_text(word_ngrams.letters) > 0) & bool(identifier.models)
    min_bits = bits.min(axis=0)
    # Symbols are strongly correlated, so scale the evidence by the square root of their count.
    score = 1 / np.exp2((min_bits - bits) * np.sqrt(n_symbols)).sum(axis=0)
    labels = pa.array([UNDETERMINED, *identifier.models])
    return {
        "lang_pred": labels.take(np.where(is_scorable, bits.argmin(axis=0) + 1, 0)),
        "score": pa.array(score * is_scorable),
        "bits_per_symbol": pa.array(min_bits, mask=~is_scorable),
        "n_symbols": pa.array(n_symbols.astype(np.int64)),
    }
