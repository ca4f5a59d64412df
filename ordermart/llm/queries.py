"""Queries that run each operator on its table in a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.errors import ConfigError
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.embeddings import cluster_embeddings
from ordermart.llm.language import fit_language_identifier, identify_languages
from ordermart.llm.near_duplicates import cluster_near_duplicates
from ordermart.llm.packing import pack_pieces
from ordermart.llm.repeats import strip_repeated_bytes
from ordermart.llm.scoring import fit_masked_model, score_documents
from ordermart.llm.sharding import assign_shards
from ordermart.llm.tokens import tokenize_pieces
from ordermart.llm.warc import read_pages, write_archive
from ordermart.scratch import output_folder
from ordermart.sources.dataset import Dataset

SHARDS = 8
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its position."""
    dataset = Dataset(spark, data_dir)
    return find_contamination(dataset.raw("documents"), dataset.raw("benchmark"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    return assign_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document repeats earlier ones, and a hash of the remaining bytes."""
    return strip_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document languages, with a third ``held_out`` from training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output``, then read them via the index and return record metadata."""
    pages = Dataset(spark, data_dir).raw("pages")
    archive_dir = output_folder(spark, output)
    write_archive(pages, archive_dir)
    return read_pages(pages, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its sequence position."""
    pieces = build_training_pieces(_read_documents(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and cluster of each embedding."""
    return cluster_embeddings(Dataset(spark, data_dir).raw("embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document, based on two-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir), shingle_words=2)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_file = os.path.join(resolved_dir, TOKENIZER_FILE)
    return tokenize_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).raw("documents")
