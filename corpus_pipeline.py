"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last return documents with the same columns as their input.

Every stage drops rows with a null ``doc_id``, treats rows sharing a ``doc_id`` as one document,
passes extra columns through regardless of name, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.decontamination import remove_contaminated
from ordermart.llm.language import fit_language_identifier, filter_identified_documents
from ordermart.llm.near_duplicates import remove_near_duplicates
from ordermart.llm.packing import pack_pieces
from ordermart.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from ordermart.llm.repeats import remove_repeats
from ordermart.scratch import store, working_tables
from ordermart.sources.dataset import Dataset


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop unidentified documents.

    Null texts and texts with no letters are also dropped. Unlabelled documents can be retained,
    but if no document has a label, no language is learned and all documents are dropped.
    """
    return filter_identified_documents(docs, fit_language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster linked by 80% overlap of five-word shingles.

    Null texts and texts with no words are never treated as duplicates.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in an earlier document.

    Documents emptied by the removal are dropped. Null and empty input texts are unchanged.
    """
    return remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the benchmark table. Keep null and empty texts."""
    return remove_contaminated(docs, Dataset(spark, sf_dir).raw("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning one row per piece with ``ids``, ``sequence_id`` and ``offset``.

    A null or empty text produces one piece containing only the end-of-document token ID.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Dataset(spark, sf_dir).raw("documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(packing_stage(spark, docs, sf_dir))
