"""Shared helpers for operators on tables of documents, pages and vectors."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.arrays import BATCH_BYTES
from ordermart.operators.columns import require_columns, select_columns
from ordermart.operators.joins import broadcast_if_small
from ordermart.scratch import store
from ordermart.session import session_defaults

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python workers to about ``BATCH_BYTES`` of whole rows.

    The default batch is 10,000 documents, of which an executor holds several off-heap copies: the
    Arrow vectors, the IPC message and the worker's copy.
    """
    return session_defaults(spark, _ARROW_BATCH_CONF)


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``order_col`` per key.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(F.col(key_col).isNotNull())
    if df.groupBy(key_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    row = F.struct(*df.columns)
    max_row = F.max_by(row, F.struct(order_col, F.to_json(row)))
    return df.groupBy(key_col).agg(max_row.alias("chosen")).select("chosen.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicate by id and fill null text with an empty string."""
    return deduplicate_by_key(
        select_columns(docs, ["doc_id", "text"]), "doc_id", "text"
    ).fillna("")


def transform_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with extra columns temporarily renamed to avoid name collisions.

    The result has the same columns as ``docs``, in the same order.
    """
    known_columns = [*require_columns(docs, ["doc_id", "text"]), "n_chars"]
    aliases = [
        (
            name
            if name in known_columns and docs.columns.index(name) == position
            else f"_extra_{position}"
        )
        for position, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and drop those whose id is in ``excluded``."""
    with limit_arrow_batch_size(docs.sparkSession):
        excluded_ids = broadcast_if_small(store(excluded.select("doc_id")))
    return transform_documents(
        docs,
        lambda df: deduplicate_by_key(df, "doc_id", "text").join(
            excluded_ids, "doc_id", "left_anti"
        ),
    )
