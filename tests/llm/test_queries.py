"""Tests for the LLM operators on the sample tables and for the end-to-end pipeline."""

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.definitions import sql_definition
from ordermart.llm import queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    create_dirty_df,
)
from tests.support import assert_tables_equal, to_sorted_rows, run_sql

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(-1, 30, "bb")
PASSAGE = generate_text(-2, 60, "bb")
CLEAN_TEXTS = {
    n: generate_text(n, 150, "bb" if n % 2 else "cc") for n in range(10, 110)
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passages,
        queries.archived_pages,
        queries.near_duplicate_embeddings,
        queries.near_duplicate_documents,
    ],
)
def test_exact_queries_match_sql_definitions(spark, sample, job):
    assert_tables_equal(job(spark, sample), run_sql(sql_definition(job), sample))


def test_language_id_is_accurate_on_held_out_documents(spark, sample):
    labels = dict(to_sorted_rows(run_sql("SELECT doc_id, lang FROM documents", sample)))
    rows = queries.document_languages(spark, sample).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )
    assert np.mean([row.rejected for row in rows]) <= 0.03


def test_detects_documents_containing_benchmark_items(spark, sample):
    def load_normalized_texts(table_name, id_column):
        rows = to_sorted_rows(
            run_sql(f"SELECT {id_column}, text FROM {table_name}", sample)
        )
        return [
            (row_id, re.sub(r"[\W_]+", " ", f" {text} ").lower())
            for row_id, text in rows
        ]

    items = load_normalized_texts("benchmark", "item_id")
    texts = load_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    matches_df = queries.contaminated_documents(spark, sample).where("similarity = 1")
    assert expected and set(
        to_sorted_rows(matches_df.select("doc_id", "item_id"))
    ) == set(expected)


def test_pipeline_removes_injected_bad_content_and_packs_the_rest(
    spark, folder, tokenizer_file
):
    injected_texts = {
        201: "12 345 -- 678",
        203: CLEAN_TEXTS[11],
        205: replace_words(CLEAN_TEXTS[13], [70], "keit"),
        207: f"{generate_text(207, 99, 'bb')} {PASSAGE}",
        209: f"{PASSAGE}\n{generate_text(209, 99, 'bb')}",
        211: f"{generate_text(211, 99, 'bb')} {ITEM}",
        213: generate_text(213, 9_000, "bb"),
    }
    rows = [
        (n, text, "bb" if n % 2 else "cc", "s", 0)
        for n, text in (CLEAN_TEXTS | injected_texts).items()
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    pieces_pdf = corpus_pipeline.run(spark, folder).toPandas().sort_values("piece")

    expected_texts = CLEAN_TEXTS | {
        207: injected_texts[207],
        209: injected_texts[209].removeprefix(PASSAGE),
        213: injected_texts[213],
    }
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_ids = {
        n: list(np.frombuffer(b"".join(group.ids), "<u4"))
        for n, group in pieces_pdf.groupby("doc_id")
    }
    assert token_ids == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected_texts.items()
    }
    assert pieces_pdf.groupby("sequence_id").length.sum().max() == 4096


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_dirty_and_empty_input(
    spark, folder, tokenizer_file, name, stage
):
    rows = [(1, generate_text(1, 20_000), "aa", "s", 5)]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    docs_df = create_dirty_df(spark, rows, COLUMNS)
    result_df = stage(spark, docs_df, folder)
    if name == "language_id":
        rows = [row for row in rows if row[0] in (1, -1, -2)]
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {row[0] for row in rows}
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(tuple(row)[:5] for row in result_df.collect()) == sorted(rows)
    assert stage(spark, create_dirty_df(spark, [], COLUMNS), folder).isEmpty()
