"""Test the queries on the sample corpus and the pipeline on synthetic documents."""

import zlib
from statistics import fmean

import pytest

import corpus_pipeline
from duewatch.llm import queries
from duewatch.llm.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    run_reference_query,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    column,
    read_input,
    sample_data_dir,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize(
    "name", ["exact_copy_groups", "repeated_word_windows", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample_data_dir("sf0.001")),
        run_reference_query(sample_data_dir("sf0.001"), name),
    )


def test_language_accuracy_on_holdout(spark, sample_dir):
    predictions = index_by_key(queries.document_languages(spark, sample_dir), "doc_id")
    languages = column(read_input(sample_dir, "documents"), "doc_id", "lang")
    assert all(
        predictions[doc_id]["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in languages
    )
    assert (
        fmean(
            row["lang_pred"] == languages[doc_id]
            for doc_id, row in predictions.items()
            if row["held_out"]
        )
        > 0.98
    )


def test_quality_accuracy_on_holdout(spark, sample_dir):
    predictions = column(
        queries.document_quality(spark, sample_dir).where("held_out"),
        "doc_id",
        "predicted",
    )
    labels = column(read_input(sample_dir, "labels"), "doc_id", "quality")
    assert (
        fmean(
            predictions[doc_id] == labels[doc_id]
            for doc_id in predictions.keys() & labels.keys()
        )
        > 0.95
    )


def _write_corpus(spark, data_dir, rows):
    make_documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_documents(
        spark, [(1, generate_text(999, 30))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_document(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200, language), language)
        for doc_id, language in enumerate(["aa", "bb"] * 20, 10)
    ]
    bad_rows = [
        (1, "12 34", "aa"),
        (2, clean_rows[0][1].title().replace("É", "é"), None),
    ]
    bad_rows += [
        (103, apply_random_edits(clean_rows[1][1], 1, 1), "bb"),
        (104, f"{generate_text(104, 100)} {generate_text(999, 30)}", "aa"),
    ]
    data_dir = _write_corpus(spark, tmp_path, clean_rows + bad_rows)
    docs = queries.read_table(spark, data_dir, "documents")
    expected = index_by_key(docs, "doc_id")
    for (name, stage), (dropped_id, _, _) in zip(corpus_pipeline.STAGES, bad_rows):
        docs = materialize(stage(spark, docs, data_dir), name)
        del expected[dropped_id]
        assert index_by_key(docs, "doc_id") == expected
    assert (
        index_by_key(
            corpus_pipeline.pack_sequences(spark, docs, data_dir), "doc_id"
        ).keys()
        == expected.keys()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    packed = corpus_pipeline.run(
        spark, _write_corpus(spark, tmp_path, [(*row, "aa") for row in rows])
    )
    retained_ids = {row.doc_id for row in packed.collect()}
    assert retained_ids.isdisjoint({1, 2, 3, 8, 9, 15}) and (
        retained_ids >= {None, 5, 6, 14}
    ) == bool(rows)
