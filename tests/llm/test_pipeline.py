"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.corpus import read_corpus, resolve_tokenizer_path
from skyledger.llm.pieces import decode_pieces
from skyledger.llm.queries import PIECE_MODEL
from skyledger.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_sorted_tuples,
    write_corpus,
)

SHARED_PASSAGE = "\n".join(generate_text(seed, 20) for seed in (901, 902, 903))
INJECTED_DOCUMENTS = [
    (1, f"{generate_text(1, 50)} blockhead blockhead"),
    (2, f"{generate_text(2, 200)}\n{SHARED_PASSAGE}"),
    (3, f"{SHARED_PASSAGE}\n{generate_text(3, 200)}"),
    (4, generate_text(4, 3000)),
    (5, generate_text(4, 3001).upper().replace("É", "é")),
    (6, f"{generate_text(6, 100)} {generate_text(900, 15)}"),
]


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    labeled_ids = range(1000, 1100)
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, generate_text(doc_id, 50) + " blockhead" * (doc_id % 2))
            for doc_id in labeled_ids
        ],
        labels=[(doc_id, None, doc_id % 2) for doc_id in labeled_ids],
        benchmark=[(1, generate_text(900, 15))],
    )


def test_each_stage_removes_only_its_target_case(spark, planted_corpus):
    docs_df = documents(spark, INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS).withColumn(
        "n_chars", F.lit(0).cast("bigint")
    )
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        output_df = materialize(stage(spark, docs_df, planted_corpus))
        dropped_ids_by_stage[name] = {
            doc_id
            for (doc_id,) in set(collect_sorted_tuples(docs_df, "doc_id"))
            - set(collect_sorted_tuples(output_df, "doc_id"))
        }
        docs_df = output_df
    assert list(dropped_ids_by_stage.values()) == [
        {1},
        set(),
        {5, 102, 103},
        {6},
        set(),
    ]

    decoded_df = decode_pieces(
        docs_df.drop("text"), resolve_tokenizer_path(PIECE_MODEL)
    ).filter("doc_id IN (2, 3)")
    assert set(collect_sorted_tuples(decoded_df, "text", "n_chars")) == {
        (text, len(text)) for text in (INJECTED_DOCUMENTS[1][1], generate_text(3, 200))
    }
    assert_extra_columns_preserved(docs_df)


def test_pipeline_retains_most_documents_and_encodes_losslessly(spark, small_dataset):
    lossless_flags = collect_sorted_tuples(
        corpus_pipeline.run(spark, small_dataset), "lossless"
    )
    assert set(lossless_flags) == {(True,)}
    assert 0.7 < len(lossless_flags) / read_corpus(spark, small_dataset).count() < 0.95


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
