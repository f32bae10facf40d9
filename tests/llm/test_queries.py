import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.__main__ import main
from skyledger.llm.corpus import read_corpus
from tests.llm.support import EDGE_CASE_DOCUMENTS, run_corpus_sql, collect_sorted_tuples
from tests.support import assert_same_rows

CLASSIFIERS = [
    pytest.param(queries.toxicity_scores, "toxic", 5, 0, id="toxicity"),
    pytest.param(queries.quality_scores, "quality", 4, 2, id="quality"),
]


@pytest.mark.parametrize("corpus", ["medium_dataset", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(queries.best_matches, queries.BEST_MATCHES_SQL, id="best_matches"),
        pytest.param(
            queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL, id="benchmark_leaks"
        ),
    ],
)
def test_job_matches_reference_sql(request, spark, job, sql, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = run_corpus_sql(data_dir, sql)
    assert len(expected) or corpus == "empty_corpus"
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        queries.sampled_pieces,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.document_token_counts,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
    ],
)
def test_job_covers_every_document(spark, odd_corpus, empty_corpus, job):
    edge_case_result = job(spark, odd_corpus).toArrow()
    empty_result = job(spark, empty_corpus).toArrow()
    assert set(edge_case_result["doc_id"].to_pylist()) == {
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    }
    assert (len(empty_result), empty_result.column_names) == (
        0,
        edge_case_result.column_names,
    )


@pytest.mark.parametrize("job, label, folds, fold", CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dataset, tmp_path, job, label, folds, fold
):
    scores_df = job(spark, medium_dataset)
    held_out_df = scores_df.filter("held_out").join(
        read_corpus(spark, medium_dataset, "labels"), "doc_id"
    )
    outcomes = collect_sorted_tuples(held_out_df, label, "predicted")
    for value in (0, 1):
        assert (
            outcomes.count((value, value)) >= 5 * outcomes.count((value, 1 - value)) + 1
        )

    labels = pq.read_table(f"{medium_dataset}/labels.parquet").to_pylist()
    for row in labels:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{medium_dataset}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), scores_df)


def test_fingerprints_are_sixteen_hex_digits(spark, odd_corpus):
    fingerprints = dict(
        collect_sorted_tuples(
            queries.near_duplicate_groups(spark, odd_corpus), "doc_id", "fingerprint"
        )
    )
    assert fingerprints[101] == "0" * 16
    assert all(value == f"{int(value, 16):016x}" for value in fingerprints.values())


def test_cli_writes_job_output(spark, odd_corpus, tmp_path):
    main(["deduplicated_lines", odd_corpus, str(tmp_path / "result")])
    assert len(pq.read_table(tmp_path / "result")) == len(EDGE_CASE_DOCUMENTS)
