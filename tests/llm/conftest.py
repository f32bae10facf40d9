import math

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with nulls, ties and duplicates in every column, and return its path."""
    vectors = [
        [0.5, -0.25],
        [0.5, -0.25],
        None,
        [math.nan, 1.0],
        [None, 1.0],
        [math.inf, 0.0],
        [-0.001, 3.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (101, 0, 0),
            (104, None, None),
            (108, 1, 0),
            (108, 1, 0),
            (107, 0, 1),
            (None, 1, 1),
            (999, 1, 1),
        ],
        benchmark=[
            (1, generate_text(109, 12)),
            (1, generate_text(109, 12)),
            (2, None),
            (3, ""),
            (None, "two words"),
        ],
        embeddings=[(10 * i, vector) for i, vector in enumerate(vectors * 2)],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
