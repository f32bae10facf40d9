import random

import pytest

from skyledger.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, width):
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - width + 1):
            window = nonblank_indices[start : start + width]
            content = tuple(lines[index].strip() for index in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        deduped_rows.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return sort_rows(deduped_rows)


def test_merges_overlapping_duplicates_into_one_span(spark):
    rows = [(2, "x\na\nb\nc\nd\ny\nb\n\n c\r\nd"), (1, "a\nb\nc\nd")]
    rows += [(3, "a\nb\nz\nc\nd"), (4, "a\nb\nc"), (5, "ab\nc\nd")]
    assert collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text", "removed_spans"
    ) == [
        (1, "a\nb\nc\nd", []),
        (2, "x\ny", [{"first": 2, "last": 5}, {"first": 7, "last": 10}]),
        (3, "a\nb\nz\nc\nd", []),
        (4, "", [{"first": 1, "last": 3}]),
        (5, "ab\nc\nd", []),
    ]


@pytest.mark.parametrize(
    "session, width", [("spark", 3), ("strained_spark", 3), ("spark", 1), ("spark", 4)]
)
def test_dedup_matches_sequential_reference(request, session, width):
    rng = random.Random(8)
    lines = [*"abcdefghé", " a", "b\r", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(-150, 150)
    ]
    rows += [(doc_id, f"own {doc_id}\nshared\nby\nmany") for doc_id in range(150, 400)]
    deduped_df = remove_repeated_lines(
        documents(request.getfixturevalue(session), rows), width
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == brute_force_dedup(rows, width)


def test_deduplicates_very_long_document(spark):
    rows = [(1, "\n".join(f"line {index}\nx\ny\nz" for index in range(40_000)))]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == brute_force_dedup(rows, 3)


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    passage = "a\nb\nc"
    deduped_df = remove_repeated_lines(
        documents(
            spark, [*EDGE_CASE_DOCUMENTS, (None, passage), (1, passage), (1, passage)]
        )
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_DOCUMENTS, (None, ""), (1, passage), (1, passage)]
    )
    assert_extra_columns_preserved(deduped_df)
