import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.llm.bloom import BloomFilter
from skyledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
)

COLUMNS = ("doc_id", "item_id", "shared_shingles", "item_shingles")


def brute_force_overlaps(docs, items, threshold):
    def build_shingles(words, width):
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    matches = []
    for item_id, item_text in items:
        words = re.findall(r"\w+", item_text.lower())
        item_shingles = build_shingles(words, min(len(words), 5))
        for doc_id, text in set(docs):
            shared_shingles = item_shingles & build_shingles(
                re.findall(r"\w+", (text or "").lower()), min(len(words), 5)
            )
            if Fraction(len(shared_shingles), len(item_shingles)) >= Fraction(
                str(threshold)
            ):
                matches.append(
                    (doc_id, item_id, len(shared_shingles), len(item_shingles))
                )
    return sort_rows(matches)


@pytest.mark.parametrize(
    "session, threshold", [("spark", 0.8), ("strained_spark", 0.8), ("spark", 0.3)]
)
def test_finds_all_matches_near_threshold(request, session, threshold):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    items = [
        (size, generate_text(1000 + size, size))
        for size in (3, 4, 5, 6, 9, 14, 19, 20, 21, 37, 70, 140)
    ]
    docs = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(200, 500):
        words = rng.choice(items)[1].split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.2))]
        if doc_id % 2:
            words[rng.randrange(len(words))] = "changed"
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 3 * 40)} {' '.join(words)} {generate_text(-doc_id, doc_id % 2 * 9)}",
            )
        )
    expected = brute_force_overlaps(docs, items, threshold)
    assert 50 < len(expected) < 280
    matches_df = find_contamination(
        documents(spark, docs), table(spark, "benchmark", items), threshold=threshold
    )
    assert collect_sorted_tuples(matches_df, *COLUMNS) == expected


def test_finds_reformatted_item_at_end_of_long_document(spark):
    item = generate_text(1, 14)
    docs = [
        (1, generate_text(2, 300_000) + "\n" + item.upper().replace(" ", ",\n")),
        (2, f"{item} " * 5000),
    ]
    matches_df = find_contamination(
        documents(spark, docs),
        table(spark, "benchmark", [(7, item), (7, item), (8, "?")]),
    )
    assert collect_sorted_tuples(matches_df, *COLUMNS, "containment") == [
        (1, 7, 10, 10, 1.0),
        (2, 7, 10, 10, 1.0),
    ]


@pytest.mark.parametrize("leaked", [[], [108, 110, 111]])
def test_drops_only_contaminated_rows_regardless_of_id(spark, leaked):
    benchmark_df = table(
        spark, "benchmark", [(None, generate_text(seed, 20)) for seed in leaked]
    )
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_DOCUMENTS), benchmark_df)
    expected = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if not any(generate_text(seed, 20) in (row[1] or "") for seed in leaked)
    ]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(clean_df)


def test_handles_items_dominated_by_shared_instruction(spark):
    instruction = generate_text(1, 30)
    items = [
        (item_id, f"{instruction} {generate_text(100 + item_id, item_id)}")
        for item_id in range(1, 40)
    ]
    docs = [(1, instruction), (2, items[20][1]), (3, generate_text(130, 30))]
    matches_df = find_contamination(
        documents(spark, docs), table(spark, "benchmark", items)
    )
    assert collect_sorted_tuples(matches_df, *COLUMNS) == brute_force_overlaps(
        docs, items, 0.8
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(10**6)
    non_members_df = spark.range(10**6, 2 * 10**6)
    bloom_filter = BloomFilter(members_df, F.xxhash64("id"))
    assert bloom_filter.impossible(members_df).isEmpty()
    assert 0 < bloom_filter.possible(non_members_df).count() < 1000
