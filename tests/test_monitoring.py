import json

import pytest

from skyledger.monitoring.documents import (
    FAILURE_TAG,
    LIST_COLUMNS,
    append_to_list,
    decode_documents,
    index_missing_readings,
)
from skyledger.monitoring.fan_out import MonitoringStores
from skyledger.monitoring.search import compare_with_lake, hits_per_hour
from skyledger.sources.table import Table
from tests.support import make_df, make_reading, utc, values


def test_decode_preserves_json_objects_and_tags_invalid_payloads(spark):
    # The malformed payloads are synthetic.
    payloads = [
        b' {"a.b": {"c": [1e400, null]}}',
        b'{"t": NaN}',
        b'cut "off',
        b"\xff",
        b"",
        None,
    ]
    messages = make_df(
        spark,
        "topic_messages",
        [{"msg_offset": n, "msg_value": value} for n, value in enumerate(payloads)],
    )
    valid_row, *tagged_rows = decode_documents(messages).orderBy("msg_offset").collect()

    assert (valid_row.parsed, valid_row.doc) == (True, payloads[0].decode())
    texts = ['{"t": NaN}', 'cut "off', "\N{REPLACEMENT CHARACTER}", "", None]
    assert [json.loads(row.doc) for row in tagged_rows] == [
        {"message": text, "tags": [FAILURE_TAG]} for text in texts
    ]


def test_late_message_is_appended_to_end_of_list(spark, folder):
    def make_messages(*days):
        rows = [
            {"partition_id": 0, "msg_offset": day, "msg_time": utc(f"2024-04-0{day}")}
            for day in days
        ]
        return make_df(spark, "topic_messages", rows)

    list_table = Table(folder, LIST_COLUMNS)
    append_to_list(list_table, make_messages(5, 3))
    append_to_list(list_table, make_messages())
    append_to_list(list_table, make_messages(6, 3, 1, 5))
    assert sorted(list_table.read().select("list_index", "msg_offset").collect()) == [
        (0, 3),
        (1, 5),
        (2, 1),
        (3, 6),
    ]


def test_backfill_syncs_index_with_lake_idempotently(spark, folder):
    index = MonitoringStores(folder).index
    readings = make_df(
        spark,
        "lake_readings",
        [
            make_reading(1),
            make_reading(2),
            make_reading(3, "2024-03-02"),
            make_reading(4, None),
        ],
    )
    index_missing_readings(index, readings.filter("reading_id = 3"))
    index_missing_readings(index, readings)
    index_missing_readings(index, readings)
    assert index.read().count() == 3
    assert compare_with_lake(index.read(), readings, since=utc("2024-01-01")).isEmpty()


def test_backfill_adds_missing_revisions_and_duplicates(spark, folder):
    index = MonitoringStores(folder).index
    versions = [20.1, 20.1, 20.1, 21.5]
    readings = make_df(
        spark,
        "lake_readings",
        [make_reading(n, temperature=value) for n, value in enumerate(versions)],
    )
    index_missing_readings(index, readings.filter("reading_id = 0"))
    index_missing_readings(index, readings)
    assert [
        json.loads(doc)["temperature"] for doc in values(index.read(), "doc")
    ] == versions
    assert len(set(values(index.read(), "doc_id"))) == 4


def test_search_rejects_non_word_terms(spark):
    with pytest.raises(ValueError):
        hits_per_hour(make_df(spark, "index_docs", []), ["time.*"])
