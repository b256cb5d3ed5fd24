"""Tests for parsing messages, feed pages and history rows. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from growthflow.operators import feed, history, messages
from growthflow.schemas import EVENT_FIELDS, HISTORY, POLLS
from growthflow.sources.history_csv import read_history_csv
from growthflow.sources.kafka import Topic, messages_to_records, records_to_messages
from tests.support.odd_tables import EDGE_CASE_LOGINS
from tests.support.rows import (
    DEFAULT_REPO,
    parse_timestamp,
    element,
    make_df,
    sort_rows,
    make_message,
    make_poll,
    collect_sorted_rows,
)

NOON = parse_timestamp("2025-01-01 12:00")


def decode_messages(*values):
    return messages.decode(
        make_df("msg_offset bigint, value binary", enumerate(values))
    )


def test_decoding_preserves_all_parseable_fields():
    decoded_df = decode_messages(
        make_message(
            12345678901234567890123,
            actor_login=' A\t"\u00e9" ',
            extra={"event_id": "inner"},
        ),
        make_message("", event_type=""),
        make_message("no-login", actor_login=None),
        make_message("bad-time", "2025-02-30T00:00:00Z"),
        b'{"EVENT_ID": "1", "repo_name": "\\u006frg"}',
    )
    assert collect_sorted_rows(decoded_df, "msg_offset", *EVENT_FIELDS) == [
        (
            0,
            "12345678901234567890123",
            "PushEvent",
            ' A\t"\u00e9" ',
            DEFAULT_REPO,
            NOON,
        ),
        (1, "", "", "ann", DEFAULT_REPO, NOON),
        (2, "no-login", "PushEvent", None, DEFAULT_REPO, NOON),
        (3, "bad-time", "PushEvent", "ann", DEFAULT_REPO, None),
        (4, None, None, None, "org", None),
    ]


def test_rejected_messages_include_raw_bytes_and_first_rejection_reason():
    all_fields = ",".join(EVENT_FIELDS)
    expected = [
        (None, "empty", all_fields),
        (b"", "empty", all_fields),
        (b"\xff\xfe", "not_object", all_fields),
        (b"[" + make_message("1") + b"]", "not_object", all_fields),
        (make_message("1")[:-1], "not_object", all_fields),
        (b"{}", "missing_field", all_fields),
        (make_message(None, "soon"), "missing_field", "event_id,event_created_at"),
        (make_message("1", ""), "bad_time", "event_created_at"),
    ]
    rejected_df = messages.rejected_messages(
        decode_messages(make_message("sound"), *[row[0] for row in expected])
    )
    assert collect_sorted_rows(
        rejected_df, "value", "reason", "null_fields"
    ) == sort_rows(expected)


def test_message_deduplication_keeps_first_valid_occurrence():
    duplicates = [
        make_message("1", "soon"),
        make_message("1", actor_login="first"),
        make_message(1),
    ]
    deduplicated_df = messages.deduplicate_messages(decode_messages(*duplicates))
    assert collect_sorted_rows(deduplicated_df, "actor_login", "msg_offset") == [
        ("first", 1)
    ]


def test_edge_case_strings_round_trip_through_json():
    rows = [
        (login, "PushEvent", login, login, "2025-01-01T12:00:00Z")
        for login in EDGE_CASE_LOGINS
    ]
    input_df = make_df(", ".join(f"{name} string" for name in EVENT_FIELDS), rows)
    decoded_df = messages.decode(
        input_df.select(messages.message_json().cast("binary").alias("value"))
    )
    assert collect_sorted_rows(decoded_df, *EVENT_FIELDS) == sort_rows(
        (*row[:-1], NOON) for row in rows
    )


def test_kafka_records_get_unique_offsets_in_partition_order():
    partition_offsets = [(1, 0), (0, 0), (0, 1), (1, 1), (2, 2**40)]
    records_df = make_df("partition int, offset bigint", partition_offsets).withColumns(
        {"timestamp": timestamp_seconds(lit(86_400)), "value": col("partition")}
    )
    message_rows = collect_sorted_rows(records_to_messages(records_df))
    assert [partition for _, _, partition in message_rows] == [0, 1, 0, 1, 2]
    assert len({offset for offset, _, _ in message_rows}) == len(partition_offsets)
    assert {ts for _, ts, _ in message_rows} == {parse_timestamp("1970-01-02")}


def test_topic_reads_from_earliest_offset_in_bounded_batches():
    assert Topic("broker:9092", "events", max_batch_records=500).read_options(
        cores=12
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "12",
    }


def test_kafka_records_are_keyed_by_event_id():
    published_df = make_df("event_id string, value binary", [("7", b"{}")])
    assert messages_to_records(published_df).first().asDict() == {
        "key": b"7",
        "value": b"{}",
    }


def parse_poll_pages(*polls):
    return feed.parse_pages(make_df(POLLS.ddl, polls))


def test_page_parsing_requires_valid_json_array_and_status_200():
    body = json.dumps([element("1")])
    responses = [
        (body, 200),
        ("[]", 200),
        (body[:-1], 200),
        (body[1:-1], 200),
        (None, 200),
    ]
    responses += [(body, 304), (body, None)]
    pages_df = parse_poll_pages(
        *[make_poll(n, *response) for n, response in enumerate(responses)]
    )
    assert collect_sorted_rows(pages_df.filter("page IS NOT NULL"), "poll_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        feed.rejected_feed_items(pages_df), "poll_id", "reason", "content"
    ) == [(n, "broken_page", responses[n][0]) for n in (2, 3, 4)]


def test_malformed_element_does_not_invalidate_page():
    page = [
        None,
        element("a", actor=None),
        element("b", actor="text"),
        5,
        element(7, "bob"),
    ]
    elements_df = feed.explode_pages(parse_poll_pages(make_poll(1, page)))
    assert collect_sorted_rows(elements_df, "element_no", "usable") == [
        (n, n == 4) for n in range(5)
    ]
    assert collect_sorted_rows(elements_df.filter("usable"), *EVENT_FIELDS) == [
        ("7", "PushEvent", "bob", DEFAULT_REPO, "2025-09-02T12:00:00Z")
    ]


def test_feed_deduplication_keeps_first_usable_occurrence():
    pages_df = parse_poll_pages(
        make_poll(9, [element("1", "later poll")]),
        make_poll(1, [element("1", actor=None)]),
        make_poll(2, [None, element("1", "winner"), element(1, "lower on the page")]),
    )
    assert collect_sorted_rows(
        feed.deduplicate_feed_events(pages_df), "actor_login", "poll_id"
    ) == [("winner", 2)]


def test_history_is_deduplicated_by_user_and_raw_date_string():
    rows = [("ann", "2023-05-17")] * 2 + [
        ("ann", "2023-5-17"),
        (" ", "2023-05-01"),
        ("", "x"),
    ]
    placeholders_df = history.placeholder_events(make_df(HISTORY.ddl, rows), "old/name")
    assert collect_sorted_rows(placeholders_df.drop("event_id")) == [
        ("PushEvent", " ", "old/name", parse_timestamp("2023-05-01")),
        *[("PushEvent", "ann", "old/name", parse_timestamp("2023-05-17"))] * 2,
    ]
    assert placeholders_df.select("event_id").distinct().count() == 3


def test_history_csv_is_read_by_column_name_without_trimming(spark, tmp_path):
    csv_path = tmp_path / "history.csv"
    csv_path.write_bytes(
        b"activity_month,note,user_id\r\n"
        b"2023-05-01,x, ann \r\n"
        b'2023-5-1,,"a,""b"""\r\n'
        b'2023-06-01,,"two\nlines"\r\n'
        b"2023-07-01,,back\\slash\r\n"
    )
    assert collect_sorted_rows(read_history_csv(spark, str(csv_path))) == [
        (" ann ", "2023-05-01"),
        ('a,"b"', "2023-5-1"),
        ("back\\slash", "2023-07-01"),
        ("two\nlines", "2023-06-01"),
    ]


@pytest.mark.parametrize(
    ("login", "is_split"), [('a,""b""', True), ("two\nlines", False)]
)
def test_history_csv_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, login, is_split
):
    csv_path = tmp_path / "history.csv"
    session = spark.newSession()
    csv_path.write_text("user_id,activity_month\n" + f'"{login}",2023-05-01\n' * 500)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    history_df = read_history_csv(session, str(csv_path))
    assert (
        collect_sorted_rows(history_df)
        == [(login.replace('""', '"'), "2023-05-01")] * 500
    )
    assert (history_df.rdd.getNumPartitions() > 1) == is_split
