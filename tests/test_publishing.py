"""Test parsing fetched pages and API responses and publishing them as messages."""

import json
from collections import Counter

import pytest

from newsloom.functions.html_cards import page_cards
from newsloom.jobs.publishing import POLL_REPORT, publish_headlines, update_poll_report
from newsloom.plans.ingest import queries as ingest
from newsloom.sources.table_set import TableSet
from newsloom.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from newsloom.sources.topics import FolderTopic, from_kafka_records
from tests.support import (
    START,
    add_rows,
    assert_same_rows,
    evaluate_expression,
    create_df,
    make_message,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

# A synthetic page with similar class names, nested tags and a time element outside any card.
PAGE = """<span class="time">outside</span><div class="news-cards News-Card">no card</div>
<div class="wide news-card">
  <a>not the title</a><!-- <span class="time">commented out</span> -->
  <div class="news-card-title big"><img src="x"><a>\n"Tom" &amp; <b>J&#233;r&ocirc;me</b> </a>
    <a>second</a></div>
  <div class="news-card-content"><div>Outer <div>inner</div><br>end</div><div>footer</div></div>
  <span class="timestamp">no</span><span class="time">09:05 pm</span><span class="date">06 Mar 2025</span>
</div>
<div class='news-card'><div class="news-card-title">no link</div><span class="time"></span></div>"""
TITLE = '\n"Tom" & Jérôme '
KEY = "09:05 pm-06 Mar 2025"


def page(fetch_id: int, poll_id: int, html: str | None) -> tuple:
    return fetch_id, poll_id, "world", START, 200, html


def make_search_response(fetch_id: int, poll_id: int, *items: dict) -> tuple:
    return fetch_id, poll_id, "search", START, 200, json.dumps({"value": items})


def test_extracts_card_fields(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, category_pages=[page(1, 1, PAGE), page(2, 1, None), page(3, 1, "")]
    )
    assert collect_sorted_rows(ingest.extract_page_cards(spark, input_dir)) == [
        (1, 1, "world", KEY, TITLE, "Outer innerend", "09:05 pm", "06 Mar 2025"),
        (1, 2, "world", None, None, None, "", None),
    ]


def test_card_parser_tolerates_malformed_html(spark):
    # Synthetic pages with deliberately malformed markup.
    card = '<p class="news-card"><i class="time">1'
    pages = [
        f"</div></p>{card}",
        f"{card}</i><![bad[",
        f'{card}</i><a href="',
        "<b>" * 5000 + card,
    ]
    assert (
        evaluate_expression(spark, page_cards("html"), "html string", pages)
        == [[(None, None, "1", None)]] * 4
    )


def test_counts_headlines_and_empty_fetches_per_poll(spark, tmp_path):
    wire_response = (
        1,
        1,
        "wire",
        START,
        200,
        json.dumps({"articles": [{}, {"title": "x"}, {}]}),
    )
    input_dir = write_tables(
        tmp_path,
        category_pages=[page(1, 1, PAGE), page(2, 1, None), page(3, 2, "<p>error</p>")],
        api_responses=[
            wire_response,
            make_search_response(2, 1, {"id": 1}),
            make_search_response(3, 3),
            (4, 3, "x", *wire_response[3:]),
        ],
    )
    expected = [(1, 4, 1, 2, 3, 1, 6), (2, 1, 1, 0, 0, 0, 0), (3, 2, 2, 0, 0, 0, 0)]
    assert collect_sorted_rows(ingest.poll_source_counts(spark, input_dir)) == expected


def test_incremental_run_publishes_only_new_fetches(spark, tmp_path):
    input_path = tmp_path / "inputs"
    work_dir = str(tmp_path / "work")
    input_dir = write_tables(input_path, category_pages=[page(1, 1, PAGE)])
    ingest.publish_headline_messages(spark, input_dir, work_dir)
    add_rows(
        input_path,
        "api_responses",
        [make_search_response(1, 2, {"id": 7, "title": ""}, {"id": 7, "title": ""})],
    )

    published = collect_sorted_rows(
        ingest.publish_headline_messages(spark, input_dir, work_dir)
    )

    expected = [
        (1, KEY, TITLE, "cards"),
        (1, None, None, "cards"),
        *[(2, "7", "", "search")] * 2,
    ]
    assert_same_rows([row[:-1] for row in published], expected)
    for _, *fields, value in published:
        assert "\n" not in value and json.loads(value) == dict(
            zip(("_id", "text", "source"), fields)
        )
    assert [
        row[0]
        for row in collect_sorted_rows(FolderTopic(spark, f"{work_dir}/topic").read())
    ] == [0, 1, 2, 3]
    assert collect_sorted_rows(
        TableSet(spark, f"{work_dir}/report").read(POLL_REPORT)
    ) == [(1, 2, 0), (2, 2, 2)]


def test_poll_report_processes_backlog_exactly_once(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    report = TableSet(spark, str(tmp_path / "report"))

    def publish_responses(*responses: tuple) -> None:
        empty_pages_df = create_df(spark, SCHEMAS["category_pages"], [])
        publish_headlines(
            empty_pages_df, create_df(spark, SCHEMAS["api_responses"], responses), topic
        )

    publish_responses(
        make_search_response(1, 2, {"id": "c"}),
        make_search_response(2, 1, {"id": "a"}, {"id": "b"}),
    )
    update_poll_report(topic, report)
    publish_responses(make_search_response(3, 2, {"id": "d"}))
    publish_responses()
    publish_responses(make_search_response(4, 3, {"id": "e"}))
    update_poll_report(topic, report)
    update_poll_report(topic, report)

    assert collect_sorted_rows(report.read(POLL_REPORT)) == [
        (1, 2, 2),
        (2, 2, 2),
        (3, 1, 1),
    ]
    published = [
        (offset, json.loads(value)["_id"])
        for offset, _, value in collect_sorted_rows(topic.read())
    ]
    assert published == list(enumerate("abcde"))


def test_publishing_followed_posts_is_idempotent(spark, awkward_dir, tmp_path):
    ingest.publish_post_messages(spark, awkward_dir, str(tmp_path))
    published = collect_sorted_rows(
        ingest.publish_post_messages(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        [row[:-1] for row in published], fetch_sql_rows(awkward_dir, "followed_posts")
    )
    for _, *fields, value in published:
        assert json.loads(value) == dict(
            zip(("_id", "source", "text", "score"), fields)
        )


def test_conflicting_concurrent_write_raises_and_is_not_visible(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))

    def build_messages_with_concurrent_write():
        topic.append(create_df(spark, MESSAGE_SCHEMA, [make_message(1)]))
        return create_df(spark, MESSAGE_SCHEMA, [make_message(2)])

    with pytest.raises(RuntimeError, match="Another writer"):
        topic.deliver(build_messages_with_concurrent_write)
    assert collect_sorted_rows(topic.read()) == [make_message(1)]


def test_kafka_partitions_never_share_a_batch(spark):
    partition_offsets = [(0, 0), (0, 499), (1, 0), (0, 500), (1, 500)]
    records_df = create_df(spark, "partition int, offset bigint", partition_offsets)
    records_df = records_df.selectExpr(
        "*", "timestamp_seconds(0) AS timestamp", "binary('') AS value"
    )
    offsets = [row.msg_offset for row in from_kafka_records(records_df).collect()]
    assert offsets == sorted(set(offsets))
    assert sorted(Counter(offset // 500 for offset in offsets).values()) == [1, 1, 1, 2]
