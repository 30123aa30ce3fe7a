"""Test starting offsets, per-trigger rate limits and raw archiving of live topics."""

from collections import Counter

import pytest

from newsloom.cli import build_parser, main, get_max_per_trigger
from newsloom.plans.streams.queries import archive_live_topics
from newsloom.sources.files import Location, NumberedFolders
from newsloom.sources.tables import MESSAGE_SCHEMA
from newsloom.sources.topics import LATEST, FolderTopic, KafkaTopic
from newsloom.streaming.archive import TopicArchive
from newsloom.streaming.runner import StreamRunConfig, await_all
from tests.support import (
    START,
    connect_duckdb,
    data_dir,
    create_df,
    collect_sorted_rows,
)


def test_archives_each_message_exactly_once_across_reruns(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    rows = collect_sorted_rows(archive_live_topics(spark, input_dir, str(tmp_path)))
    for topic, table in (
        ("headlines", "headline_messages"),
        ("posts", "post_messages"),
    ):
        topic_rows = sorted(row[1:] for row in rows if row[0] == topic)
        assert [row[:3] for row in topic_rows] == connect_duckdb(input_dir).execute(
            f"FROM {table} ORDER BY 1"
        ).fetchall()
        trigger_numbers = [row[3] or 0 for row in topic_rows]
        batch_sizes = Counter(trigger_numbers)
        assert (
            trigger_numbers == sorted(trigger_numbers)
            and batch_sizes.pop(0) == len(topic_rows) - 1200
        )
        # Two deliveries queue up while the stream is down; only the post stream reads both in one trigger.
        assert batch_sizes == dict(
            enumerate([300] * 4 if topic == "headlines" else [300, 600, 300], 1)
        )
    assert (
        collect_sorted_rows(archive_live_topics(spark, input_dir, str(tmp_path)))
        == rows
    )


def test_restart_resumes_from_checkpoint_instead_of_latest_offset(spark, tmp_path):
    topic_dir = str(tmp_path / "topic")
    archive_dir = str(tmp_path / "archive")
    for offsets in ([1, 2], [3, 4]):
        for offset in offsets:
            FolderTopic(spark, topic_dir).append(
                create_df(spark, MESSAGE_SCHEMA, [(offset, START, None)])
            )
        main(
            [
                "archive-headlines",
                "--source",
                topic_dir,
                "--archive",
                archive_dir,
                "--trigger=available-now",
            ]
        )
    archived = (
        TopicArchive(spark, archive_dir).read().select("msg_offset", "trigger_no")
    )
    assert collect_sorted_rows(archived) == [(1, None), (2, None), (3, 1), (4, 2)]


def test_each_trigger_writes_one_plain_parquet_folder_even_after_replay(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    archive = TopicArchive(spark, str(tmp_path / "raw"))
    run_config = StreamRunConfig(str(tmp_path / "progress"))
    topic.append(create_df(spark, MESSAGE_SCHEMA, [(1, START, None)]))
    await_all(archive.start(topic.stream(), run_config))
    # Clear the commit log so that Spark replays the micro-batch as it would after a crash.
    for commit in (tmp_path / "progress" / "commits").iterdir():
        commit.unlink()
    await_all(archive.start(topic.stream(), run_config))

    parquet_df = spark.read.parquet(str(tmp_path / "raw" / "streamed" / "trigger-*"))
    assert (
        collect_sorted_rows(parquet_df)
        == collect_sorted_rows(archive.read())
        == [(1, START, None, 1)]
    )


def test_plain_table_cannot_be_streamed_from_latest_offset(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="plain table"):
        FolderTopic(spark, f"{awkward_dir}/post_messages.parquet").stream(
            LATEST, checkpoint=str(tmp_path)
        )


@pytest.mark.parametrize("number", [1, 9, 10, 99, 100, 1899])
def test_glob_pattern_matches_only_later_folders(spark, tmp_path, number):
    folders = NumberedFolders(Location(spark, str(tmp_path)), "delivery")
    folders[number].make_folder()
    patterns = [folders.pattern_after(n) for n in (0, number - 1, number, number + 1)]
    assert [Location(spark, pattern).matches_any() for pattern in patterns] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "headline-job --store s",
            {"startingOffsets": "latest", "maxOffsetsPerTrigger": "500"},
        ),
        (
            "archive-headlines --archive a",
            {"startingOffsets": "latest", "maxOffsetsPerTrigger": "500"},
        ),
        ("post-job --store s", {"startingOffsets": "latest"}),
        (
            "post-job --store s --start-offset earliest --max-per-trigger 7",
            {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "7"},
        ),
    ],
)
def test_cli_arguments_map_to_kafka_options(spark, arguments, expected):
    parsed_args = build_parser().parse_args(
        [*arguments.split(), "--source", "kafka:news"]
    )
    # The broker address is a placeholder.
    broker_options = {"kafka.bootstrap.servers": "broker.example:9092"}
    actual = KafkaTopic(spark, "news", broker_options).stream_options(
        parsed_args.start_offset, get_max_per_trigger(parsed_args)
    )
    assert actual == {**broker_options, "subscribe": "news", **expected}
