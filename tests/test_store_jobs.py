"""End-to-end CLI tests for the jobs that share the headline store."""

import json

import pytest

from newsloom.cli import build_parser, main
from newsloom.functions.text import TextCleaner
from newsloom.jobs import audit
from newsloom.jobs.store_upkeep import EXPIRED
from newsloom.jobs.tally import ASSIGNED, TOTALS
from newsloom.operators.headline_history import apply_changes, build_change_feed
from newsloom.plans.ingest.queries import publish_headline_messages
from newsloom.plans.store.queries import captures_to_scored_store
from newsloom.plans.streams.queries import concurrent_streams_one_store
from newsloom.session import get_connector_options
from newsloom.sources.headline_store import HeadlineStore
from newsloom.sources.tables import MESSAGE_SCHEMA, STORED_SCHEMA
from newsloom.sources.topics import FolderTopic
from newsloom.streaming.post_job import start_post_job
from newsloom.streaming.runner import StreamRunConfig, stopping
from tests.awkward import STOP_WORDS
from tests.support import (
    START,
    assert_same_rows,
    at,
    create_df,
    make_message,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

# All headlines and posts in this file are synthetic.
OLD_HEADLINE = (
    "2025-01-01T00:00:00Z",
    "Storm hits coast",
    "storm hits coast",
    1000,
    "wire",
)
NEW_HEADLINE = (
    "2025-03-01T00:00:00Z",
    "Bank cuts rate",
    "bank cuts rate",
    2000,
    "wire",
)
INCOMPLETE_HEADLINE = ("007", None, "", 2**63 - 1, None)


@pytest.fixture
def store_dir(spark, tmp_path):
    path = str(tmp_path / "store")
    HeadlineStore(spark, path).seed(
        create_df(
            spark, STORED_SCHEMA, [OLD_HEADLINE, NEW_HEADLINE, INCOMPLETE_HEADLINE]
        )
    )
    return path


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends messages to a topic and returns the topic's directory."""

    def append(name: str, *messages: tuple) -> str:
        FolderTopic(spark, str(tmp_path / name)).append(
            create_df(spark, MESSAGE_SCHEMA, messages)
        )
        return str(tmp_path / name)

    return append


def post(offset: int, post_id: str, text: str, score: int, seconds: int = 0) -> tuple:
    return make_message(
        offset,
        at(seconds=seconds),
        _id=post_id,
        text=text,
        source="social",
        score=score,
    )


def scores(spark, store_dir: str) -> dict[str, int]:
    return dict(HeadlineStore(spark, store_dir).read().select("_id", "score").collect())


def test_post_job_starts_at_offset_and_compounds_scores(spark, store_dir, send):
    topic = send(
        "posts",
        post(0, "skipped", "storm", 500),
        post(1, "a", "storm", 1),
        post(2, "b", "coast", 2),
        post(3, "a", "storm", 4, seconds=2),
    )
    main(
        [
            "post-job",
            "--source",
            topic,
            "--store",
            store_dir,
            "--start-offset=1",
            "--trigger=available-now",
        ]
    )
    assert scores(spark, store_dir)[OLD_HEADLINE[0]] == 2 * 1000 + 1 + 2 + 4


def test_replaced_headline_resets_to_publisher_score(spark, store_dir, send):
    main(
        [
            "backlog",
            "--topic",
            send("posts", post(0, "a", "storm", 5)),
            "--store",
            store_dir,
            "--name=x",
        ]
    )
    assert scores(spark, store_dir)[OLD_HEADLINE[0]] == 1005

    topic = send(
        "headlines",
        make_message(
            0, _id=OLD_HEADLINE[0], text="Storm floods the port", source="north"
        ),
        make_message(1, _id="other", text="Storm floods port town", source="south"),
    )
    path_args = ["--source", topic, "--store", store_dir]
    main(
        [
            "headline-job",
            *path_args,
            "--trigger=available-now",
            "--publishers",
            "north",
            "south",
        ]
    )

    replaced = (
        OLD_HEADLINE[0],
        "Storm floods the port",
        "Storm floods port",
        2000,
        "north",
    )
    assert collect_sorted_rows(HeadlineStore(spark, store_dir).read()) == [
        INCOMPLETE_HEADLINE,
        replaced,
        NEW_HEADLINE,
    ]


def test_headline_keeps_posts_when_later_trigger_completes_its_batch(
    spark, store_dir, send
):
    def run_job_and_get_score(job: str, topic: str, *messages: tuple) -> int:
        main(
            [
                job,
                "--source",
                send(topic, *messages),
                "--store",
                store_dir,
                "--trigger=available-now",
            ]
        )
        return scores(spark, store_dir)["1"]

    first_message = make_message(0, _id="1", text="team wins final", source="cards")
    assert run_job_and_get_score("headline-job", "headlines", first_message) == 1000
    assert (
        run_job_and_get_score("post-job", "posts", post(0, "a", "team wins", 500))
        == 1500
    )
    assert (
        run_job_and_get_score(
            "headline-job",
            "headlines",
            make_message(1, _id="2", text="team wins cup", source="wire"),
        )
        == 2500
    )


def test_single_file_micro_batches_match_available_now_scores(
    spark, store_dir, send, tmp_path
):
    seconds_per_day = 86_400
    send("posts", post(0, "a", "storm", 1, seconds=10 * seconds_per_day))
    topic = FolderTopic(
        spark, send("posts", post(1, "b", "storm", 2, seconds=10 * seconds_per_day + 1))
    )
    store = HeadlineStore(spark, store_dir)
    run_config = StreamRunConfig(str(tmp_path / "progress"), "100 milliseconds")
    with stopping(
        start_post_job(
            topic.stream(max_per_trigger=1), store, TextCleaner(), run_config
        )
    ) as query:
        query.processAllAvailable()
        send("posts", post(2, "late", "coast", 40))
        query.processAllAvailable()
        assert query.isActive and store.engagement.version() == 3
    assert scores(spark, store_dir)[OLD_HEADLINE[0]] == 2 * (1000 + 40) + 1 + 2


def test_expire_deletes_engagement_rows_of_expired_headlines(spark, store_dir, send):
    topic = send("posts", post(0, "a", "storm", 5), post(1, "b", "bank", 7))
    main(
        ["post-job", "--source", topic, "--store", store_dir, "--trigger=available-now"]
    )
    main(["expire", "--store", store_dir])
    store = HeadlineStore(spark, store_dir)
    assert (
        store.content.read(EXPIRED).first().score == 1005
        and scores(spark, store_dir)[NEW_HEADLINE[0]] == 2007
    )
    for table in (ASSIGNED, TOTALS):
        assert collect_sorted_rows(
            store.engagement.read(table).select("headline_key")
        ) == [(NEW_HEADLINE[0],)]
    assert collect_sorted_rows(store.posts_ever()) == [(NEW_HEADLINE[0], 1)]


def test_backlog_is_idempotent(spark, store_dir, send):
    topic = send("posts", post(0, "a", "bank", 1), post(1, "b", "rate", 2, seconds=60))
    for _ in range(2):
        main(["backlog", "--topic", topic, "--store", store_dir, "--name", "march"])
        assert scores(spark, store_dir)[NEW_HEADLINE[0]] == 2 * 2000 + 1 + 2


def test_load_is_idempotent(spark, store_dir, send):
    topic = send(
        "headlines",
        *[
            make_message(n, _id=NEW_HEADLINE[0], text=f"Take {n}!", source="blog")
            for n in (2, 1)
        ],
    )
    for _ in range(2):
        main(["load", "--topic", topic, "--store", store_dir])
        loaded = (NEW_HEADLINE[0], "Take 2!", "Take 2 ", 1000, "blog")
        assert collect_sorted_rows(HeadlineStore(spark, store_dir).read()) == [
            INCOMPLETE_HEADLINE,
            OLD_HEADLINE,
            loaded,
        ]


def test_expire_archives_full_rows_exactly_once(spark, store_dir):
    store = HeadlineStore(spark, store_dir)
    for _ in range(2):
        main(["expire", "--store", store_dir])
    assert collect_sorted_rows(store.read()) == [INCOMPLETE_HEADLINE, NEW_HEADLINE]
    assert collect_sorted_rows(store.content.read(EXPIRED).drop("revision")) == [
        OLD_HEADLINE
    ]


def test_export_import_round_trip(spark, store_dir, tmp_path):
    backup_dir = str(tmp_path / "backup")
    restored_dir = str(tmp_path / "restored")
    main(["export", "--store", store_dir, "--path", backup_dir])
    main(["import", "--store", restored_dir, "--path", backup_dir])
    assert collect_sorted_rows(HeadlineStore(spark, restored_dir).read()) == [
        INCOMPLETE_HEADLINE,
        OLD_HEADLINE,
        NEW_HEADLINE,
    ]
    with pytest.raises(SystemExit, match="already holds"):
        main(["import", "--store", restored_dir, "--path", backup_dir])


def test_change_feed_rebuilds_earlier_store_state(spark, tmp_path):
    stored = create_df(spark, STORED_SCHEMA, [INCOMPLETE_HEADLINE, OLD_HEADLINE])
    feed_dir = str(tmp_path / "changes")
    updated = (OLD_HEADLINE[0], *NEW_HEADLINE[1:])
    writes = create_df(
        spark,
        f"batch bigint, {STORED_SCHEMA}",
        [(-1, *OLD_HEADLINE), (3, *updated), (20_000, *NEW_HEADLINE)],
    )
    audit.write_change_feed(build_change_feed(stored, writes), feed_dir)

    assert collect_sorted_rows(
        apply_changes(stored, audit.read_change_feed(spark, feed_dir, last_batch=3))
    ) == [
        INCOMPLETE_HEADLINE,
        updated,
    ]
    later_changes = audit.read_change_feed(spark, feed_dir, first_batch=4)
    assert collect_sorted_rows(later_changes.select("batch", "change")) == [
        (20_000, "insert")
    ]


def test_concurrent_jobs_do_not_lose_updates(spark, tmp_path):
    # Each topic is delivered in two halves, which splits the first headline batch.
    input_dir = write_tables(
        tmp_path,
        stored_headlines=[OLD_HEADLINE, NEW_HEADLINE],
        headline_messages=[
            make_message(0, _id="1", text="team wins final", source="cards"),
            (1, START, None),
            make_message(400, _id="2", text="team wins cup", source="wire"),
            make_message(
                600, _id=NEW_HEADLINE[0], text="bank cuts rate again", source="wire"
            ),
        ],
        post_messages=[
            post(0, "a", "storm", 5),
            post(1, "b", "team wins", 500),
            post(2, "c", "bank", 3),
            post(3, "d", "nothing alike", 9),
            post(9, "e", "final", 70, seconds=60),
        ],
    )
    result = concurrent_streams_one_store(spark, input_dir)
    rows = collect_sorted_rows(result.select("_id", "score", "posts", "replaced_posts"))
    assert rows[:2] == [("1", 2570, 2, 0), (OLD_HEADLINE[0], 1005, 1, 0)]
    # The "bank" post races with the batch that updates its headline's text and is counted in either order.
    assert rows[2:] in (
        [(NEW_HEADLINE[0], 1000, 0, 1)],
        [(NEW_HEADLINE[0], 1003, 1, 0)],
    )


def test_rebuild_matches_reference_sql_of_its_stages(spark, awkward_dir, tmp_path):
    def run_stage_sql(name: str, **tables: list[tuple]) -> list[tuple]:
        return fetch_sql_rows(
            write_tables(tmp_path / name, stop_words=enumerate(STOP_WORDS), **tables),
            name,
        )

    published = collect_sorted_rows(publish_headline_messages(spark, awkward_dir))
    messages_by_poll = [
        (poll * 500 + n, START, value.encode())
        for n, (poll, *_, value) in enumerate(published)
    ]
    followed = fetch_sql_rows(awkward_dir, "followed_posts")
    posts = [
        post(result_id, post_id, text, score)
        for result_id, post_id, _, text, score in followed
    ]
    stored = run_stage_sql(
        "headline_stream_to_store", headline_messages=messages_by_poll
    )
    scored = run_stage_sql(
        "rescore_store_once", stored_headlines=stored, post_messages=posts
    )

    assert any(row[-1] for row in scored)
    assert_same_rows(
        collect_sorted_rows(captures_to_scored_store(spark, awkward_dir)),
        [row[:-1] for row in scored],
    )


def test_rebuild_interrupted_after_publishing_can_be_rerun(spark, tmp_path):
    def make_api_response(
        fetch_id: int, poll_id: int, feed: str, key: str, title: str
    ) -> tuple:
        items = [{"id": key, "publishedAt": key, "title": title}, {"title": "no key"}]
        return (
            fetch_id,
            poll_id,
            feed,
            START,
            200,
            json.dumps({"articles": items, "value": items}),
        )

    def make_post_result(result_id: int, trend: str, text: str, reposts: int) -> tuple:
        return (
            result_id,
            1,
            trend,
            START,
            result_id,
            1,
            START,
            "en",
            text,
            reposts,
            1,
            None,
            None,
        )

    input_dir = write_tables(
        tmp_path / "captures",
        api_responses=[
            make_api_response(1, 1, "wire", "w", "storm hits coast"),
            make_api_response(2, 1, "search", "s", "storm hits port"),
            make_api_response(3, 2, "search", "s", "bank cuts rate"),
        ],
        trend_responses=[(1, 1, START, json.dumps([{"trends": [{"name": "Storm"}]}]))],
        post_results=[
            make_post_result(1, "Storm", "STORM!", 1),
            make_post_result(2, "Storm", "coast", 2),
            make_post_result(3, "Storm", "storm", 2**31 - 1),
            make_post_result(4, "Unlisted", "bank", 1),
        ],
    )
    output_dir = tmp_path / "rebuilt"
    args_file = tmp_path / "publishing.args"
    args_file.write_text(
        f"--pages={input_dir}/category_pages.parquet\n--responses={input_dir}/api_responses.parquet\n"
        f"--topic={output_dir}/headline_topic\n--report={output_dir}/report\n"
    )
    main(["publish-headlines", f"@{args_file}"])
    main(["rebuild", "--data", input_dir, "--into", str(output_dir)])

    assert scores(spark, f"{output_dir}/store") == {"w": 2 * 2000 + 3 + 5, "s": 1000}


def test_query_writes_to_output_path(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", stored_headlines=[OLD_HEADLINE])
    output_dir = str(tmp_path / "output")
    main(["query", "store_document_export", "--data", input_dir, "--path", output_dir])
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (*OLD_HEADLINE, True)
    ]


@pytest.mark.parametrize(
    ("job", "trigger"), [("headline-job", "10 seconds"), ("post-job", "2 seconds")]
)
def test_each_job_has_its_own_default_trigger(job, trigger):
    assert (
        build_parser()
        .parse_args([job, "--source", "kafka:topic", "--store", "store"])
        .trigger
        == trigger
    )


def test_connector_options_are_read_from_spark_conf(spark):
    session = spark.newSession()
    # The broker address is a placeholder.
    session.conf.set(
        "spark.newsloom.kafka.kafka.bootstrap.servers", "broker.example:9092"
    )
    assert get_connector_options(session, "kafka") == {
        "kafka.bootstrap.servers": "broker.example:9092"
    }
