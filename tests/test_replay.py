"""Compare rebuilding the store from both topics with a sequential replay in plain Python."""

from collections import Counter, defaultdict

import pytest

from newsloom.functions.numbers import MAX_BIGINT, MIN_BIGINT
from newsloom.plans.store.queries import replay_topics_in_time_order
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    cosine_similarity,
    data_dir,
    make_message,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


def count_terms(text: str | None) -> Counter:
    return Counter(filter(None, (text or "").split(" ")))


def reference_replay(input_dir: str) -> list[tuple]:
    conn = connect_duckdb(input_dir)
    store = {
        row[0]: list(row) for row in conn.execute("FROM stored_headlines").fetchall()
    }
    batches_sql = "SELECT floor(msg_offset / 500)::BIGINT, max(sent_at) FROM headline_messages GROUP BY 1"
    rounds_sql = (
        "SELECT msg_offset, time_bucket(INTERVAL 2 SECONDS, sent_at) FROM post_messages"
    )
    batch_times, round_times = (
        dict(conn.execute(statement).fetchall())
        for statement in (batches_sql, rounds_sql)
    )
    events = defaultdict(list)
    for batch, *row in fetch_sql_rows(input_dir, "batch_writes"):
        events[batch_times[batch], "batch", batch].append(row)
    for offset, _, post_id, _, text, score, _ in fetch_sql_rows(
        input_dir, "stream_clean_posts"
    ):
        events[round_times[offset], "round", 0].append(
            (post_id, offset, count_terms(text), score)
        )

    post_counts = Counter()
    overwritten_counts = Counter()
    for (_, event_type, _), rows in sorted(events.items()):
        if event_type == "batch":
            store |= {row[0]: row for row in rows}
            overwritten_counts.update(
                {row[0]: post_counts.pop(row[0], 0) for row in rows}
            )
            continue
        candidates_by_post = defaultdict(list)
        scores_by_headline = defaultdict(list)
        for post_id, offset, terms, score in rows:
            for key, row in store.items():
                if (similarity := cosine_similarity(terms, count_terms(row[2]))) > 0.25:
                    candidates_by_post[post_id].append(
                        (-similarity, key, -offset, score)
                    )
        for _, key, _, score in map(min, candidates_by_post.values()):
            scores_by_headline[key].append(score)
        for key, post_scores in scores_by_headline.items():
            post_counts[key] += len(post_scores)
            if store[key][3] is not None:
                store[key][3] = max(
                    MIN_BIGINT,
                    min(
                        len(post_scores) * store[key][3] + sum(post_scores), MAX_BIGINT
                    ),
                )
    return [
        (*row, post_counts[key], overwritten_counts[key]) for key, row in store.items()
    ]


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
def test_replay_matches_reference_implementation(spark, awkward_dir, tables):
    input_dir = awkward_dir if tables == "awkward" else data_dir(tables)
    expected = reference_replay(input_dir)
    assert any(row[-2] for row in expected)
    assert_same_rows(
        collect_sorted_rows(replay_topics_in_time_order(spark, input_dir)), expected
    )


def test_posts_match_store_state_as_of_event_time(spark, tmp_path):
    def make_post(offset: int, seconds: int, text: str) -> tuple:
        return make_message(
            offset,
            at(seconds=seconds),
            _id=str(offset),
            text=text,
            source="social",
            score=offset,
        )

    # All headlines and posts are synthetic. The second batch is sent before the first.
    input_dir = write_tables(
        tmp_path,
        stored_headlines=[
            ("a", "storm", "storm", 10, "wire"),
            ("b", "storm", "storm", 20, "wire"),
        ],
        headline_messages=[
            make_message(0, at(seconds=20), _id="a", text="vote", source="wire"),
            make_message(500, at(seconds=10), _id="a", text="bank", source="wire"),
        ],
        post_messages=[
            make_post(1, 9, "storm"),  # assigned to a, then overwritten
            make_post(
                2, 10, "storm"
            ),  # assigned to b, since the batch with the same timestamp is applied first
            make_post(3, 19, "vote"),  # arrives before its matching headline
            make_post(4, 19, "bank"),  # overwritten
            make_post(5, 21, "vote"),
        ],
    )
    assert collect_sorted_rows(replay_topics_in_time_order(spark, input_dir)) == [
        ("a", "vote", "vote", 1005, "wire", 1, 2),
        ("b", "storm", "storm", 22, "wire", 1, 0),
    ]
