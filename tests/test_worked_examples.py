"""Test ties, thresholds and window boundaries on synthetic rows with hand-computed results."""

import math

import pytest

from newsloom.plans import catalog
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_message,
    collect_sorted_rows,
    side_by_side,
    write_tables,
)

TUNNEL_HEADLINE = "mayor opens tunnel today"
TEXTS = {
    1: TUNNEL_HEADLINE,
    2: TUNNEL_HEADLINE,
    # 3 has a cosine similarity of 1/2 with both TUNNEL_HEADLINE and 4, which share no terms.
    3: "tunnel today floods badly",
    4: "floods badly hit farms",
    # 5 and 6 have a cosine similarity of exactly 3/10, so they do not match. Both narrowly match 7.
    5: "k1 k2 k3 a4 a5 a6 a7 a8 a9 a10",
    6: "k1 k2 k3 b4 b5 b6 b7 b8 b9 b10",
    7: "k1 k2 k3 c4 c5 c6 c7 c8 c9",
    8: TUNNEL_HEADLINE,
    9: None,
}
SIMILARITY_ABOVE_THRESHOLD = 3 / math.sqrt(90)
SOURCES_AND_TIMESTAMPS = {
    1: ("cards", START),
    2: ("wire", START),
    3: ("search", at(hours=1)),
    4: ("cards", at(hours=2)),
    5: ("cards", at(hours=3)),
    6: ("wire", at(hours=3)),
    7: ("search", at(days=1)),
    8: ("cards", at(days=1, seconds=-1)),
    9: ("wire", START),
}
# All of these messages use TUNNEL_HEADLINE as their text.
HEADLINES = [
    ("h1", "cards", at(minutes=30, microseconds=-1)),
    ("h1", "cards", at(minutes=30)),
    ("h1", "cards", at(minutes=90)),
    ("h1", "cards", at(minutes=150, microseconds=1)),
    ("h2", "wire", at(days=1)),
    ("h3", "search", at(days=1, microseconds=1)),
    ("h1", "cards", START),
]
POSTS = [
    ("p1", "mayor opens", at(hours=-12)),
    ("p1", "mayor opens", START),
    ("p2", "mayor opens", at(hours=-12, microseconds=-1)),
    ("p3", "mayor opens", at(hours=12)),
    # Cosine similarity with TUNNEL_HEADLINE is exactly 1/4, so this post does not match.
    ("p4", "mayor eats green soup", START),
]
OBSERVATIONS = [
    (1, "tunnel", START, 10),
    (2, "tunnel", at(minutes=30), 10),
    (2, "tunnel", at(minutes=30), 10),
    (3, "tunnel", at(minutes=60, microseconds=1), 11),
    (4, "Tunnel", at(minutes=45), 10),
]

EXPECTED = {
    "story_clusters": [(n, 1, 5) for n in (1, 2, 3, 4, 8)]
    + [(n, 5, 3) for n in (5, 6, 7)],
    "story_lineage": [
        (1, None, 1, 0),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 3, 1, 2),
        (5, None, 5, 0),
        (6, None, 6, 0),
        (7, 5, 5, 1),
        (8, 2, 1, 2),
    ],
    "related_headlines": [
        *[(n, 1, 3, 0.5) for n in (1, 2, 4, 8)],
        *[(3, rank, n, 0.5) for rank, n in enumerate((1, 2, 4, 8), 1)],
        *[(n, 1, 7, SIMILARITY_ABOVE_THRESHOLD) for n in (5, 6)],
        *[(7, rank, n, SIMILARITY_ABOVE_THRESHOLD) for rank, n in enumerate((5, 6), 1)],
    ],
    "daily_front_page": [
        (START.date(), 1, 3, TEXTS[3], 3000, 4),
        (START.date(), 2, 5, TEXTS[5], 2000, 1),
        (START.date(), 3, 6, TEXTS[6], 2000, 1),
        (at(days=1).date(), 1, 7, TEXTS[7], 3000, 2),
    ],
    "publisher_overlap": [
        ("cards", "wire", 4, 2, 0.5, 0, -43199.5),
        ("cards", "search", 4, 4, 1.0, 2, 0.0),
        ("wire", "cards", 2, 1, 0.5, 0, 0.0),
        ("wire", "search", 2, 2, 1.0, 2, 39600.0),
        ("search", "cards", 2, 2, 1.0, 0, -39600.0),
        ("search", "wire", 2, 2, 1.0, 0, -39600.0),
    ],
    "stream_source_counts": [
        (START, "cards", 2, at(minutes=30, microseconds=-1)),
        (at(minutes=30), "cards", 1, at(minutes=30)),
        (at(minutes=90), "cards", 1, at(minutes=90)),
        (at(minutes=150), "cards", 1, at(minutes=150, microseconds=1)),
        (at(days=1), "wire", 1, at(days=1)),
        (at(days=1), "search", 1, at(days=1, microseconds=1)),
    ],
    "stream_feed_silences": [
        ("cards", at(minutes=90), at(minutes=150, microseconds=1)),
        ("cards", at(minutes=150, microseconds=1), None),
    ],
    "stream_trend_sessions": [
        ("tunnel", START, at(minutes=30), 2, 1),
        (
            "tunnel",
            at(minutes=60, microseconds=1),
            at(minutes=60, microseconds=1),
            1,
            1,
        ),
        ("Tunnel", at(minutes=45), at(minutes=45), 1, 1),
    ],
    "stream_cross_batch_corroboration": [
        ("h1", "cards", TUNNEL_HEADLINE, 1, 2000),
        ("h2", "wire", TUNNEL_HEADLINE, 2, 3000),
        ("h3", "search", TUNNEL_HEADLINE, 1, 2000),
    ],
    "stream_headline_post_join": [
        ("h1", "cards", TUNNEL_HEADLINE, START, 1, 2),
        ("h2", "wire", TUNNEL_HEADLINE, at(days=1), 1, 0),
        ("h3", "search", TUNNEL_HEADLINE, at(days=1, microseconds=1), 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        headline_archive=[
            (n, f"h{n}", TEXTS[n], source, None, timestamp)
            for n, (source, timestamp) in SOURCES_AND_TIMESTAMPS.items()
        ],
        headline_messages=[
            make_message(
                offset, timestamp, _id=key, text=TUNNEL_HEADLINE, source=source
            )
            for offset, (key, source, timestamp) in enumerate(HEADLINES)
        ],
        post_messages=[
            make_message(
                offset, timestamp, _id=key, text=text, source="social", score=1
            )
            for offset, (key, text, timestamp) in enumerate(POSTS)
        ],
        post_results=[
            (result_id, result_id, trend, timestamp, post_id)
            for result_id, trend, timestamp, post_id in OBSERVATIONS
        ],
    )
    with side_by_side(
        request,
        lambda name: collect_sorted_rows(catalog.queries()[name](spark, input_dir)),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
