"""Test Pfair mixing against a slot-by-slot reference scheduler."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

import pytest

from newsloom.llm.mixing import (
    Mixture,
    schedule_block_spans,
    mix,
    pack_blocks,
    build_pfair_period,
    schedule_documents,
    compute_temperature_weights,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
)
from tests.support import create_df, collect_sorted_rows


def reference_schedule(weights: dict, n_slots: int) -> list[tuple]:
    """Return the (source, block, release, deadline) scheduled in each slot."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        next_blocks = [
            (
                s,
                block_counts[s],
                floor(block_counts[s] / w),
                ceil((block_counts[s] + 1) / w),
            )
            for s, w in shares.items()
        ]
        schedule.append(
            min(
                (block for block in next_blocks if block[2] <= slot),
                key=lambda block: block[3],
            )
        )
        block_counts[schedule[-1][0]] += 1
    return schedule


def test_each_source_stays_within_one_block_of_its_share():
    rng = random.Random(14)
    for _ in range(60):
        weights = [rng.choice([1, 2, 3, 7, 40]) for _ in range(rng.randint(1, 9))]
        block_counts = Counter()
        for n_slots, (scheduled_source, _) in enumerate(build_pfair_period(weights), 1):
            block_counts[scheduled_source] += 1
            assert all(
                abs(block_counts[s] - Fraction(n_slots * w, sum(weights))) < 1
                for s, w in enumerate(weights)
            )
        assert [block_counts[source] for source in range(len(weights))] == weights


def test_block_slots_match_earliest_deadline_first_across_periods(spark):
    sources = ["hot"] * 300 + ["mid"] * 80 + ["rare"] * 20 + ["unwanted"] * 5
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [document(n, "123456789", source=name) for n, name in enumerate(sources)],
    )
    weights = {"hot": 5, "mid": 3, "rare": 2}
    schedule = schedule_documents(
        docs, Mixture({**weights, "absent": 9}, total_chars=3000, block_chars=30)
    ).collect()

    blocks = sorted(
        {
            (entry.slot, entry.source, entry.block, entry.release, entry.deadline)
            for entry in schedule
        }
    )
    assert blocks == [
        (slot, *block) for slot, block in enumerate(reference_schedule(weights, 100))
    ]
    assert Counter((entry.source, entry.epoch) for entry in schedule) == {
        ("hot", 0): 150,
        ("mid", 0): 80,
        ("mid", 1): 10,
        **{("rare", epoch): 20 for epoch in range(3)},
    }
    assert len({(entry.doc_id, entry.epoch) for entry in schedule}) == 300


def test_default_weights_respect_the_epoch_limit(spark):
    sources = ["hot"] * 990 + ["rare"] * 10
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [document(n, "123456789", source=name) for n, name in enumerate(sources)],
    )
    schedule = (
        schedule_documents(docs, Mixture(block_chars=10)).orderBy("slot").collect()
    )

    assert {(entry.source, entry.target_share) for entry in schedule} == {
        ("hot", 0.96),
        ("rare", 0.04),
    }
    assert [entry.slot for entry in schedule] == list(range(1000))
    cumulative_rare_blocks = accumulate(entry.source == "rare" for entry in schedule)
    assert all(
        abs(n_blocks - Fraction(n_slots, 25)) < 1
        for n_slots, n_blocks in enumerate(cumulative_rare_blocks, 1)
    )


def test_hot_source_keeps_its_share_among_thousands_of_small_sources(spark):
    rows = [document(n, "x" * (99 + n % 50), source=f"site{n}") for n in range(12_000)]
    rows += [document(12_000 + n, "x" * 99, source="hot") for n in range(7_500)]
    source_chars = Counter()
    scheduled_chars = Counter()
    for _, text, _, source, _ in rows:
        source_chars[source] += len(text) + 1
    schedule = schedule_documents(create_df(spark, DOCUMENTS_SCHEMA, rows)).collect()
    for entry in schedule:
        scheduled_chars[entry.source] += entry.size

    expected_share = source_chars["hot"] ** 0.5 / sum(
        size**0.5 for size in source_chars.values()
    )
    assert next(
        entry.target_share for entry in schedule if entry.source == "hot"
    ) == pytest.approx(expected_share, rel=0.02)
    assert scheduled_chars["hot"] == pytest.approx(
        expected_share * source_chars.total(), rel=0.02
    )
    assert (
        scheduled_chars.keys() == source_chars.keys()
        and scheduled_chars.total() >= source_chars.total()
    )
    assert all(entry.release <= entry.slot < entry.deadline for entry in schedule)


def test_redistributes_the_share_of_an_exhausted_source(spark):
    sources = ["hot"] * 300 + ["mid"] * 95 + ["rare"] * 5
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [document(n, "123456789", source=name) for n, name in enumerate(sources)],
    )
    weights = {"hot": 3, "mid": 1, "rare": 4}
    for total_chars, expected in ((None, (285, 95, 20)), (10**6, (1200, 380, 20))):
        schedule = schedule_documents(
            docs, Mixture(weights, total_chars, block_chars=10)
        ).collect()
        assert Counter(entry.source for entry in schedule) == dict(
            zip(weights, expected)
        )


def test_rejects_unrepresentable_default_weights():
    with pytest.raises(ValueError, match="cannot represent"):
        compute_temperature_weights({f"site{n}": 10**9 // n for n in range(1, 400_000)})


def test_edge_case_rows_have_contiguous_positions_and_are_mixed_in_schedule_order(
    spark,
):
    rows = generate_edge_case_documents()
    docs = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
    mixture = Mixture(block_chars=2000)
    schedule = schedule_documents(docs, mixture).orderBy("slot", "position").collect()
    assert {entry.source for entry in schedule} == {row[3] for row in rows}
    assert all(
        entry.release <= entry.slot < entry.deadline and entry.epoch < 4
        for entry in schedule
    )
    for source in {row[3] for row in rows}:
        size_by_position = Counter()
        for entry in schedule:
            size_by_position[entry.position] += entry.size * (entry.source == source)
        positions = sorted(+size_by_position)
        assert positions == [
            0,
            *accumulate(size_by_position[position] for position in positions[:-1]),
        ]

    mixed = mix(docs.repartition(5), mixture)
    assert mixed.columns == docs.columns
    mixed_rows = [tuple(row[:5]) for row in mixed.collect()]
    assert [(row[0], row[3]) for row in mixed_rows] == [
        (entry.doc_id, entry.source) for entry in schedule
    ]
    assert set(mixed_rows) <= set(rows)


def test_character_counts_stay_within_one_block_of_share_regardless_of_document_length(
    spark,
):
    rng = random.Random(15)
    weights = {"hot": 6, "mid": 3, None: 1}
    block_chars = 50
    n_slots = 400
    lengths = [rng.choice([0, 3, 49, 50, 99, 1500]) for _ in range(120)]
    rows = [
        document(n, "x" * length, source=list(weights)[n % 3])
        for n, length in enumerate(lengths)
    ]
    spans = schedule_block_spans(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        Mixture(weights, block_chars * n_slots, block_chars),
    ).collect()

    chars_by_source = Counter()
    chars_by_doc_epoch = Counter()
    for slot in range(n_slots):
        for span in spans:
            chars_by_source[span.source] += span.chars * (span.slot == slot)
        assert chars_by_source.total() == (slot + 1) * block_chars
        assert all(
            abs(chars_by_source[name] - chars_by_source.total() * weight / 10)
            < block_chars
            for name, weight in weights.items()
        )
    for span in spans:
        chars_by_doc_epoch[span.doc_id, span.epoch] += span.chars
    assert all(
        chars == lengths[doc_id] + 1
        for (doc_id, _), chars in chars_by_doc_epoch.items()
    )


def test_packed_blocks_concatenate_the_text_of_their_spans(spark):
    rows = [
        row for row in generate_edge_case_documents() if row[0] not in (None, 7)
    ] + [document(None, "a🙂" * 20_000)]
    docs = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
    mixture = Mixture({"web": 1, "books": 1, None: 1}, 10**6, 9000)
    texts = {row[0]: (row[1] or "") + "¶" for row in rows}
    expected = {}
    for span in (
        schedule_block_spans(docs, mixture).orderBy("slot", "position").collect()
    ):
        doc_ids, text = expected.get(
            block_key := (span.slot, span.source, span.block), ([], "")
        )
        expected[block_key] = [*doc_ids, span.doc_id], text + texts[span.doc_id][
            span.start :
        ][: span.chars]

    packed = pack_blocks(docs, mixture, separator="¶").orderBy("slot").collect()

    assert [(row[:3], row[3:]) for row in packed] == list(expected.items())
    assert {None, 400, 401, 404} <= {doc_id for row in packed for doc_id in row.doc_ids}
    assert pack_blocks(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    assert schedule_block_spans(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_single_source_is_only_reordered_and_empty_input_returns_no_rows(spark):
    rows = [document(n, "x" * n) for n in range(30)] + [document(3, "xxx")]
    assert collect_sorted_rows(
        mix(create_df(spark, DOCUMENTS_SCHEMA, rows))
    ) == collect_sorted_rows(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert schedule_documents(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("weight", [0.5, -1, 10**9])
def test_rejects_unschedulable_weights(spark, weight):
    with pytest.raises(ValueError):
        schedule_documents(
            create_df(spark, DOCUMENTS_SCHEMA, [document(1, "x")]),
            Mixture({"web": weight}),
        )
