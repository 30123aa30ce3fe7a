"""Test the accuracy of the co-trained quality classifier on documents with held-out labels."""

import random

import pytest

from newsloom.llm import quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
    generate_prose,
)
from tests.support import create_df, collect_sorted_rows

N_DOCS, N_LABELLED = 900, 120


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a synthetic low-quality variant of the text."""
    words = text.split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * len(words)),
    ]
    return rng.choice(variants)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], dict[int, bool]]:
    """Generate documents and their ground-truth labels.

    The "farm" source is mostly low quality. The "mill" source is entirely low quality and has no training labels.
    """
    rng, rows, is_good = random.Random(7), [], {}
    for index in range(N_DOCS):
        doc_id = 1000 + index
        lang = rng.choice(["aa", "bb"])
        source = rng.choice(
            ["web", "books", "wire", "farm"] + ["mill"] * (index >= N_LABELLED)
        )
        is_good[doc_id] = rng.random() < {"farm": 0.15, "mill": 0}.get(source, 0.97)
        text = generate_prose(rng, rng.randint(30, 300), lang)
        rows.append(
            document(
                doc_id,
                text if is_good[doc_id] else corrupt_text(rng, text),
                lang,
                source,
            )
        )
    return rows, is_good


@pytest.fixture(scope="module")
def labels(spark, corpus):
    label_rows = [
        (doc_id, int(is_good))
        for doc_id, is_good in list(corpus[1].items())[:N_LABELLED]
    ]
    return create_df_with_conflicting_columns(
        spark,
        LABELS_SCHEMA,
        [*label_rows, label_rows[0], (None, 0), (1500, None), (10**9, 0)],
    )


def test_classifies_unlabelled_documents_and_filter_matches_scores(
    spark, corpus, labels
):
    rows, is_good = corpus
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, rows + generate_edge_case_documents()
    )
    scores = quality.score_documents(docs, labels).collect()
    assert len(scores) == N_DOCS + len(generate_edge_case_documents()) and all(
        0 <= row.quality <= 1 for row in scores
    )

    unlabelled = [row for row in scores if (row.doc_id or 0) >= 1000 + N_LABELLED]
    assert sum(row.kept == is_good[row.doc_id] for row in unlabelled) >= 0.98 * len(
        unlabelled
    )
    assert sum(
        (row.quality - is_good[row.doc_id]) ** 2 for row in unlabelled
    ) < 0.02 * len(unlabelled)

    filtered_df = quality.drop_low_quality(docs.repartition(2), labels)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == sorted(
        [(row.doc_id,) for row in scores if row.kept], key=str
    )


def test_metadata_view_learns_unlabelled_source_from_content_pseudo_labels(
    spark, corpus, labels
):
    examples = quality.build_labelled_features(
        create_df(spark, DOCUMENTS_SCHEMA, corpus[0]), labels
    )
    mill_examples = examples.filter(
        examples.doc_id.isin([row[0] for row in corpus[0] if row[3] == "mill"])
    )

    def predict_mill_log_odds(model: quality.QualityModel) -> list[float]:
        return [
            log_odds
            for (log_odds,) in mill_examples.select(
                model.views["metadata"].of_column("metadata")
            ).collect()
        ]

    baseline_model = quality.co_train(examples, quality.CoTrainingConfig(rounds=0))
    co_trained_model = quality.co_train(
        examples, quality.CoTrainingConfig(rounds=2, pseudo_labels=250)
    )
    assert (
        max(predict_mill_log_odds(co_trained_model))
        < 0
        < min(predict_mill_log_odds(baseline_model))
    )
    assert (
        400 < co_trained_model.received["metadata"] <= 500
        and co_trained_model.received["content"] > 0
    )


def test_empty_labels_keep_all_documents_and_empty_input_returns_no_rows(spark, labels):
    config = quality.CoTrainingConfig(rounds=1)
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [document(1, "Ka lo."), document(2, None, None, None)]
    )
    scores = quality.score_documents(
        docs, create_df(spark, LABELS_SCHEMA, []), training=config
    )
    assert collect_sorted_rows(scores.select("doc_id", "quality", "kept")) == [
        (1, 0.5, True),
        (2, 0.5, True),
    ]
    assert (
        quality.score_documents(
            create_df(spark, DOCUMENTS_SCHEMA, []), labels, training=config
        ).collect()
        == []
    )
