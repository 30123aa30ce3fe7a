"""Evaluate the models on held-out rows or synthetic texts with known structure."""

import json
import math
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from newsloom.plans.learning import queries as learning
from tests.support import (
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

_SUBJECTS = [
    [f"{subject}{letter}" for letter in "abcdefgh"]
    for subject in ("storm", "vote", "bank")
]


def generate_subject_texts(count: int) -> list[str]:
    """Generate five-word texts, each sampled from a single subject's vocabulary."""
    rng = random.Random(4)
    return [" ".join(rng.sample(_SUBJECTS[i % 3], 5)) for i in range(count)]


def naive_bayes_scores(
    train_rows: list[tuple[str, Counter]], terms: Counter
) -> dict[str, float]:
    """Return each category's unnormalized log posterior given `terms`, with Laplace smoothing."""
    counts_by_category = defaultdict(Counter)
    headline_counts = Counter(category for category, _ in train_rows)
    for category, term_counts in train_rows:
        counts_by_category[category].update(term_counts)
    vocabulary = set().union(*counts_by_category.values())
    return {
        category: math.log(headline_counts[category])
        + sum(
            terms[term]
            * math.log(
                (term_counts[term] + 1) / (term_counts.total() + len(vocabulary))
            )
            for term in vocabulary & set(terms)
        )
        for category, term_counts in counts_by_category.items()
    }


def test_predicted_categories_match_naive_bayes_fit_on_training_set(
    spark, awkward_dir, tmp_path
):
    term_counts = defaultdict(Counter)
    for headline_id, term, tf, _ in fetch_sql_rows(
        awkward_dir, "headline_term_weights"
    ):
        term_counts[headline_id][term] = tf
    labels = {row[0]: row[4] for row in fetch_sql_rows(awkward_dir, "usable_headlines")}
    train_rows = [
        (label, term_counts[headline])
        for headline, label in labels.items()
        if label and headline % 5
    ]

    rows = collect_sorted_rows(
        learning.classify_headline_category(spark, awkward_dir, str(tmp_path))
    )

    assert sorted(row[0] for row in rows) == sorted(labels)
    for headline, _, predicted in rows:
        scores = naive_bayes_scores(train_rows, term_counts[headline])
        assert scores[predicted] == pytest.approx(max(scores.values()))
    is_correct = [
        predicted == labels[headline]
        for headline, split, predicted in rows
        if split == "test"
    ]
    report = json.loads((tmp_path / "evaluation.json").read_text())
    assert report == {
        "test_rows": len(is_correct),
        "accuracy": pytest.approx(mean(is_correct)),
    }


def test_held_out_labels_do_not_leak_into_classifier(spark, awkward_dir, tmp_path):
    connection = connect_duckdb(awkward_dir)
    relabel_sql = (
        "if(headline_id % 5 = 0 AND category != '', 'leaked', category) AS category"
    )
    modified_dir = write_tables(
        tmp_path,
        headline_archive=connection.execute(
            f"SELECT * REPLACE ({relabel_sql}) FROM headline_archive"
        ).fetchall(),
        stop_words=connection.execute("FROM stop_words").fetchall(),
    )
    before = collect_sorted_rows(
        learning.classify_headline_category(spark, awkward_dir)
    )
    after = collect_sorted_rows(
        learning.classify_headline_category(spark, modified_dir)
    )
    assert before == after and any(split == "test" for _, split, _ in after)


def test_future_counts_of_held_out_posts_do_not_leak_into_predictor(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    is_later_test_poll = (
        "id % 5 = 0 AND polled_at > min(polled_at) OVER (PARTITION BY id)"
    )
    inflate_sql = f"SELECT * REPLACE (if({is_later_test_poll}, 777777, retweet_count) AS retweet_count) FROM post_results"
    modified_dir = write_tables(
        tmp_path, post_results=connect_duckdb(input_dir).execute(inflate_sql).fetchall()
    )
    before = sorted(learning.predict_post_engagement(spark, input_dir).collect())
    after = sorted(learning.predict_post_engagement(spark, modified_dir).collect())
    assert [row.last_score for row in before] != [row.last_score for row in after]
    assert [row.predicted for row in before] == pytest.approx(
        [row.predicted for row in after]
    )


def test_headlines_are_assigned_to_nearest_topic_centroid(spark):
    input_dir = data_dir("sf0.01")
    weights_pdf = pd.DataFrame(
        fetch_sql_rows(input_dir, "headline_term_weights"),
        columns=["id", "term", "tf", "weight"],
    )
    doc_term_matrix = weights_pdf.pivot(index="id", columns="term", values="weight")
    vectors = np.nan_to_num(doc_term_matrix.to_numpy())

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's squared distance to its assigned centroid and to the nearest centroid."""
        cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [vectors[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        squared_distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
        return squared_distances[
            np.arange(len(cluster_indices)), cluster_indices
        ], squared_distances.min(axis=1)

    topics = dict(learning.cluster_headline_topics(spark, input_dir).collect())

    assert set(topics) == set(doc_term_matrix.index) and set(topics.values()) == set(
        range(12)
    )
    assert max(Counter(topics.values()).values()) < len(topics) / 2
    assigned_dist, nearest_dist = compute_centroid_distances(
        np.array([topics[headline] for headline in doc_term_matrix.index])
    )
    assert np.mean(assigned_dist - nearest_dist <= 0.001) >= 0.95
    assert (
        assigned_dist.sum()
        < compute_centroid_distances(doc_term_matrix.index.to_numpy() % 12)[0].sum()
    )


def test_predictions_are_finite_for_edge_case_counts(spark, awkward_dir):
    rows = learning.predict_post_engagement(spark, awkward_dir).collect()
    assert rows and all(0 <= row.predicted < math.inf for row in rows)
