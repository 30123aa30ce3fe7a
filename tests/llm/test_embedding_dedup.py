"""Tests that compare near-duplicate vector detection with brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm.embedding_dedup import (
    Quantised,
    group_vectors,
    find_candidate_pairs,
    quantise,
    verify_candidate_pairs,
)
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    reference_connected_components,
    min_non_null,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def random_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def is_near_duplicate(left: list | None, right: list | None) -> bool:
    if not left or not right or len(left) != len(right) or None in left + right:
        return False
    if not (any(left) and any(right) and all(map(math.isfinite, left + right))):
        return False
    return (
        math.fsum(
            x / math.hypot(*left) * (y / math.hypot(*right))
            for x, y in zip(left, right)
        )
        >= 0.9
    )


@pytest.mark.parametrize("block_rows", [8192, 40, 55])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(8)
    bases = rng.normal(size=(40, 24))
    near_threshold = [
        random_vector_at_cosine(rng, base, 0.9 + delta)
        for base in bases
        for delta in (-1e-9, 1e-9)
    ]
    cluster = [random_vector_at_cosine(rng, bases[0], 0.95) for _ in range(60)]
    vectors = [
        vector.tolist()
        for vector in [
            *bases,
            *near_threshold,
            *cluster,
            bases[1] * 1e200,
            bases[1] * 1e-200,
        ]
    ]
    vectors += [vectors[2]] * 5 + [[1.0, 0.0], [1.0, 0.1], [-1.0, 0.0], [1.0, -0.0]]
    vectors += [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(vectors),
        (3, vectors[3]),
        (None, vectors[4]),
        (None, [5.0, 5.0, 5.0]),
    ]

    links = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_near_duplicate(rows[i][1], rows[j][1])
    ]
    components = reference_connected_components(range(len(rows)), links)
    expected = []
    for index, (vec_id, _) in enumerate(rows):
        component_id = min_non_null(rows[member][0] for member in components[index])
        expected.append(
            (
                vec_id,
                sum(index in link for link in links),
                component_id,
                vec_id == component_id,
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            group_vectors(
                create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, rows),
                block_rows=block_rows,
            )
        ),
        expected,
    )


@pytest.mark.parametrize("dimension", [3, 64, 1500])
def test_error_bound_gives_no_false_negatives_and_few_false_positives(dimension):
    rng = np.random.default_rng(9)
    # One large component maximises the quantisation error of the others.
    bases = rng.normal(size=(150, dimension)) * np.append(12, np.ones(dimension - 1))
    vectors = np.vstack(
        [bases, [random_vector_at_cosine(rng, base, 0.9 + 1e-12) for base in bases]]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = Quantised.from_arrow(quantise(pa.array(vectors.tolist())))
    is_candidate = np.zeros_like(cosines, bool)
    for rows, columns in find_candidate_pairs(quantised, quantised, 0.9):
        is_candidate[rows, columns] = True
    assert quantised.codes.dtype == np.int8 and is_candidate[cosines >= 0.9].all()
    assert cosines[is_candidate].min() > 0.9 - 4.5 * quantised.errors.max()


def test_links_vectors_exactly_at_cosine_threshold(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])]
    vectors = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    assert collect_sorted_rows(group_vectors(vectors)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_dense_matrix_verification_matches_pairwise_verification():
    rng = np.random.default_rng(11)
    centre = rng.normal(size=48)
    left = centre * rng.uniform(0.1, 10, (20, 1))
    right = np.array(
        [
            random_vector_at_cosine(rng, centre, 0.9 + delta)
            for delta in (-1e-9, 0, 1e-9) * 20
        ]
    )
    rows, columns = np.indices((len(left), len(right))).reshape(2, -1)

    batched = verify_candidate_pairs(left, right, rows, columns, 0.9)

    pairwise = [
        verify_candidate_pairs(left, right, rows[[n]], columns[[n]], 0.9)[0]
        for n in range(len(rows))
    ]
    assert batched.tolist() == pairwise
    assert (
        not batched[0::3].any() and 0 < batched[1::3].mean() < 1 and batched[2::3].all()
    )


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    rng, n_vectors = np.random.default_rng(12), 4000
    cluster = rng.normal(size=64) + rng.normal(scale=0.01, size=(n_vectors, 64))
    groups = group_vectors(
        create_df(spark, VECTORS_SCHEMA, enumerate(cluster.tolist())), block_rows=1500
    )
    assert collect_sorted_rows(groups.groupBy("n_links", "component_id").count()) == [
        (n_vectors - 1, 0, n_vectors)
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_vectors(create_df(spark, VECTORS_SCHEMA, [])).collect() == []
