"""Test the hidden Markov model against path enumeration, and document scores against unigram counts."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from newsloom.llm import hmm, language_model
from newsloom.llm.hmm import Hmm, baum_welch
from newsloom.llm.language_model import score_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


def reference_tokenize(text: str | None) -> list[str | None]:
    return [
        *re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        ),
        None,
    ]


def test_likelihoods_and_expected_counts_match_sums_over_all_paths():
    rng = np.random.default_rng(11)
    model = Hmm(
        rng.dirichlet([1] * 3),
        rng.dirichlet([1] * 3, 3),
        rng.dirichlet([1] * 4, 3).T.copy(),
    )
    counts = Hmm(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in SEQUENCES:
        path_probabilities = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            counts.start[path[0]] += probability / likelihoods[-1]
            np.add.at(
                counts.transitions,
                (list(path[:-1]), list(path[1:])),
                probability / likelihoods[-1],
            )
            np.add.at(
                counts.emissions, (symbols, list(path)), probability / likelihoods[-1]
            )

    assert model.log10_likelihoods(pa.array(SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, expected in zip(model.expected_counts(pa.array(SEQUENCES)), counts):
        assert actual == pytest.approx(expected)


def test_training_learns_hidden_states_regardless_of_partitioning(spark):
    rng = random.Random(12)
    sequences = [
        [2 * (run % 2) + rng.randrange(2) for run in range(6) for _ in range(20)]
        for _ in range(30)
    ]
    sequences_df = create_df(
        spark, "symbols array<int>", [(symbols,) for symbols in sequences]
    )
    single_partition_model, multi_partition_model = (
        baum_welch(
            sequences_df.repartition(n), np.full(4, 0.25), 2, iterations=6, seed=0
        )
        for n in (1, 3)
    )
    assert all(
        left == pytest.approx(right)
        for left, right in zip(single_partition_model, multi_partition_model)
    )
    # A symbol costs two bits without hidden states, and one bit plus a small transition cost with them.
    assert (
        -single_partition_model.log10_likelihoods(pa.array(sequences)).mean()
        / 120
        / math.log10(2)
        < 1.35
    )


def test_joined_and_broadcast_counts_match_brute_force_and_model_beats_unigram_baseline(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_SLICE_BYTES", 20_000)
    monkeypatch.setattr(hmm, "_SYMBOLS_AT_ONCE", 5_000)
    rng = random.Random(13)
    rows = generate_edge_case_documents() + [
        document(500 + n, generate_prose(rng, 400, ["aa", "bb"][n % 2]))
        for n in range(100)
    ]
    held_out_mask = [
        row[0] is not None and row[0] > 0 and row[0] % 5 == 1 for row in rows
    ]
    counts = Counter(
        token
        for row, is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for token in reference_tokenize(row[1])
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for row, is_held_out in zip(rows, held_out_mask):
        token_counts = [counts[token] for token in reference_tokenize(row[1])]
        baseline = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                row[0],
                is_held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                baseline,
            )
        )

    docs = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)
    held_out = col("doc_id") % 5 == 1
    joined_scores, broadcast_scores = (
        collect_sorted_rows(
            score_documents(
                docs, held_out, iterations=3, word_symbols=50, frequent_words=n
            )
        )
        for n in (50, 10**5)
    )
    assert_same_rows([row[:-1] for row in joined_scores], expected)
    assert_same_rows(joined_scores, broadcast_scores)
    assert all(math.isfinite(row[-1]) and row[-1] < 0 for row in joined_scores)
    # Identifying the language gains 0.11 in log10 likelihood per token for the majority language
    # (77% of the corpus) and 0.64 for the other.
    gains = [
        (score - baseline) / n
        for doc_id, is_held_out, n, _, _, baseline, score in joined_scores
        if is_held_out and doc_id >= 500
    ]
    assert min(gains) > 0 and np.mean(gains) > 0.25


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [document(1, "Ka lo"), document(2, None)])
    scores = collect_sorted_rows(score_documents(docs, lit(True), iterations=1))
    assert [row[:-1] for row in scores] == [
        (1, True, 3, 0, 0, 0.0),
        (2, True, 1, 0, 0, 0.0),
    ]
    assert all(math.isfinite(row[-1]) and row[-1] < 0 for row in scores)
    assert (
        score_documents(
            create_df(spark, DOCUMENTS_SCHEMA, []), lit(False), iterations=1
        ).collect()
        == []
    )
