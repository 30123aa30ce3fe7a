"""Hidden Markov model over integer symbols, trained on Spark with the Baum-Welch algorithm."""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    get_parent_indices,
    sizes,
    split_batches,
)

_SYMBOLS_AT_ONCE = 2**18
_INITIAL_SELF_TRANSITION_PROB = 0.9
_PRIOR_COUNT = 0.25


class Hmm(NamedTuple):
    """HMM parameters: start, transition and emission (symbols x states) probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Initialize with high self-transition probabilities and randomly perturbed `frequencies` as emissions."""
        noise = np.random.default_rng(seed).exponential(
            size=(len(frequencies), n_states)
        )
        emissions = frequencies[:, None] * noise
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths. Sequences must be non-empty."""
        steps = _Steps.of(sequences)
        _, scales = self._forward(steps)
        return np.bincount(steps.sequences, np.log10(scales), len(sequences))

    def expected_counts(self, sequences: pa.Array) -> "Hmm":
        """Compute each parameter's expected count with forward-backward. Sequences must be non-empty."""
        steps = _Steps.of(sequences)
        posterior, scales = self._forward(steps)
        weighted_backward = self.emissions.take(steps.symbols, axis=0)
        weighted_backward /= scales[:, None]
        transition_weights = np.zeros_like(self.transitions)
        for (next_start, next_stop), (start, _) in pairwise(reversed(steps.spans)):
            active = slice(start, start + next_stop - next_start)
            next_weighted = weighted_backward[next_start:next_stop]
            transition_weights += posterior[active].T.dot(next_weighted)
            backward = next_weighted.dot(self.transitions.T)
            weighted_backward[active] *= backward
            posterior[active] *= backward
        emission_counts = [
            np.bincount(steps.symbols, state_probs, len(self.emissions))
            for state_probs in posterior.T
        ]
        start_counts = posterior[: len(sequences)].sum(axis=0)
        return Hmm(
            start_counts,
            transition_weights * self.transitions,
            np.column_stack(emission_counts),
        )

    def _forward(self, steps: "_Steps") -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass and return the filtered state probabilities and scaling factors.

        Each factor is the probability of a symbol given the preceding ones. Normalizing by it prevents underflow.
        """
        forward = self.emissions.take(steps.symbols, axis=0)
        scales = np.empty((len(steps.symbols), 1))
        ones = np.ones((len(self.start), 1))
        predicted = self.start[None, :]
        for start, stop in steps.spans:
            step_probs = forward[start:stop]
            step_probs *= predicted[: stop - start]
            step_probs /= step_probs.dot(ones, out=scales[start:stop])
            predicted = step_probs.dot(self.transitions)
        return forward, scales[:, 0]


def baum_welch(
    sequences_df: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    iterations: int,
    seed: int,
) -> Hmm:
    """Train an HMM on the `symbols` column of non-empty arrays, given the marginal symbol `frequencies`.

    Each iteration sums the expected counts per partition, then aggregates them by parameter cell.
    A weak prior, proportional to `frequencies` for emissions, keeps every probability above zero.
    """
    model, symbols_df = Hmm.initial(frequencies, n_states, seed), sequences_df.select(
        "symbols"
    )
    for _ in range(iterations):
        partial_counts_df = symbols_df.mapInArrow(
            partial(_compute_expected_counts, model=model), "cell bigint, count double"
        )
        cell_totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(sum(param.size for param in model))
        counts[cell_totals["cell"].to_numpy()] = cell_totals["count"].to_numpy()
        start, transitions, emissions = np.split(
            counts.reshape(-1, n_states), [1, 1 + n_states]
        )
        start = start[0] + _PRIOR_COUNT
        transitions = transitions + _PRIOR_COUNT
        emissions = emissions + _PRIOR_COUNT * len(frequencies) * frequencies[:, None]
        model = Hmm(
            start / start.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )
    return model


def with_likelihood(sequences_df: DataFrame, model: Hmm) -> DataFrame:
    """Replace the `symbols` column of non-empty arrays with each row's `log10_likelihood`."""

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "symbols", _SYMBOLS_AT_ONCE):
            log_likelihoods = pa.array(model.log10_likelihoods(batch["symbols"]))
            yield batch.drop_columns("symbols").append_column(
                "log10_likelihood", log_likelihoods
            )

    schema = (
        sequences_df.drop("symbols").withColumn("log10_likelihood", lit(0.0)).schema
    )
    return sequences_df.mapInArrow(score_batches, schema.toNullable())


class _Steps(NamedTuple):
    """Sequences packed in time-major order, so each time step is vectorized across sequences.

    Each entry in `spans` is the index range of one time step's symbols, longest sequence first.
    The sequences still active at the next step therefore form a prefix of the span.
    """

    symbols: np.ndarray
    sequences: np.ndarray
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, sequences: pa.Array) -> "_Steps":
        lengths = sizes(sequences)
        n_active = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        offsets = lengths_to_offsets(n_active)
        time_steps = get_parent_indices(n_active)
        row_indices = np.argsort(-lengths, kind="stable")[
            np.arange(offsets[-1]) - offsets[time_steps]
        ]
        symbols = sequences.flatten().to_numpy()[
            lengths_to_offsets(lengths)[row_indices] + time_steps
        ]
        return cls(
            symbols.astype(np.intp), row_indices, list(pairwise(offsets.tolist()))
        )


def _compute_expected_counts(batches: Batches, model: Hmm) -> Batches:
    counts = np.zeros(sum(param.size for param in model))
    for batch in split_batches(batches, "symbols", _SYMBOLS_AT_ONCE):
        counts += np.vstack(model.expected_counts(batch["symbols"])).ravel()
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})
