"""Vectorised helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in input order, each with its index into `distinct` and its source row."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array, trim: str = "") -> TokenizedWords:
    """Split `texts` on ASCII whitespace and strip the `trim` characters from both ends of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.ascii_trim(word_lists.flatten(), trim) if trim else word_lists.flatten()
    non_empty = sizes(words) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        get_parent_indices(sizes(word_lists))[non_empty],
    )


def sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list `lengths`."""
    return np.arange(len(lengths), dtype=np.int32).repeat(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list `lengths` to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a ListArray from flat `values` and list `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges defined by `starts` and `stops`."""
    lengths = stops - starts
    indices = (stops - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def split_batches(
    batches: Batches,
    column: str,
    limit: int,
    cost: Callable[[pa.Array], np.ndarray] = sizes,
) -> Iterator[pa.RecordBatch]:
    """Split `batches` evenly so that the `cost` of `column` per slice exceeds `limit` by at most one row.

    Spark sizes batches by row count, which is a poor proxy for the memory needed to process them.
    """
    for batch in filter(len, batches):
        cumulative_cost = lengths_to_offsets(cost(batch[column]))
        n_slices = max(1, -(-cumulative_cost[-1] // limit))
        slice_ids = cumulative_cost[:-1] * n_slices // (cumulative_cost[-1] + 1)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)


def merge_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the `left` and `right` nodes in place, so `parents` maps each node to its component's minimum."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents
