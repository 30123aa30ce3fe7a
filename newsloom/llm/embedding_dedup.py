"""Exact near-duplicate detection by cosine similarity, prefiltered with int8 dot products.

A unit vector u is stored as int8 codes q, a scale s, and the norm e of the quantisation error
u - s*q. By Cauchy-Schwarz, the cosine of u and v is within e_u + (1 + e_u) * e_v of the dot product
of their quantised forms. Only pairs whose upper bound reaches the threshold are verified in double
precision, so the result matches a brute-force comparison of all pairs.

Identical vectors are deduplicated first. The distinct vectors are written once, in blocks, and each
task reads one tile (a pair of blocks) at a time. A tile emits link counts and a spanning forest rather
than pairs, so storage is linear in the number of vectors while the number of dot products is quadratic.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from newsloom.llm.batches import (
    Batches,
    to_list_array,
    merge_components,
    lengths_to_offsets,
    get_parent_indices,
    sizes,
)
from newsloom.llm.task_files import iter_parquet_tables
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import lookup
from newsloom.sources.files import Location
from newsloom.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    get_shuffle_partitions,
)

THRESHOLD = 0.9
BLOCK_ROWS = 8192

_STRIP_ROWS = 128
_RECOMPUTE_BATCH_SIZE = 2**20
# Above this density within their rows and columns, candidates are verified with one matrix multiplication.
_DENSITY_THRESHOLD = 0.25
# Allows for rounding error in the bound itself, which is evaluated in single precision.
_TOLERANCE = 1e-5
# Up to this many dimensions, int8 dot products are exactly representable in float32.
_MAX_FLOAT32_DIMENSIONS = 2**24 // 127**2


class Quantised(NamedTuple):
    """Quantised vectors of equal dimension: int8 `codes`, their `scales`, and the L2 norms of their `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def from_arrow(cls, quantised: pa.StructArray) -> "Quantised":
        codes, scales, errors = quantised.flatten()
        return cls(
            codes.flatten().to_numpy().reshape(len(codes), -1),
            scales.to_numpy(),
            errors.to_numpy(),
        )


def group_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding) rows, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Rows are linked if their cosine similarity is at least `threshold`. `n_links` is a row's degree,
    `component_id` is the smallest vec_id in its connected component, and `kept` flags the row with that
    id. Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions are never linked. Each input row produces one output row, and
    duplicate rows are linked to each other. `component_id` is null only if every vec_id in the component
    is null. `block_rows` affects only performance.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"{threshold} is not a cosine")
    df = vectors.select("vec_id", "embedding")
    is_valid = _is_valid_vector(col("embedding"))
    distinct_vectors, metrics = materialize_with_metrics(
        df.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        rows=count("*"),
    )
    links = materialize(
        _find_similarity_links(
            distinct_vectors, metrics["rows"] // block_rows + 1, threshold
        )
    )
    degrees = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    components = connected_components(links.selectExpr("leader AS a", "node AS b"))
    nodes = distinct_vectors.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    component_ids = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    assignments = lookup(nodes, component_ids, ["component"]).selectExpr(
        "embedding", "copies - 1 + zeroifnull(linked) AS n_links", "component_id"
    )
    valid_rows = lookup(df.filter(is_valid), assignments, ["embedding"]).drop(
        "embedding"
    )
    invalid_rows = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.unionByName(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def quantise(vectors: pa.Array) -> pa.Array:
    """Return the int8 codes, scale and error norm of each L2-normalized vector. Inputs must be non-zero and finite."""
    lengths = sizes(vectors)
    row_indices = get_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy().astype(np.float64)
    scaled = values / np.maximum.reduceat(np.abs(values), offsets)[row_indices] * 127
    codes = np.rint(scaled)
    scales = 1 / np.sqrt(np.add.reduceat(scaled**2, offsets))
    errors = scales * np.sqrt(np.add.reduceat((scaled - codes) ** 2, offsets))
    columns = [
        to_list_array(codes.astype(np.int8), lengths),
        pa.array(scales),
        pa.array(errors),
    ]
    return pa.StructArray.from_arrays(columns, ["codes", "scale", "error"])


def find_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of pairs whose cosine may reach `threshold`, one strip of `left` rows at a time."""
    # NumPy has no fast integer matmul, so use a float dtype that represents the dot products exactly.
    dtype = np.float32 if left.codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
    right_codes = right.codes.T.astype(dtype)
    right_scales = right.scales.astype(dtype)
    row_thresholds = (threshold - _TOLERANCE - left.errors) / left.scales
    error_weights = (1 + left.errors) / left.scales
    prefilter_thresholds = row_thresholds - error_weights * right.errors.max()
    for start in range(0, len(left.codes), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        products = left.codes[strip].astype(dtype) @ right_codes
        products *= right_scales
        rows = np.flatnonzero(products.max(axis=1) >= prefilter_thresholds[strip])
        upper_bounds = products[rows] + error_weights[start + rows, None] * right.errors
        candidate_rows, candidate_columns = np.nonzero(
            upper_bounds >= row_thresholds[start + rows, None]
        )
        yield start + rows[candidate_rows], candidate_columns


def verify_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the (`left[rows]`, `right[columns]`) pairs whose float64 cosine reaches `threshold`.

    Dense candidate sets use a single matrix multiplication. That rounds differently, so cosines within
    rounding error of the threshold are recomputed pairwise to keep the result independent of tiling.
    """
    (unique_rows, row_inverse), (unique_columns, column_inverse) = _factorize(
        rows
    ), _factorize(columns)
    dimension = left.shape[1]
    cosines = np.empty(len(rows))
    pending = np.arange(len(rows))
    if len(rows) > max(
        _STRIP_ROWS, _DENSITY_THRESHOLD * len(unique_rows) * len(unique_columns)
    ):
        cosines = (
            _l2_normalize(left[unique_rows]) @ _l2_normalize(right[unique_columns]).T
        )[row_inverse, column_inverse]
        pending = np.flatnonzero(
            np.abs(cosines - threshold) <= 4 * (dimension + 4) * np.finfo(float).eps
        )
    pairs_per_batch = _RECOMPUTE_BATCH_SIZE // dimension + 1
    for start in range(0, len(pending), pairs_per_batch):
        indices = pending[start : start + pairs_per_batch]
        cosines[indices] = _cosine_similarities(
            left[rows[indices]], right[columns[indices]]
        )
    return cosines >= threshold


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _find_similarity_links(
    distinct_vectors: DataFrame, n_blocks: int, threshold: float
) -> DataFrame:
    """Return each linked `node` per tile, with its tile-local link count (`linked`) and component root (`leader`)."""
    spark = distinct_vectors.sparkSession
    scratch_dir = Location(spark, new_scratch_path(spark, "vector-blocks"))
    quantised = arrow_udf(
        quantise, "struct<codes array<tinyint>, scale double, error double>"
    )("embedding")
    blocks = distinct_vectors.select(
        pmod(xxhash64("embedding"), lit(n_blocks)).alias("block"),
        "node",
        "copies",
        "embedding",
        quantised.alias("quantised"),
    )
    blocks.repartition("block").write.partitionBy("block").parquet(scratch_dir.path)
    n_tiles = n_blocks * (n_blocks + 1) // 2
    tiles = spark.range(
        n_tiles,
        numPartitions=min(n_tiles, max(n_blocks, get_shuffle_partitions(spark))),
    )
    compare_fn = partial(
        _compare_tiles,
        folder_uri=scratch_dir.uri(),
        n_blocks=n_blocks,
        threshold=threshold,
    )
    return tiles.mapInArrow(compare_fn, "node bigint, linked bigint, leader bigint")


class _VectorBlock(NamedTuple):
    """The vectors in a block that share the same dimension."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    quantised: Quantised


def _read_block(folder_uri: str, block_id: int) -> dict[int, _VectorBlock]:
    """Read a block and group its vectors by dimension."""
    tables = list(iter_parquet_tables(f"{folder_uri}/block={block_id}"))
    if not tables:
        return {}
    table = pa.concat_tables(tables)
    dimensions, groups = sizes(table["embedding"]), {}
    for dimension in np.unique(dimensions).tolist():
        group = table.filter(dimensions == dimension)
        groups[dimension] = _VectorBlock(
            group["node"].to_numpy(),
            group["copies"].to_numpy(),
            group["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimension),
            Quantised.from_arrow(group["quantised"].combine_chunks()),
        )
    return groups


def _compare_tiles(
    batches: Batches, folder_uri: str, n_blocks: int, threshold: float
) -> Batches:
    """For each tile t, compare block t % n with the one at cyclic offset t // n, covering every pair once."""
    for batch in batches:
        for tile_id in batch["id"].to_pylist():
            offset, block_id = divmod(tile_id, n_blocks)
            left = _read_block(folder_uri, block_id)
            right = (
                _read_block(folder_uri, (block_id + offset) % n_blocks)
                if offset
                else left
            )
            for dimension in left.keys() & right.keys():
                yield _compare_blocks(left[dimension], right[dimension], threshold)


def _compare_blocks(
    left: _VectorBlock, right: _VectorBlock, threshold: float
) -> pa.RecordBatch:
    nodes, local_ids = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    left_ids, right_ids = np.split(local_ids, [len(left.nodes)])
    degrees = np.zeros(len(nodes), np.int64)
    parents = np.arange(len(nodes))
    for rows, columns in find_candidate_pairs(
        left.quantised, right.quantised, threshold
    ):
        if left is right:
            rows, columns = rows[rows < columns], columns[rows < columns]
        is_match = verify_candidate_pairs(
            left.vectors, right.vectors, rows, columns, threshold
        )
        left_matches = rows[is_match]
        right_matches = columns[is_match]
        np.add.at(degrees, left_ids[left_matches], right.copies[right_matches])
        np.add.at(degrees, right_ids[right_matches], left.copies[left_matches])
        merge_components(parents, left_ids[left_matches], right_ids[right_matches])
    return pa.record_batch(
        {"node": nodes, "linked": degrees, "leader": nodes[parents]}
    ).filter(degrees > 0)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of small non-negative integers, without sorting."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1)[values]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _to_scaled_doubles(vectors)
    return scaled / np.sqrt(np.vecdot(scaled, scaled))[:, None]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _to_scaled_doubles(left)
    right = _to_scaled_doubles(right)
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _to_scaled_doubles(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64, or rescale float64 input by a power of two, which is exact and keeps its squares in range."""
    if vectors.dtype != np.float64:
        return vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
