"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from newsloom.workspace import materialize_with_metrics, get_shuffle_partitions

TILE_ROWS = 512
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 96
# A Bloom filter has at most this many 64-bit rows, which is small enough to broadcast.
_BLOOM_FILTER_ROWS = 2**19


def fits_broadcast(rows: int, text_bytes: int = 0) -> bool:
    """Return whether a narrow table with this row count and text size is small enough to broadcast."""
    return rows * _BYTES_PER_ROW + text_bytes <= MAX_BROADCAST_BYTES


def apply_join_hint(df: DataFrame, rows: int, text_bytes: int = 0) -> DataFrame:
    """Hint a broadcast join if the measured size of `df` allows it, and a sort-merge join otherwise.

    Spark's size estimates are unreliable after `explode` or a checkpoint, and would sometimes make it
    broadcast the other, larger side.
    """
    return df.hint("broadcast" if fits_broadcast(rows, text_bytes) else "merge")


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of `rows` to `lookup_df`, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the join
    and nothing downstream relies on its partitioning. A table that was just aggregated by `keys`
    breaks the first condition, and a later aggregation by `keys` the second. A null-safe join uses
    a different partitioning, so it meets both, and Spark may still broadcast a small table.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the `rows` whose `keys` may occur in `lookup_df`, without shuffling them.

    Each key of `lookup_df` sets one bit in a fixed-size Bloom filter, so more keys mean more false positives.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {_BLOOM_FILTER_ROWS})").alias(
        "_place"
    )
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bloom_filter = lookup_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    candidates = rows.select("*", word_index).join(broadcast(bloom_filter), "_place")
    return candidates.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(
        *rows.columns
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    largest_group: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    The cost of a key is the product of its row counts on both sides, which Spark cannot tell from
    the input sizes. Every key with more than `tile_rows` rows on a side is therefore salted into a
    grid of tiles: a left row is replicated across one grid row and a right row across one grid
    column, so each pair is joined in exactly one tile and the tiles are spread over all tasks.

    Both sides are read twice, to count and to join, unless `largest_group`, a known upper bound on
    the rows per key and side, shows that no key is hot.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    join_keys = list(keys)
    if largest_group is None or largest_group > tile_rows:
        grids = _compute_salt_grids(left, right, keys, tile_rows, num_partitions)
        grids, stats = materialize_with_metrics(grids, keys=count("*"))
        if stats["keys"]:
            grids = apply_join_hint(grids, stats["keys"])
            join_keys += ["_line", "_column"]
            left = _salt_rows(left, grids, keys, "_line", "_column").repartition(
                num_partitions, *join_keys
            )
            right = _salt_rows(right, grids, keys, "_column", "_line").repartition(
                num_partitions, *join_keys
            )
    return left.join(right.hint("merge"), join_keys).drop("_line", "_column")


def _compute_salt_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    num_partitions: int,
) -> DataFrame:
    """Return the number of rows (`_line`) and columns (`_column`) in each hot key's salt grid."""
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    grids = tagged_keys.groupBy(*keys).agg(
        least(ceil(count_if(col("_left")) / tile_rows), lit(num_partitions)).alias(
            "_line"
        ),
        least(ceil(count_if(~col("_left")) / tile_rows), lit(num_partitions)).alias(
            "_column"
        ),
    )
    return grids.filter(greatest("_line", "_column") > 1)


def _salt_rows(
    rows: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    salt_axis: str,
    replication_axis: str,
) -> DataFrame:
    """Assign each row one salt on `salt_axis` and replicate it along `replication_axis`.

    The salt is a hash of the row rather than a random number, so task retries are deterministic.
    """
    axis_sizes = {
        axis: greatest(axis, lit(1)) for axis in (salt_axis, replication_axis)
    }
    return lookup(rows, grids, keys, "left").select(
        *rows.columns,
        pmod(xxhash64(*rows.columns), axis_sizes[salt_axis]).alias(salt_axis),
        explode(sequence(lit(0), axis_sizes[replication_axis] - 1)).alias(
            replication_axis
        ),
    )
