"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

Fingerprints that differ in at most d bits match in at least 8 - d of their eight bytes. Candidate
pairs come from an inverted index on (byte position, byte value): a count filter keeps the pairs
that share enough posting lists, and their exact distance is then verified.

The index has only 2048 posting lists, far too few to partition a corpus by. However, the first two
matching bytes of a qualifying pair always fall within the first d + 2 positions. Fingerprints are
therefore shuffled to one bucket per pair of those positions, and each bucket counts matches at the
later positions. If the corpus would overload all these buckets, keys use three positions instead.
Buckets that are still oversized are split into tiles, and each tile emits a spanning forest rather
than all of its pairs, which preserves connectivity.
"""

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from newsloom.llm.batches import (
    Batches,
    merge_components,
    get_parent_indices,
    concat_ranges,
    sizes,
    split_batches,
)
from newsloom.llm.columns import document_key
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import lookup, apply_join_hint
from newsloom.operators.ranking import first_per_group
from newsloom.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 256

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**19


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as a signed bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII
    whitespace and A-Z is lowercased. Repeated shingles count each time. A text with fewer than
    `shingle_words` words forms a single shingle. Null text and text without words hash to 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(simhash_batch, "bigint")(text.cast("binary")).alias("fingerprint")


def group_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate (doc_id, text) rows, returning doc_id, `fingerprint` and `component_id`.

    Documents are linked transitively if their fingerprints differ in at most `max_distance` bits.
    Null and empty texts have fingerprint 0 and are linked like any other. Every input row produces
    one output row, including duplicates. `component_id` is the smallest doc_id in the cluster, and
    is null only if all of the cluster's doc_ids are null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(col("text"), shingle_words))
    )
    clusters = _cluster_fingerprints(fingerprints, col("doc_id"), max_distance)
    component_ids = clusters.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled = lookup(clusters, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, labelled, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest doc_id per `group_documents` cluster.

    Identical rows are kept once. A row with a null doc_id is kept only if its cluster has no other id.
    """
    fingerprints = materialize(
        docs.select(document_key(), fingerprint(col("text"), shingle_words))
    )
    clusters = _cluster_fingerprints(
        fingerprints, struct(col("key.doc_id").isNull(), "key"), max_distance
    )
    retained_keys, metrics = materialize_with_metrics(
        clusters.groupBy("component")
        .agg(F.min("first")["key"].alias("key"))
        .select("key"),
        rows=count("*"),
    )
    rows = first_per_group(
        docs.select(document_key(), struct("*").alias("row")), ["key"], ["key"]
    )
    return rows.join(
        apply_join_hint(retained_keys, **metrics), "key", "left_semi"
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_bytes: int = 2,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (a, b) between the distinct values of `fingerprint`.

    The edges yield the same connected components as all pairs within `max_distance` would.
    `bucket_bytes` is the number of byte positions in a bucket key (see `choose_bucket_bytes`), and
    `tile_rows` is the approximate number of rows per tile side. Both affect only performance.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must leave one of {_FINGERPRINT_BYTES} bytes untouched, but is {max_distance}"
        )
    bucket_bytes = min(bucket_bytes, _FINGERPRINT_BYTES - max_distance - 1)
    routes = list(combinations(range(max_distance + bucket_bytes), bucket_bytes))
    buckets = array(
        *[_bucket_key(route_id, positions) for route_id, positions in enumerate(routes)]
    )
    entries = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))

    oversized_buckets, metrics = materialize_with_metrics(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / tile_rows).alias("parts"))
        .filter("parts > 1"),
        rows=count("*"),
    )
    n_parts = coalesce("parts", lit(1))
    salted = lookup(
        entries, apply_join_hint(oversized_buckets, **metrics), ["bucket"], "left"
    ).select(
        "fingerprint",
        "bucket",
        pmod(xxhash64("fingerprint"), n_parts).alias("own"),
        explode(sequence(lit(0), n_parts - 1)).alias("other"),
    )
    tiles = salted.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    ).agg(collect_list("fingerprint").alias("members"))
    link_tiles = partial(
        _link_tiles,
        tallied_from=np.array([max(positions, default=-1) + 1 for positions in routes]),
        min_tally=_FINGERPRINT_BYTES - max_distance - bucket_bytes,
        max_distance=max_distance,
    )
    route = shiftright("bucket", 8 * bucket_bytes).alias("route")
    return (
        tiles.filter("size(members) > 1")
        .select(route, "members")
        .mapInArrow(link_tiles, "a bigint, b bigint")
    )


def choose_bucket_bytes(n_fingerprints: int, max_distance: int = MAX_DISTANCE) -> int:
    """Choose the bucket key length that minimizes shuffle volume for uniformly distributed fingerprints.

    A longer key replicates each fingerprint to more buckets, but splits each bucket into fewer tiles.
    """

    def replication_factor(length: int) -> int:
        return math.comb(max_distance + length, length) * math.ceil(
            n_fingerprints / (256**length * TILE_ROWS)
        )

    return min(
        range(2, _FINGERPRINT_BYTES - max_distance), key=replication_factor, default=2
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `sort_key` as `first`, and its `component`."""
    first_docs = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct, metrics = materialize_with_metrics(first_docs, rows=count("*"))
    edges = find_spanning_edges(
        distinct, max_distance, choose_bucket_bytes(metrics["rows"], max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    joined = distinct.join(components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _bucket_key(route_id: int, positions: tuple[int, ...]) -> Column:
    """Pack `route_id`, followed by the fingerprint's bytes at `positions`, into a bigint."""
    key = lit(route_id).cast("bigint")
    for position in positions:
        key = shiftleft(key, 8).bitwiseOR(
            shiftright("fingerprint", 8 * position).bitwiseAND(255)
        )
    return key


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bits = np.unpackbits(hash_batch.astype(">u8").view(np.uint8)).reshape(
            len(hash_batch), -1
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _link_tiles(
    batches: Batches, tallied_from: np.ndarray, min_tally: int, max_distance: int
) -> Batches:
    for batch in split_batches(
        batches, "members", _PAIR_BATCH_SIZE, cost=lambda tiles: sizes(tiles) ** 2
    ):
        hashes = batch["members"].flatten().to_numpy()
        tile_ids = get_parent_indices(sizes(batch["members"]))
        left, right = _count_filter(
            hashes,
            tile_ids,
            tallied_from[batch["route"].to_numpy()][tile_ids],
            min_tally,
        )
        is_match = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        distinct, nodes = np.unique(hashes, return_inverse=True)
        roots = np.arange(len(distinct))
        merge_components(roots, nodes[left[is_match]], nodes[right[is_match]])
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"a": distinct[roots[non_roots]], "b": distinct[non_roots]}
        )


def _count_filter(
    hashes: np.ndarray, tile_ids: np.ndarray, tallied_from: np.ndarray, min_tally: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that share at least `min_tally` index keys (tile, position, byte)."""
    rows = get_parent_indices(_FINGERPRINT_BYTES - tallied_from).astype(np.int64)
    positions = concat_ranges(tallied_from, np.full(len(hashes), _FINGERPRINT_BYTES))
    keys = (tile_ids[rows].astype(np.int64) * _FINGERPRINT_BYTES + positions) * 256 + (
        hashes[rows] >> 8 * positions
    ) % 256
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    next_indices = np.arange(1, len(keys) + 1)
    list_ends = keys.searchsorted(keys, side="right")
    encoded_pairs = (
        rows.repeat(list_ends - next_indices) * len(hashes)
        + rows[concat_ranges(next_indices, list_ends)]
    )
    pairs, counts = np.unique(encoded_pairs, return_counts=True)
    return np.divmod(pairs[counts >= min_tally], len(hashes))
