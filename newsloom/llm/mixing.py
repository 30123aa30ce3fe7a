"""Interleave sources so that every window of the output matches their target weights (Pfair scheduling).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The output is a
sequence of slots holding one block each. For a source with share w, block j is released at slot
floor(j / w) and has the deadline ceil((j + 1) / w). Each slot takes the released block with the
earliest deadline, so a source always deviates from its target share by less than one block.

With integer weights the schedule is periodic, and the period is the sum of the weights. One period
is precomputed, and Spark assigns slots to any number of blocks by joining against it.

`schedule_block_spans` and `pack_blocks` split documents at block boundaries, so the bound holds for
the characters read. `schedule_documents` and `mix` keep documents intact, which can put a source
ahead by up to one additional document.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from newsloom.llm.columns import document_key, sanitize_text
from newsloom.operators.joins import lookup, apply_join_hint
from newsloom.operators.ordered import running_sum, with_running_aggregates
from newsloom.operators.ranking import first_per_group
from newsloom.workspace import materialize

MAX_PERIOD = 500_000

_MIN_RESOLUTION = 10_000
_UNITS_PER_SOURCE = 100
_MAX_MISPLACED_SHARE = 0.05
_SAMPLE_COLUMNS = ("key.doc_id", "source", "target_share", "epoch", "size", "position")
_SCHEDULE_COLUMNS = ("block", "release", "deadline", "slot")


@dataclass(frozen=True)
class Mixture:
    """Data mixture configuration. Sizes are in characters, and `seed` sets the order within each source.

    `weights` are integers and default to `compute_temperature_weights`. Sources without a weight are
    excluded, and weights for missing sources are ignored. `total_chars` is the target size and defaults
    to the input size. A source larger than its quota is randomly downsampled. A smaller one is repeated
    for up to `max_epochs`. After that its slots are skipped and the other sources run longer, so the
    mixture is undersized only if all sources are exhausted. The default weights are capped so that no
    source is exhausted early, unless it is too small for even a weight of 1.
    """

    weights: Mapping[str | None, int] | None = None
    total_chars: int | None = None
    block_chars: int = 2**14
    max_epochs: int = 4
    seed: int = 0


def compute_temperature_weights(
    sizes: Mapping[str | None, int], exponent: float = 0.5, max_boost: float = math.inf
) -> dict[str | None, int]:
    """Compute integer weights proportional to `sizes` raised to `exponent`, upweighting small sources.

    Each source is capped at `max_boost` times its share of the total size, with a minimum weight of 1.
    Weight above a small source's cap is redistributed to the larger sources.

    The resolution grows with the number of sources, up to `MAX_PERIOD` units. Raises ValueError if
    rounding would still assign more than 5% of the slots to the wrong source.
    """
    sources = sorted(sizes, key=lambda source: (sizes[source], source is None, source))
    total_size = sum(sizes.values())
    remaining_mass = sum(sizes[source] ** exponent for source in sources)
    resolution = min(max(_MIN_RESOLUTION, _UNITS_PER_SOURCE * len(sources)), MAX_PERIOD)
    weights = {}
    remaining_units = resolution
    shares = {}
    remaining_share = 1.0
    for source in sources:
        mass = sizes[source] ** exponent
        max_weight = resolution * max_boost * sizes[source] / total_size
        weights[source] = max(
            1,
            math.floor(min(round(remaining_units * mass / remaining_mass), max_weight)),
        )
        shares[source] = min(
            remaining_share * mass / remaining_mass, max_weight / resolution
        )
        remaining_units = remaining_units - weights[source]
        remaining_share = remaining_share - shares[source]
        remaining_mass = remaining_mass - mass
    period = sum(weights.values())
    if (
        sum(max(weights[source] / period - shares[source], 0) for source in sources)
        > _MAX_MISPLACED_SHARE
    ):
        raise ValueError(
            f"{resolution} units of weight cannot represent the shares of {len(sources)} sources"
        )
    return weights


def build_pfair_period(weights: Sequence[int]) -> list[tuple[int, int]]:
    """Return the (source index, block index) assigned to each slot of one period.

    `weights` must be positive. Deadline ties go to the source with the lowest index.
    """
    period = sum(weights)
    pending = [(0, source, 0) for source in range(len(weights))]
    released, assignments = [], []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            heapq.heappush(
                released, (-(-(block + 1) * period // weights[source]), source, block)
            )
        _, source, block = heapq.heappop(released)
        assignments.append((source, block))
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
    return assignments


def schedule_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Schedule `docs` (doc_id, source, text), returning one row per occurrence in the `mixture`.

    Columns: doc_id, source, target_share, epoch, size, the `position` of the document in its
    source's stream, the `block` in which it starts, and that block's `release`, `deadline` and
    `slot`. The mixture is read in (slot, position) order. Documents are never split, so one may
    overflow into its source's next blocks.

    A document's size is its character count plus one separator, even if the text is null. A null
    source is treated as a regular source. Duplicate rows all count and share one position. The order
    is independent of the input order, and empty input gives empty output.

    Raises ValueError if the source count or total weight exceeds `MAX_PERIOD`, or if
    `compute_temperature_weights` cannot represent the default weights.
    """
    layout = _build_layout(docs, mixture)
    samples = layout.timed(layout.uses).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return samples.select(*_SAMPLE_COLUMNS, *_SCHEDULE_COLUMNS)


def mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the full rows of `docs`, resampled and ordered according to `schedule_documents`."""
    layout = _build_layout(docs, mixture)
    placements = collect_list(struct("slot", "position")).alias("places")
    placements_by_doc = (
        layout.timed(layout.uses).groupBy("source", "key").agg(placements)
    )
    keyed_docs = docs.select("source", document_key(), struct("*").alias("row"))
    scheduled = lookup(
        keyed_docs, placements_by_doc.hint("merge"), ["source", "key"]
    ).select("row", inline("places"))
    return scheduled.orderBy("slot", "position").select("row.*")


def schedule_block_spans(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Schedule `docs` like `schedule_documents`, with one row for each block that a document overlaps.

    Each span covers `chars` characters of the document from the zero-based offset `start`. Duplicate
    rows are placed consecutively. Every block is full except a source's last. Documents are never
    truncated, so a source's last document may occupy slots beyond the mixture's target length.
    """
    layout = _build_layout(docs, mixture)
    block_chars = mixture.block_chars
    blocks = expr(f"explode(sequence(block, (position + size - 1) div {block_chars}))")
    spans = (
        _explode_copies(layout.uses, block_chars)
        .withColumn("block", blocks)
        .withColumn("start", expr(f"greatest(block * {block_chars} - position, 0)"))
        .withColumn(
            "chars",
            expr(f"least((block + 1) * {block_chars} - position, size) - start"),
        )
    )
    return layout.timed(spans).select(
        *_SAMPLE_COLUMNS, *_SCHEDULE_COLUMNS, "start", "chars"
    )


def pack_blocks(
    docs: DataFrame, mixture: Mixture = Mixture(), separator: str = "\n"
) -> DataFrame:
    """Pack documents into the blocks described by `schedule_block_spans`.

    Returns one row per block: slot, source, block, `doc_ids` and `text`. Every document, including a
    null or empty one, ends with the single-character `separator`.
    """
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, not {separator!r}")
    layout = _build_layout(docs, mixture)
    block_chars = mixture.block_chars
    texts = docs.select(
        "source", document_key(), concat(sanitize_text(), lit(separator)).alias("text")
    )
    texts = first_per_group(texts, ["source", "key"], ["key"])
    samples = lookup(
        _explode_copies(layout.uses, block_chars),
        texts.hint("merge"),
        ["source", "key"],
    )
    # A regex splits a long text in one pass, whereas a substring per block would rescan it from the start.
    head_chars = f"int({block_chars} - position % {block_chars})"
    tail_chunks = f"regexp_extract_all(substring(text, {head_chars} + 1), '(?s).{{1,{block_chars}}}+', 0)"
    spans = samples.selectExpr(
        "*",
        f"posexplode(array_prepend({tail_chunks}, left(text, {head_chars}))) AS (step, excerpt)",
    )
    parts = sort_array(collect_list(struct("position", "key.doc_id", "excerpt"))).alias(
        "parts"
    )
    blocks = spans.groupBy(
        "source", "number", "weight", expr("block + step AS block")
    ).agg(parts)
    return layout.timed(blocks).selectExpr(
        "slot",
        "source",
        "block",
        "parts.doc_id AS doc_ids",
        "array_join(parts.excerpt, '') AS text",
    )


class _MixtureLayout(NamedTuple):
    """Sampled documents with their stream positions (`uses`) and the slot lookup (`turns`) for one `period`."""

    uses: DataFrame
    turns: DataFrame
    period: int

    def timed(self, blocks: DataFrame) -> DataFrame:
        """Add target_share, release, deadline and slot to rows with a source `number`, `weight` and `block`."""
        joined = lookup(
            blocks.withColumn("turn", expr("block % weight")),
            self.turns,
            ["number", "turn"],
        )
        return joined.selectExpr(
            "*",
            f"weight / {self.period} AS target_share",
            f"block * {self.period} div weight AS release",
            f"((block + 1) * {self.period} + weight - 1) div weight AS deadline",
            f"block div weight * {self.period} + turn_slot AS slot",
        )


def _explode_copies(samples: DataFrame, block_chars: int) -> DataFrame:
    """Explode duplicates into one row per copy, each with its own `position` and starting `block`."""
    positions = expr(
        "explode(sequence(position, position + (copies - 1) * size, size))"
    )
    return samples.withColumn("position", positions).withColumn(
        "block", expr(f"position div {block_chars}")
    )


def _build_layout(docs: DataFrame, mixture: Mixture) -> _MixtureLayout:
    """Build a layout with one sample per distinct document (source, key) and epoch, without shuffling text."""
    spark = docs.sparkSession
    size = (length(sanitize_text()) + 1).cast("bigint").alias("size")
    distinct_docs = materialize(
        docs.groupBy("source", document_key(), size).agg(count("*").alias("copies"))
    )
    size_with_copies = col("size") * col("copies")
    sizes = dict(
        distinct_docs.groupBy("source")
        .agg(F.sum(size_with_copies))
        .limit(MAX_PERIOD + 1)
        .collect()
    )
    total_chars = (
        sum(sizes.values()) if mixture.total_chars is None else mixture.total_chars
    )
    weights = _validate_weights(sizes, mixture, total_chars)
    period = sum(weights.values())
    quotas = _allocate_quotas(
        weights,
        {source: mixture.max_epochs * sizes[source] for source in weights},
        total_chars,
    )

    source_lookup = _create_lookup_table(
        spark,
        source=pa.array(list(weights), pa.string()),
        number=range(len(weights)),
        weight=list(weights.values()),
        source_size=[sizes[source] for source in weights],
        quota=[quotas[source] for source in weights],
    )
    assignments = build_pfair_period(list(weights.values()))
    slot_lookup = _create_lookup_table(
        spark,
        number=[pair[0] for pair in assignments],
        turn=[pair[1] for pair in assignments],
        turn_slot=range(period),
    )

    hashed_docs = distinct_docs.withColumn("draw", xxhash64(lit(mixture.seed), "key"))
    doc_offsets = with_running_aggregates(
        hashed_docs, ["source"], ["draw", "key"], offset=running_sum(size_with_copies)
    )
    samples = (
        lookup(doc_offsets, source_lookup, ["source"])
        .filter("offset < quota")
        .withColumn(
            "epoch", expr("explode(sequence(0L, (quota - offset - 1) div source_size))")
        )
        .withColumn("position", expr("epoch * source_size + offset"))
        .withColumn("block", expr(f"position div {mixture.block_chars}"))
    )
    return _MixtureLayout(samples, slot_lookup, period)


def _validate_weights(
    sizes: Mapping[str | None, int], mixture: Mixture, total_chars: int
) -> dict[str | None, int]:
    """Validate and return the positive weights of the sources in the input, sorted by source name."""
    max_boost = max(1.0, mixture.max_epochs * sum(sizes.values()) / max(total_chars, 1))
    weights = (
        compute_temperature_weights(sizes, max_boost=max_boost)
        if mixture.weights is None
        else mixture.weights
    )
    sources = sorted(
        filter(weights.get, sizes), key=lambda source: (source is None, source)
    )
    if not all(
        isinstance(weights[source], int) and weights[source] > 0 for source in sources
    ):
        raise ValueError("Weights must be whole numbers and not negative")
    if max(len(sizes), sum(weights[source] for source in sources)) > MAX_PERIOD:
        raise ValueError(
            f"Neither the sources nor the sum of their weights may exceed {MAX_PERIOD}"
        )
    return {source: weights[source] for source in sources}


def _allocate_quotas(
    weights: Mapping[str | None, int], capacities: Mapping[str | None, int], budget: int
) -> dict[str | None, int]:
    """Split a character `budget` by `weights`, redistributing whatever exceeds a source's capacity."""
    quotas, total_weight = {}, sum(weights.values())
    for source in sorted(
        weights, key=lambda name: Fraction(capacities[name], weights[name])
    ):
        quotas[source] = min(
            -(-budget * weights[source] // total_weight), capacities[source]
        )
        if capacities[source] * total_weight < budget * weights[source]:
            budget = budget - capacities[source]
            total_weight = total_weight - weights[source]
    return quotas


def _create_lookup_table(
    spark: SparkSession, **columns: Sequence[int] | pa.Array
) -> DataFrame:
    """Create a DataFrame from `columns` with a size-based join hint. Plain sequences become bigint columns."""
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column, pa.int64())
        for column in columns.values()
    ]
    table = pa.table(arrays, names=list(columns))
    return apply_join_hint(spark.createDataFrame(table), len(table), table.nbytes)
