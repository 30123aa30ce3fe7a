"""Exact top-k BM25 search over a sharded inverted index, pruned by block-max WAND.

Each shard is searched independently using corpus-wide document frequencies and mean document length,
so its scores are final and Spark merges the hits with a plain top-k. Shards are searched in rounds of
increasing size. The k-th best score so far is the next round's initial threshold, which keeps the hits
shuffled per query logarithmic in the number of shards. Queries are deduplicated by term set, so a text
that is heavily duplicated in both the corpus and the queries is searched only once.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from newsloom.functions.numbers import sum_or_zero
from newsloom.functions.vectors import digest
from newsloom.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sizes,
    split_batches,
    split_words,
)
from newsloom.llm.columns import sanitize_text
from newsloom.llm.task_files import iter_parquet_tables
from newsloom.llm.wand import BlockMaxWand
from newsloom.operators.joins import lookup
from newsloom.operators.ranking import first_per_group, top_per_group
from newsloom.sources.files import Location
from newsloom.workspace import (
    materialize_as_parquet,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

SHARD_BYTES = 2**24
QUERY_BLOCK_TERMS = 2**18

# Term scores are quantized to this unit, so their sums are exact in any order and ties are preserved.
_SCORE_UNIT = 2.0**-24
_SLICE_BYTES = 2**21
_FIRST_ROUND_SHARDS = 6
_ROUND_GROWTH_FACTOR = 10
_SHARD_SCHEMA = """
    n_docs bigint, n_words bigint, doc_ids array<bigint>, lengths array<bigint>,
    terms array<string>, frequencies array<bigint>, postings binary"""


class Bm25(NamedTuple):
    """BM25 parameters and corpus-wide statistics."""

    k1: float
    b: float
    n_docs: int
    mean_length: float

    def idf(self, frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - frequencies + 0.5) / (frequencies + 0.5))

    def saturation(self, term_freqs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index on shared storage, as a table with one row per shard.

    Text is lowercased and split on ASCII whitespace, then stripped of leading and trailing ASCII
    punctuation word by word to form terms.
    """

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "SearchIndex":
        """Index the full text of `docs` (doc_id, text) in shards of `shard_bytes`, without a shuffle.

        Every row is a document, including duplicates and rows with a null doc_id. Null and empty texts
        count towards the corpus statistics but never match.
        """
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
        shards = texts.mapInArrow(
            partial(_build_shards, shard_bytes=shard_bytes), _SHARD_SCHEMA
        )
        hash_fraction = pmod(xxhash64("doc_ids"), lit(2**40)) / 2**40
        return cls(
            materialize_as_parquet(
                shards.withColumn("draw", hash_fraction), "search-index"
            )
        )

    def document_frequencies(self) -> DataFrame:
        """Return each `term` with its document `frequency` across all shards."""
        shard_freqs = self.shards.select(
            inline(arrays_zip("terms", "frequencies"))
        ).toDF("term", "frequency")
        return shard_freqs.groupBy("term").agg(F.sum("frequency").alias("frequency"))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = QUERY_BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top `k` hits (query_id, rank, doc_id, score) for each of `queries` (query_id, text).

        A query is treated as a set of terms, and rows sharing a query_id are merged into one query.
        Ties are broken by doc_id, nulls first. A hit must contain at least one query term, so a null or
        empty query, or an empty index, returns no rows. The query set can be as large as the corpus:
        tasks read it from shared storage in blocks of about `block_terms` terms.
        """
        totals = self.shards.agg(
            count("*"), sum_or_zero("n_docs"), sum_or_zero("n_words")
        )
        n_shards, n_docs, n_words = totals.first()
        scoring = Bm25(k1, b, n_docs, n_words / max(n_docs, 1))
        terms_hash = digest(array_join("terms.term", " "))
        hashed_queries = materialize(
            self._with_frequencies(queries).withColumn("wording", terms_hash)
        )
        distinct_queries, metrics = materialize_with_metrics(
            first_per_group(hashed_queries, ["wording"], ["query_id"]),
            terms=sum_or_zero(size("terms")),
        )
        top_hits = self._best(
            distinct_queries.drop("wording"),
            metrics["terms"] // block_terms + 1,
            n_shards,
            scoring,
            k,
        )

        hit = struct("rank", "doc_id", "score")
        results = top_hits.groupBy("query_id").agg(collect_list(hit).alias("hits"))
        results = lookup(results, distinct_queries.hint("merge"), ["query_id"]).select(
            "wording", "hits"
        )
        return lookup(hashed_queries, results.hint("merge"), ["wording"]).select(
            "query_id", inline("hits")
        )

    def _best(
        self, queries: DataFrame, n_blocks: int, n_shards: int, scoring: Bm25, k: int
    ) -> DataFrame:
        """Return the top `k` hits (query_id, rank, doc_id, score) for tokenized `queries` (query_id, terms)."""
        spark = queries.sparkSession
        top_hits = spark.range(0).selectExpr(
            "id AS query_id", "id AS doc_id", "0D AS units", "0 AS rank"
        )
        for low, high in _plan_search_rounds(n_shards):
            thresholds = top_hits.filter(col("rank") == k).select(
                "query_id", col("units").alias("threshold")
            )
            blocks_dir = Location(spark, new_scratch_path(spark, "search-queries"))
            round_queries = lookup(queries, thresholds, ["query_id"], "left").fillna(
                0.0, "threshold"
            )
            round_queries.repartition(n_blocks).write.parquet(blocks_dir.path)
            hits = self.shards.filter(
                (col("draw") >= low) & (col("draw") < high)
            ).mapInArrow(
                partial(
                    _search_shards, blocks_uri=blocks_dir.uri(), scoring=scoring, k=k
                ),
                "query_id bigint, doc_id bigint, units double",
            )
            candidates = top_hits.drop("rank").union(hits)
            top_hits = materialize(
                top_per_group(candidates, ["query_id"], [desc("units"), "doc_id"], k)
            )
        return top_hits.select(
            "query_id", "rank", "doc_id", (col("units") * _SCORE_UNIT).alias("score")
        )

    def _with_frequencies(self, queries: DataFrame) -> DataFrame:
        texts = queries.select(col("query_id").cast("bigint"), sanitize_text())
        terms = texts.mapInArrow(_extract_query_terms, "query_id bigint, term string")
        matched_terms = lookup(
            terms, self.document_frequencies().hint("merge"), ["term"]
        )
        term_set = sort_array(collect_set(struct("term", "frequency")))
        return matched_terms.groupBy("query_id").agg(term_set.alias("terms"))


def _plan_search_rounds(n_shards: int) -> Iterator[tuple[float, float]]:
    """Yield each round's [low, high) range of the shard hash `draw`. Together the ranges cover all shards."""
    low = 0.0
    high = _FIRST_ROUND_SHARDS / max(n_shards, 1)
    while low < 1:
        high = high if high < 0.5 else 1.0
        yield low, high
        low, high = high, high * _ROUND_GROWTH_FACTOR


def _postings(
    batch: pa.RecordBatch,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return postings as parallel arrays of term, row index and term frequency. Rows ascend within each term."""
    terms = []
    rows = []
    term_freqs = []
    row_offset = 0
    for chunk in split_batches([batch], "text", _SLICE_BYTES):
        words = split_words(pc.utf8_lower(chunk["text"]), trim=string.punctuation)
        term_row_keys = words.codes.astype(np.int64) * len(chunk) + words.rows
        unique_keys, counts = np.unique(term_row_keys, return_counts=True)
        terms.append(
            pa.DictionaryArray.from_arrays(
                (unique_keys // len(chunk)).astype(np.int32), words.distinct
            )
        )
        rows.append((row_offset + unique_keys % len(chunk)).astype(np.int32))
        term_freqs.append(counts.astype(np.int32))
        row_offset += len(chunk)
    unified_terms = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
    return unified_terms, np.concatenate(rows), np.concatenate(term_freqs)


def _extract_query_terms(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        terms, rows, _ = _postings(batch)
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].take(rows),
                "term": terms.dictionary_decode(),
            }
        )


def _build_shards(batches: Batches, shard_bytes: int) -> Batches:
    return map(_build_shard, split_batches(batches, "text", shard_bytes))


def _build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one shard, numbering documents by descending length so that scores within a WAND block are similar."""
    batch = batch.take(np.argsort(-sizes(batch["text"]), kind="stable"))
    terms, doc_indices, term_freqs = _postings(batch)
    term_order = np.argsort(terms.indices.to_numpy(), kind="stable")
    postings = np.concatenate(
        [doc_indices[term_order], term_freqs[term_order]], dtype="<i4"
    )
    list_columns = {
        "doc_ids": batch["doc_id"],
        "lengths": np.bincount(doc_indices, term_freqs, len(batch)).astype(np.int64),
        "terms": terms.dictionary,
        "frequencies": np.bincount(terms.indices.to_numpy()),
    }
    return pa.record_batch(
        {"n_docs": [len(batch)], "n_words": [int(term_freqs.sum())]}
        | {
            name: to_list_array(values, [len(values)])
            for name, values in list_columns.items()
        }
        | {"postings": [pa.compress(postings, "zstd", asbytes=True)]}
    )


def _search_shards(batches: Batches, blocks_uri: str, scoring: Bm25, k: int) -> Batches:
    for batch in batches:
        for shard in batch.to_struct_array():
            for query_block in iter_parquet_tables(blocks_uri):
                yield from _search_block(shard, query_block, scoring, k)


def _search_block(
    shard: pa.StructScalar, query_block: pa.Table, scoring: Bm25, k: int
) -> Batches:
    """Run one block of queries against one shard and yield the hits."""
    term_lists = query_block["terms"].combine_chunks()
    query_terms = term_lists.flatten()
    shard_term_ids = (
        pc.index_in(query_terms.field("term"), shard["terms"].values)
        .fill_null(-1)
        .to_numpy()
    )
    is_in_shard = shard_term_ids >= 0
    if not is_in_shard.any():
        return
    term_ids, first_indices, local_term_ids = np.unique(
        shard_term_ids[is_in_shard], return_index=True, return_inverse=True
    )
    idf = scoring.idf(
        query_terms.field("frequency").to_numpy()[is_in_shard][first_indices]
    )
    retriever = _build_retriever(shard, term_ids, idf, scoring)

    query_offsets = lengths_to_offsets(is_in_shard)[
        lengths_to_offsets(sizes(term_lists))
    ]
    queries = zip(
        np.split(local_term_ids, query_offsets[1:-1]),
        query_block["threshold"].to_numpy(),
    )
    doc_indices, quantized_scores = zip(
        *(retriever.top(terms, k, threshold) for terms, threshold in queries)
    )
    yield pa.record_batch(
        {
            "query_id": query_block["query_id"]
            .combine_chunks()
            .take(get_parent_indices([len(hits) for hits in doc_indices])),
            "doc_id": shard["doc_ids"].values.take(np.concatenate(doc_indices)),
            "units": np.concatenate(quantized_scores),
        }
    )


def _build_retriever(
    shard: pa.StructScalar, term_ids: np.ndarray, idf: np.ndarray, scoring: Bm25
) -> BlockMaxWand:
    """Score the shard's posting lists for `term_ids` and build a retriever with the terms renumbered from 0."""
    frequencies = shard["frequencies"].values.to_numpy()
    offsets = lengths_to_offsets(frequencies)
    postings = np.frombuffer(
        pa.decompress(shard["postings"].as_buffer(), 8 * int(offsets[-1]), "zstd"),
        "<i4",
    )
    doc_indices, term_freqs = postings.reshape(2, -1).take(
        concat_ranges(offsets[term_ids], offsets[term_ids + 1]), axis=1
    )
    local_term_ids = get_parent_indices(frequencies[term_ids])
    scores = idf[local_term_ids] * scoring.saturation(
        term_freqs, shard["lengths"].values.to_numpy()[doc_indices]
    )
    tie_break_ranks = pc.rank(
        shard["doc_ids"].values, null_placement="at_start"
    ).to_numpy()
    return BlockMaxWand(
        local_term_ids,
        doc_indices.astype(np.int64),
        np.ceil(scores / _SCORE_UNIT),
        tie_break_ranks,
    )
