"""Score documents with a hidden Markov language model over the full vocabulary.

Each state emits a symbol, and each symbol emits a word. The most frequent words have dedicated
symbols. All others are bucketed by suffix and weighted within their bucket by smoothed count.
This bounds the size of the HMM parameters, which are sent to every task. The word counts grow with
the corpus and stay in a Spark table. Only rare words are joined to it, which avoids join key skew.
"""

import math
import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from newsloom.functions.numbers import sum_or_zero
from newsloom.llm.batches import (
    Batches,
    TokenizedWords,
    to_list_array,
    split_batches,
    split_words,
)
from newsloom.llm.columns import sanitize_text
from newsloom.llm.hmm import baum_welch, with_likelihood
from newsloom.operators.joins import lookup
from newsloom.workspace import materialize_as_parquet, materialize_with_metrics

STATES = 8
ITERATIONS = 5
WORD_SYMBOLS = 4096
FREQUENT_WORDS = 2**17

# End-of-document token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_SMOOTHING = 0.5
_SUFFIX_SYMBOLS = 512
_SUFFIX_CHARS = 3
_MIN_SYMBOL_COUNT = 5
_MAX_FREQUENT_WORD_BYTES = 64
_SLICE_BYTES = 3 * 2**20
_ENCODED_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, symbols array<int>, log_symbol_mass double,
    n_frequent bigint, log_frequent_mass double, rare_words array<string>"""


class _Lexicon(NamedTuple):
    """The frequent `words` with their `counts` and `symbols`, and the smoothed count of every symbol."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    symbol_masses: np.ndarray


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    n_states: int = STATES,
    iterations: int = ITERATIONS,
    word_symbols: int = WORD_SYMBOLS,
    frequent_words: int = FREQUENT_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Train on the (doc_id, text) rows where `held_out` is false or null, then score every row.

    Text is lowercased (A-Z only), split on ASCII whitespace and terminated with an end token.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (unigram log10 probability with add-0.5 smoothing) and score (log10 probability under the HMM).

    Null and empty texts yield only the end token, and long texts are never truncated. Every input
    row is counted and produces one output row, including duplicates and rows with a null doc_id.
    With no training rows, all tokens are out of vocabulary and the model equals its prior. At most
    `word_symbols` words get a dedicated symbol. Counts for at most `frequent_words` words are sent
    to every task; this limit affects performance only.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts_df = docs_df.select(col("doc_id").cast("bigint"), held_out, sanitize_text())
    partial_counts_df = texts_df.filter("NOT held_out").mapInArrow(
        _count_words, "word string, ending int, count bigint"
    )
    vocabulary, totals = materialize_with_metrics(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        tokens=sum_or_zero("count"),
        words=count("*"),
    )
    lexicon = _build_lexicon(
        vocabulary, word_symbols, max(frequent_words, word_symbols)
    )
    encoded_df = texts_df.mapInArrow(
        partial(_encode_batches, lexicon=lexicon), _ENCODED_SCHEMA
    )
    # Batch documents of similar length together so the HMM time steps vectorize efficiently.
    encoded_df = encoded_df.sortWithinPartitions("n_tokens").withColumn(
        "row", monotonically_increasing_id()
    )
    encoded_df = materialize_as_parquet(encoded_df, "token-symbols")

    frequencies = lexicon.symbol_masses / lexicon.symbol_masses.sum()
    model = baum_welch(
        encoded_df.filter("NOT held_out"), frequencies, n_states, iterations, seed
    )
    scored_df = with_likelihood(encoded_df.drop("rare_words"), model)

    n_known = col("n_frequent") + zeroifnull("n_rare")
    log_mass = (
        col("log_frequent_mass")
        + zeroifnull("log_rare_mass")
        + (col("n_tokens") - n_known) * math.log10(_SMOOTHING)
    )
    log_total = math.log10(totals["tokens"] + _SMOOTHING * (totals["words"] + 1))
    return scored_df.join(
        _aggregate_rare_words(encoded_df, vocabulary), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(totals["tokens"]).cast("bigint").alias("train_tokens"),
        (log_mass - col("n_tokens") * log_total).alias("base_score"),
        (col("log10_likelihood") + log_mass - col("log_symbol_mass")).alias("score"),
    )


def _build_lexicon(
    vocabulary: DataFrame, word_symbols: int, frequent_words: int
) -> _Lexicon:
    """Collect a bounded set of frequent words to the driver and assign their symbols.

    Each suffix bucket reserves mass for one unseen word. To avoid a global sort, the frequency
    cutoffs come from a log-scale histogram with 16 levels per doubling of the count.
    """
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    binned_df = vocabulary.withColumn(
        "level", when(is_short, floor(16 * log2("count"))).otherwise(-1)
    )
    histogram = (
        binned_df.groupBy("level", "ending").agg(count("*"), F.sum("count")).toArrow()
    )
    levels, suffix_symbols, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )
    n_at_or_above = np.bincount(levels[levels >= 0], n_words[levels >= 0])[
        ::-1
    ].cumsum()
    min_frequent_level, min_symbol_level = (
        int((n_at_or_above > limit).sum()) for limit in (frequent_words, word_symbols)
    )

    top_words = binned_df.filter(col("level") >= min_frequent_level).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()
    symbols = top_words["ending"].to_numpy().copy()
    n_dedicated = int(
        (
            (top_words["level"].to_numpy() >= min_symbol_level)
            & (counts >= _MIN_SYMBOL_COUNT)
        ).sum()
    )
    dedicated_masses = counts[:n_dedicated] + _SMOOTHING
    suffix_masses = (
        _SMOOTHING
        + np.bincount(suffix_symbols, n_tokens + _SMOOTHING * n_words, _SUFFIX_SYMBOLS)
        - np.bincount(symbols[:n_dedicated], dedicated_masses, _SUFFIX_SYMBOLS)
    )
    symbols[:n_dedicated] = _SUFFIX_SYMBOLS + np.arange(n_dedicated)
    return _Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        symbols,
        np.append(suffix_masses, dedicated_masses),
    )


def _aggregate_rare_words(encoded_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each `row`, count the rare words seen in training and sum their log10 smoothed counts."""
    occurrences_df = encoded_df.select("row", explode("rare_words").alias("word"))
    matched_df = lookup(
        occurrences_df, vocabulary.select("word", "count").hint("merge"), ["word"]
    )
    # The join spreads a row's words across partitions, so map-side aggregation would not shrink the shuffle.
    grouped_by_row = matched_df.select("row", "count").repartition("row").groupBy("row")
    return grouped_by_row.agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("count") + _SMOOTHING)).alias("log_rare_mass"),
    )


def _tokenize(texts: pa.Array) -> TokenizedWords:
    words = split_words(pc.ascii_lower(texts))
    end_offsets = np.bincount(words.rows, minlength=len(texts)).cumsum()
    return TokenizedWords(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, end_offsets, len(words.distinct)),
        np.insert(words.rows, end_offsets, np.arange(len(texts))),
    )


def _endings(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    symbols = [
        zlib.crc32(suffix.encode()) % _SUFFIX_SYMBOLS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(symbols, np.int32)[suffixes.indices.to_numpy()]


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        distinct_words, codes, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {
                "word": distinct_words,
                "ending": _endings(distinct_words),
                "count": np.bincount(codes),
            }
        )


def _encode_batches(batches: Batches, lexicon: _Lexicon) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        distinct_words, codes, row_indices = _tokenize(batch["text"])
        lexicon_indices = (
            pc.index_in(distinct_words, lexicon.words).fill_null(-1).to_numpy()
        )
        is_frequent = lexicon_indices >= 0
        symbols = _endings(distinct_words)
        log_masses = np.zeros(len(distinct_words))
        symbols[is_frequent] = lexicon.symbols[lexicon_indices[is_frequent]]
        log_masses[is_frequent] = np.log10(
            lexicon.counts[lexicon_indices[is_frequent]] + _SMOOTHING
        )
        is_rare = ~is_frequent[codes]
        n_tokens = np.bincount(row_indices)
        n_rare = np.bincount(row_indices[is_rare], minlength=len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": n_tokens,
                "symbols": to_list_array(symbols[codes], n_tokens),
                "log_symbol_mass": np.bincount(
                    row_indices, np.log10(lexicon.symbol_masses)[symbols][codes]
                ),
                "n_frequent": n_tokens - n_rare,
                "log_frequent_mass": np.bincount(row_indices, log_masses[codes]),
                "rare_words": to_list_array(
                    distinct_words.take(codes[is_rare]), n_rare
                ),
            }
        )
