"""Feature extraction for the quality classifier's two views: document text and metadata."""

import operator
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from zstandard import ZstdCompressor

from newsloom.llm.batches import to_list_array

# Character classes for the bigram features. All other characters fall into one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!#$%&*+/<=>?@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        _NUM_CHAR_CLASSES - 1,
    )
    for byte in range(256)
)
_WORD_BUCKETS = 48
_NUM_TEXT_STATS = 5
_SHORT_WORD_BYTES = 3
# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_EXTRA_WORDS, _EXTRA_BYTES = 10, 60
_SOURCE_SLOTS = 64
_LANGUAGE_SLOTS = 16
_LENGTH_SLOTS = 24

FEATURE_DIMS = {
    "content": _NUM_CHAR_CLASSES**2 + _WORD_BUCKETS + _NUM_TEXT_STATS,
    "metadata": _SOURCE_SLOTS + _LANGUAGE_SLOTS + _LENGTH_SLOTS,
}


def content_features() -> Column:
    """Extract character-class bigrams, hashed word counts and repetition statistics from the full `text`.

    All features are normalized by text length.
    """
    return arrow_udf(_featurize_batch, "array<float>")(col("text").cast("binary"))


def metadata_indices() -> Column:
    """Return the three active feature indices: hashed `source`, hashed `lang` and log2-bucketed `n_chars`."""
    length_bucket = least(
        floor(log2(greatest("n_chars", lit(1)))), lit(_LENGTH_SLOTS - 1)
    )
    return array(
        pmod(xxhash64("source"), lit(_SOURCE_SLOTS)),
        pmod(xxhash64("lang"), lit(_LANGUAGE_SLOTS)) + _SOURCE_SLOTS,
        length_bucket + _SOURCE_SLOTS + _LANGUAGE_SLOTS,
    )


def metadata_features(active_indices: Column) -> Column:
    """Expand the output of `metadata_indices` into a dense multi-hot vector."""
    all_indices = sequence(lit(0), lit(FEATURE_DIMS["metadata"] - 1))
    return transform(
        all_indices, lambda index: array_contains(active_indices, index).cast("float")
    )


def _featurize_batch(texts: pa.Array) -> pa.Array:
    compressor = ZstdCompressor(level=-1)
    features = np.array(
        [_featurize_text(text.as_py() or b"", compressor) for text in texts], np.float32
    )
    return to_list_array(features.ravel(), np.full(len(texts), FEATURE_DIMS["content"]))


def _featurize_text(text: bytes, compressor: ZstdCompressor) -> np.ndarray:
    words = text.lower().split()
    n_bytes = len(text) + _EXTRA_BYTES
    n_words = len(words) + _EXTRA_WORDS
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_freqs = (
        np.bincount(
            class_ids[:-1] * _NUM_CHAR_CLASSES + class_ids[1:],
            minlength=_NUM_CHAR_CLASSES**2,
        )
        / n_bytes
    )
    word_counts = Counter(words)
    counts = np.fromiter(word_counts.values(), np.int64)
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % _WORD_BUCKETS
    text_stats = [
        (len(words) - len(word_counts)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        counts[np.fromiter(map(len, word_counts), np.int64) <= _SHORT_WORD_BYTES].sum()
        / n_words,
        max(len(text) - len(compressor.compress(text)), 0) / n_bytes,
    ]
    return np.concatenate(
        [
            np.sqrt(bigram_freqs),
            np.bincount(buckets, counts, _WORD_BUCKETS) / n_words,
            text_stats,
        ]
    )
