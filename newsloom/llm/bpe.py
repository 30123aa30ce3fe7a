"""BPE encoding and decoding. Passages shared between documents are encoded only once.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs. Spark
counts the chunk digests, encodes each shared chunk from one document, and joins the token ids back to
every document that contains it. Chunk boundaries can fall inside a word, so the text around each one
is re-encoded in a window that expands until its tokens match the chunks on both sides.
"""

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, lit, struct
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder
from zstandard import ZstdCompressor, ZstdDecompressor

from newsloom.llm.batches import Batches, to_list_array, sizes, split_batches
from newsloom.llm.columns import row_hash, sanitize_text
from newsloom.operators.joins import lookup
from newsloom.workspace import materialize_as_parquet

CHUNK_CHARS = 1024

_HASH_BASE = 0x9E3779B1
_HASH_SPANS = (1, 2, 4, 8)
_INITIAL_CONTEXT_SIZE = 8
_SLICE_SIZE = 2**19
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 64
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, n_chunks bigint, n_shared_chunks bigint, row_hash bigint"

# A word ends where a space or line feed follows a non-whitespace character. No token spans this boundary.
_WORD = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++")
_NEXT_WORD_END = re.compile(r"(?<=\S)(?=[ \n])|\Z")
_LAST_WORD_END = re.compile(r".*\S(?=[ \n])|", re.DOTALL)
_PROBE_TEXT = "It's  42,\n\n\tcafé au lait ! x\ny, and so on."


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from the JSON file at `path`, with truncation and padding disabled.

    Raises ValueError unless it encodes each word independently, as byte-level and end-of-word BPE do.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = _ChunkEncoder(tokenizer)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_words = any(
        token.rstrip or re.search(r"\S[ \n.,]", token.content) for token in added_tokens
    )
    if spans_words or encoder.by_words(_PROBE_TEXT) != encoder.afresh(_PROBE_TEXT):
        raise ValueError(
            f"The tokens of {path} depend on neighbouring words, so chunks cannot be reused"
        )
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = CHUNK_CHARS,
    and_decode: bool = False,
) -> DataFrame:
    """Encode (doc_id, text) rows into `doc_id`, `ids`, `n_chunks`, `n_shared_chunks` and `row_hash`.

    The ids match `tokenizer` run on the full text, without truncation or added special tokens.
    `chunk_chars` is the target chunk size and affects only performance. Null and empty texts produce
    no ids. Each input row produces one output row, including duplicates and rows with a null doc_id.
    `and_decode` adds the same column as `decode` while avoiding a second Python worker per task.
    """
    encode_kwargs = {
        "tokenizer": docs.sparkSession.sparkContext.broadcast(tokenizer),
        "chunk_chars": chunk_chars,
    }
    texts = docs.select(
        row_hash().alias("row"), col("doc_id").cast("bigint"), sanitize_text()
    )

    chunk_refs = texts.mapInArrow(
        partial(_compute_chunk_digests, chunk_chars=chunk_chars),
        "row bigint, digest binary",
    )
    # The digests are used twice, and materializing them is much cheaper than re-chunking the texts.
    chunk_refs = materialize_as_parquet(chunk_refs, "chunk-digests")
    ref_counts = chunk_refs.groupBy("digest").agg(
        F.min("row").alias("row"), count("*").alias("uses")
    )
    assignments = (
        ref_counts.filter("uses > 1")
        .groupBy("row")
        .agg(collect_list("digest").alias("digests"))
    )

    # Both joins reuse the same shuffle of the texts, and zstd compresses it better than Spark's codec.
    compressed = texts.mapInArrow(
        _compress_texts, "row bigint, doc_id bigint, packed binary"
    )
    encoded_chunks = lookup(compressed, assignments.hint("merge"), ["row"]).mapInArrow(
        partial(_encode_shared_chunks, **encode_kwargs), "digest binary, ids binary"
    )
    shared_chunks = (
        lookup(chunk_refs, encoded_chunks.hint("merge"), ["digest"])
        .groupBy("row")
        .agg(collect_set(struct("digest", "ids")).alias("shared"))
    )
    documents = lookup(compressed, shared_chunks.hint("merge"), ["row"], "left")
    encode_fn = partial(_encode_documents, **encode_kwargs)
    if not and_decode:
        return documents.mapInArrow(encode_fn, _ENCODED_SCHEMA)
    decode_fn = _make_batch_decoder(docs.sparkSession, tokenizer)
    schema = f"{_ENCODED_SCHEMA}, decoded string"
    return documents.mapInArrow(lambda batches: decode_fn(encode_fn(batches)), schema)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the `ids` column into a `decoded` text column, including special tokens.

    Null and empty lists decode to an empty string. An existing `decoded` column is replaced.
    """
    df = encoded.drop("decoded")
    schema = df.withColumn("decoded", lit("")).schema.toNullable()
    return df.mapInArrow(_make_batch_decoder(encoded.sparkSession, tokenizer), schema)


def split_content_defined_chunks(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> list[str]:
    """Split `text` wherever the polynomial rolling hash of the last 16 characters is below a threshold.

    A boundary within `chunk_chars // 8` of the previous candidate is skipped, so that repetitive
    text does not produce tiny chunks. Both rules depend only on nearby text.
    """
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(_HASH_BASE)
    for span in _HASH_SPANS:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_BASE, span, 2**32)) + hashes[span:]
        )
    candidates = (
        np.flatnonzero(hashes[:-1] < 2**32 // chunk_chars) + sum(_HASH_SPANS) + 1
    ).tolist()
    boundaries = [
        pos
        for prev, pos in pairwise([0, *candidates])
        if pos - prev >= chunk_chars // 8
    ]
    return [text[start:stop] for start, stop in pairwise([0, *boundaries, len(text)])]


class _ChunkEncoder(dict):
    """Encodes text chunks as packed token ids, with a per-word cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self.id_format = "H" if tokenizer.get_vocab_size() <= 2**16 else "I"
        self._id_bytes = array(self.id_format).itemsize

    def __missing__(self, word: str) -> bytes:
        # A period or comma after a letter is a separate token, and splitting it off improves the cache hit rate.
        ends_with_punct = (
            word[-1] in ".," and word[-2:-1].isascii() and word[-2:-1].isalpha()
        )
        ids = self[word[:-1]] + self[word[-1]] if ends_with_punct else self.afresh(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def afresh(self, text: str) -> bytes:
        return array(
            self.id_format, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def by_words(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _WORD.findall(text)))

    def all_by_words(self, texts: list[str]) -> list[bytes]:
        """Vectorised `by_words`. Dictionary encoding ensures each distinct word is looked up once."""
        _, offsets, data = pa.array([*texts, "."], pa.string()).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        chars = np.frombuffer(data, np.uint8, offsets[-1] + 1)
        # Split only after non-whitespace that is cheap to detect in UTF-8: printable ASCII and two-byte letters.
        is_non_space = (chars > 0x20) & (chars < 0x7F)
        is_non_space[1:] |= chars[:-1] >= 0xC3
        is_boundary = (chars == ord(" ")) | (chars == ord("\n"))
        is_boundary[1:] &= is_non_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data
        ).dictionary_encode()
        ids = pa.array(
            [self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)],
            pa.binary(),
        )
        ids_per_text = to_list_array(
            ids.take(words.indices), np.diff(boundaries.searchsorted(offsets))
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def stitch(self, text: str, chunks: list[str], parts: list[bytes]) -> bytearray:
        """Merge the independently encoded chunks in `parts` into the token ids of the full `text`."""
        offsets = [0, *accumulate(map(len, chunks))]
        ids, next_idx = bytearray(parts[0]), 1
        while next_idx < len(parts):
            next_idx = self._repair(text, offsets, parts, next_idx, ids) + 1
        return ids

    def _repair(
        self,
        text: str,
        offsets: list[int],
        parts: list[bytes],
        chunk_idx: int,
        ids: bytearray,
    ) -> int:
        """Extend `ids` across the boundary before `chunk_idx` and return the index of the last chunk consumed.

        The re-encoded window is aligned to word ends, so it may span entire chunks. It is accepted
        once its first and last tokens match the chunks' own tokens at those positions.
        """
        boundary = offsets[chunk_idx]
        context_size = _INITIAL_CONTEXT_SIZE
        id_bytes = self._id_bytes
        while True:
            start = _LAST_WORD_END.match(text, 0, max(boundary - context_size, 0)).end()
            stop = _NEXT_WORD_END.search(text, boundary + context_size).start()
            last_idx = bisect_left(offsets, stop) - 1
            left_ids = self.by_words(text[start:boundary])
            right_ids = self.by_words(text[offsets[last_idx] : stop])
            window_ids = self.afresh(text[start:stop])
            left_matches = window_ids[:id_bytes] == left_ids[
                :id_bytes
            ] and ids.endswith(left_ids)
            right_matches = window_ids[-id_bytes:] == right_ids[-id_bytes:] and parts[
                last_idx
            ].startswith(right_ids)
            if (left_matches or start == 0) and (right_matches or stop == len(text)):
                ids[len(ids) - len(left_ids) :] = (
                    window_ids + parts[last_idx][len(right_ids) :]
                )
                return last_idx
            context_size *= 2


def _hash_chunk(chunk: str) -> bytes:
    return blake2b(chunk.encode(), digest_size=16).digest()


def _compute_chunk_digests(batches: Batches, chunk_chars: int) -> Batches:
    for batch in batches:
        digest_sets = [
            set(
                map(
                    _hash_chunk, split_content_defined_chunks(text.as_py(), chunk_chars)
                )
            )
            for text in batch["text"]
        ]
        row_hashes = (
            batch["row"].to_numpy().repeat([len(digests) for digests in digest_sets])
        )
        digests = pa.array(
            [digest for digests in digest_sets for digest in digests], pa.binary()
        )
        yield pa.record_batch({"row": row_hashes, "digest": digests})


def _compress_texts(batches: Batches) -> Batches:
    compressor = ZstdCompressor(level=1)
    for batch in split_batches(batches, "text", 8 * _SLICE_SIZE):
        compressed = pa.array(
            [compressor.compress(text.as_buffer()) for text in batch["text"]],
            pa.binary(),
        )
        yield batch.drop_columns("text").append_column("packed", compressed)


def _decompress_texts(batch: pa.RecordBatch) -> Iterator[str]:
    decompressor = ZstdDecompressor()
    return (
        decompressor.decompress(compressed.as_py()).decode()
        for compressed in batch["packed"]
    )


def _encode_shared_chunks(
    batches: Batches, tokenizer: Broadcast, chunk_chars: int
) -> Batches:
    encoder = _ChunkEncoder(tokenizer.value)
    for batch in split_batches(batches, "packed", _SLICE_SIZE):
        encoded = {}
        for text, digests in zip(
            _decompress_texts(batch), batch["digests"].to_pylist()
        ):
            chunks = {
                _hash_chunk(chunk): chunk
                for chunk in split_content_defined_chunks(text, chunk_chars)
            }
            encoded |= {
                digest: encoder.by_words(chunks[digest])
                for digest in chunks.keys() & digests
            }
        columns = [
            pa.array(list(values), pa.binary())
            for values in (encoded, encoded.values())
        ]
        yield pa.record_batch(columns, names=["digest", "ids"])


def _encode_documents(
    batches: Batches, tokenizer: Broadcast, chunk_chars: int
) -> Batches:
    encoder = _ChunkEncoder(tokenizer.value)
    for batch in split_batches(batches, "packed", _SLICE_SIZE):
        texts = list(_decompress_texts(batch))
        chunks = [split_content_defined_chunks(text, chunk_chars) for text in texts]
        shared_parts = list(
            map(_lookup_shared_chunk_ids, chunks, batch["shared"].to_pylist())
        )
        unshared_chunks = [
            chunk
            for chunk, ids in zip(chain(*chunks), chain(*shared_parts))
            if ids is None
        ]
        unshared_parts = iter(encoder.all_by_words(unshared_chunks))
        parts = [
            [next(unshared_parts) if ids is None else ids for ids in doc_parts]
            for doc_parts in shared_parts
        ]
        encoded = [
            np.frombuffer(ids, encoder.id_format)
            for ids in map(encoder.stitch, texts, chunks, parts)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(
                    np.concatenate(encoded).astype(np.int32),
                    [len(ids) for ids in encoded],
                ),
                "n_chunks": [len(doc_chunks) for doc_chunks in chunks],
                "n_shared_chunks": [
                    len(doc_parts) - doc_parts.count(None) for doc_parts in shared_parts
                ],
                "row_hash": batch["row"],
            }
        )


def _lookup_shared_chunk_ids(
    chunks: list[str], shared_chunks: list[dict] | None
) -> list[bytes | None]:
    """Return the precomputed token ids for each chunk, or None if it is not in `shared_chunks`."""
    ids_by_digest = {entry["digest"]: entry["ids"] for entry in shared_chunks or ()}
    return [
        ids_by_digest.get(_hash_chunk(chunk)) if ids_by_digest else None
        for chunk in chunks
    ]


def _make_batch_decoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[Batches], Batches]:
    vocab = pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
    return partial(
        _decode_batches,
        spellings=spark.sparkContext.broadcast(vocab),
        decoder=tokenizer.decoder,
    )


def _decode_batches(
    batches: Batches, spellings: Broadcast, decoder: Decoder | None
) -> Batches:
    for batch in split_batches(batches, "ids", _SLICE_SIZE):
        tokens = to_list_array(
            spellings.value.take(batch["ids"].flatten()), sizes(batch["ids"])
        )
        if decoder is None:
            decoded = pc.binary_join(tokens, " ")
        else:
            decoded = pa.array(
                [decoder.decode(doc_tokens) for doc_tokens in tokens.to_pylist()],
                pa.string(),
            )
        yield batch.append_column("decoded", decoded)
