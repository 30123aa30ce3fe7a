"""Compute per-document token counts for a unigram tokenizer without materializing the tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie and runs the Viterbi forward step once per node, however many
pre-tokens share that prefix. A pre-token's count is stored at its terminal node. There is no
shuffle, so neither frequent words nor duplicate documents can cause skew.
"""

import math
from array import array
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from sentencepiece import SentencePieceProcessor

from newsloom.llm.batches import Batches, get_parent_indices, sizes, split_batches
from newsloom.llm.columns import sanitize_text

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
TRIE_NODES = 2**20

_SLICE_BYTES = 2**22
_CODE_POINTS = 0x110001


def load_pieces(path: str) -> dict[str, float]:
    """Load the pieces of a SentencePiece model and their log-probabilities, excluding special pieces.

    BPE models store ranks instead, so their pieces are assigned probabilities by Zipf's law. The
    result is a unigram tokenizer over the same vocabulary, whose counts only approximate BPE's.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], trie_nodes: int = TRIE_NODES
) -> DataFrame:
    """Return doc_id, `n_pre_tokens`, `n_tokens` and `log_probability` for each (doc_id, text) row.

    As in SentencePiece, a pre-token begins at the start of the text and at every space, and is
    prefixed with "▁". It is segmented into the most probable `pieces`, with ties broken by
    fewest tokens. An out-of-vocabulary character counts as one token per UTF-8 byte.

    Null and empty texts have zero tokens. Every input row produces one output row, including
    duplicates and null doc_ids. The trie is reset once it exceeds `trie_nodes` nodes, which does
    not affect the results.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(build_suffix_scores(pieces))
    text = nullif(sanitize_text(), lit("")).alias("text")
    return docs.select(col("doc_id").cast("bigint"), text).mapInArrow(
        partial(_count_batch_tokens, vocabulary=vocabulary, trie_nodes=trie_nodes),
        "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double",
    )


def build_suffix_scores(pieces: Mapping[str, float]) -> dict[str, float]:
    """Map each piece to its score, and each suffix that is not itself a piece to negative infinity."""
    return {
        piece[start:]: -math.inf for piece in pieces for start in range(1, len(piece))
    } | dict(pieces)


class PrefixTrie:
    """A trie whose nodes hold the score and the token count of their prefix's best segmentation."""

    def __init__(self, suffix_scores: Mapping[str, float]) -> None:
        self._endings = suffix_scores
        self._unknown = (
            min(filter(math.isfinite, suffix_scores.values()), default=0.0)
            - UNKNOWN_PENALTY
        )
        self._children: dict[int, int] = {}
        self.scores = array("d", [0.0])
        self.counts = array("q", [0])

    def insert(self, pre_token: str) -> int:
        """Insert `pre_token` and return its terminal node. Only new prefixes are scored."""
        children, node, path = self._children, 0, [0]
        for character in pre_token:
            edge = node * _CODE_POINTS + ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pre_token, path)
            path.append(node)
        return node

    def _add_node(self, pre_token: str, path: list[int]) -> int:
        """Add a node for the character after `path`, running the Viterbi step over pieces that end there."""
        scores = self.scores
        counts = self.counts
        end = len(path)
        best_score = scores[path[-1]] + self._unknown
        best_count = counts[path[-1]] + len(pre_token[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = self._endings.get(pre_token[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if (
                score > best_score
                or score == best_score
                and counts[path[start]] < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(counts) - 1


def _count_batch_tokens(
    batches: Batches, vocabulary: Broadcast, trie_nodes: int
) -> Batches:
    trie = None
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        if trie is None or len(trie.counts) > trie_nodes:
            trie = PrefixTrie(vocabulary.value)
        words = pc.split_pattern(
            pc.replace_substring(batch["text"], WORD_START, " "), " "
        )
        encoded, row_indices = words.flatten().dictionary_encode(), get_parent_indices(
            sizes(words)
        )
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        terminal_nodes = [trie.insert(WORD_START + word) for word in distinct_words]
        n_tokens, log_probability = (
            np.bincount(
                row_indices,
                np.array(node_values)[terminal_nodes][encoded.indices.to_numpy()],
                len(batch),
            )
            for node_values in (trie.counts, trie.scores)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_pre_tokens": sizes(words),
                "n_tokens": n_tokens.astype(np.int64),
                "log_probability": log_probability.astype(np.float64),
            }
        )
