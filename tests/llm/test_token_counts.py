"""Test unigram token counts against a reference Viterbi implementation and hand-computed cases."""

import pytest
from tokenizers.models import Unigram

from newsloom.llm import token_counts
from newsloom.llm.queries import PIECES_FILE
from newsloom.llm.token_counts import (
    PrefixTrie,
    count_tokens,
    load_pieces,
    build_suffix_scores,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
    tokenizer_path,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

PIECES = {
    "▁": -1.0,
    "a": -2.0,
    "b": -2.0,
    "c": -2.0,
    "▁a": -3.0,
    "ab": -1.0,
    "abc": -9.0,
    "bc": -0.5,
}


@pytest.mark.parametrize("trie_nodes", [1, 10**6])
def test_counts_match_reference_unigram_model(spark, trie_nodes, monkeypatch):
    monkeypatch.setattr(token_counts, "_SLICE_BYTES", 5_000)
    pieces = load_pieces(tokenizer_path(PIECES_FILE))
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *pieces.items()], unk_id=0, byte_fallback=True
    )
    rows = generate_edge_case_documents()
    expected = []
    for doc_id, text, *_ in rows:
        words = text.split(" ") if text else []
        expected.append(
            (doc_id, len(words), sum(len(model.tokenize("▁" + word)) for word in words))
        )
    counts = count_tokens(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
        pieces,
        trie_nodes,
    )
    assert_same_rows(collect_sorted_rows(counts.drop("log_probability")), expected)


def test_best_segmentation_tie_breaking_and_byte_fallback(spark):
    texts = ["abc", "a", "é", "a  ab", None]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [document(n, text) for n, text in enumerate(texts)]
    )
    assert collect_sorted_rows(count_tokens(docs, PIECES)) == [
        (
            0,
            1,
            2,
            -3.5,
        ),  # "▁a bc" outscores the greedy "▁ abc" and has fewer tokens than the tied "▁ a bc"
        (1, 1, 1, -3.0),
        (2, 1, 3, -20.0),  # "▁" and two byte-fallback tokens
        (3, 3, 4, -6.0),  # "▁a", "▁", "▁ ab"
        (4, 0, 0, 0.0),
    ]
    assert count_tokens(docs.limit(0), PIECES).collect() == []


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(build_suffix_scores(PIECES))
    terminals = [trie.insert(word) for word in ("▁abc", "▁abb", "▁ab", "▁abc")]
    assert len(trie.counts) == 6 and terminals[0] == terminals[3]
    assert [trie.counts[node] for node in terminals] == [2, 3, 2, 2]
