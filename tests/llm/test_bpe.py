"""Tests that compare chunked BPE with whole-text tokenization."""

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer, normalizers

from newsloom.llm import bpe
from newsloom.llm.queries import BPE_FILE, compute_bpe_digests
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    document,
    generate_edge_case_documents,
    generate_prose,
    tokenizer_path,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

# Fragments with context-dependent tokenization: special tokens, contractions, combining marks and unusual whitespace.
FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <| |> 's 'll ' e É Σ İ ß 12 3 . , !? word Word 你好 🙂".split(),
    *" \n\t\r\x1c\x85\xa0 　̣́각",
    "  ",
    " \n ",
]


@pytest.mark.parametrize("name", [BPE_FILE, "byte_bpe_50k.json"])
def test_chunked_encode_and_decode_match_whole_text_tokenization(
    spark, name, monkeypatch
):
    monkeypatch.setattr(bpe, "_SLICE_SIZE", 3_000)
    rng = random.Random(2)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 400))) for _ in range(150)
    ]
    rows = generate_edge_case_documents() + [
        document(1000 + n, fuzz_texts[n % 150] + fuzz_texts[n % 7]) for n in range(300)
    ]
    tokenizer = bpe.load_tokenizer(tokenizer_path(name))
    encoded = bpe.encode(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
        tokenizer,
        chunk_chars=12,
    )
    result = bpe.decode(encoded.selectExpr("doc_id", "ids", "1 AS decoded"), tokenizer)

    reference_ids = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in reference_ids
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_encode_reuses_shared_chunks_at_any_offset_and_shuffles_texts_once(spark):
    rng = random.Random(3)
    passage = generate_prose(rng, 4000)
    rows = [
        document(n, f"{generate_prose(rng, 3 + n)} {passage}") for n in range(3)
    ] + [document(9, generate_prose(rng, 2000))]
    encoded = bpe.encode(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        bpe.load_tokenizer(tokenizer_path(BPE_FILE)),
    )
    chunk_counts = {
        row.doc_id: (row.n_chunks, row.n_shared_chunks) for row in encoded.collect()
    }
    assert all(chunk_counts[n][1] >= chunk_counts[n][0] - 2 > 5 for n in range(3))
    assert chunk_counts[9][1] == 0
    assert "ReusedExchange" in encoded._jdf.queryExecution().executedPlan().toString()


def test_chunks_concatenate_to_original_text():
    for text in (
        "",
        "short",
        "ab" * 5000,
        generate_prose(random.Random(4), 3000, "bb"),
    ):
        assert "".join(bpe.split_content_defined_chunks(text)) == text


def test_digests_for_known_text_null_text_and_empty_input(spark):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [document(1, "A  photo of\na CAT"), document(2, None)]
    )
    assert [row[:4] for row in collect_sorted_rows(compute_bpe_digests(docs))] == [
        (
            1,
            5,
            digest("320 1125 539 320 2368"),
            digest("a</w> photo</w> of</w> a</w> cat</w>"),
        ),
        (2, 0, digest(""), digest("")),
    ]
    assert compute_bpe_digests(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_rejects_position_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    tokenizer.normalizer = normalizers.Prepend("x")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="neighbouring words"):
        bpe.load_tokenizer(str(tmp_path / "prefixed.json"))
