"""Predefined queries that run the corpus operators on a directory of `<name>.parquet` tables.

The tables are documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality), pages
(page_id, url, html) and embeddings (vec_id, embedding). Tokenizer files are read from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
)

from newsloom.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    language_model,
    mixing,
    quality,
    search,
    simhash,
    token_counts,
    warc,
)
from newsloom.sources.tables import Tables
from newsloom.workspace import materialize, new_scratch_path

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from the directory `sf_dir`."""
    return spark.read.parquet(Tables(spark, sf_dir).path(name))


def load_reference_sql(name: str) -> str:
    """Load a query's brute-force DuckDB reference implementation from `<name>.sql`."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def compute_bpe_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each document, returning n_tokens and the SHA-256 of its token IDs and decoded text."""
    tokenizer = bpe.load_tokenizer(_tokenizer_path(tokenizer_dir, BPE_FILE))
    return bpe.encode(docs, tokenizer, and_decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
        "row_hash",
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token IDs and decoded text."""
    return compute_bpe_digests(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_dir
    ).drop("row_hash")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and summarize each record read back."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, sf_dir, "pages"), archive_path)
    headers = warc.read_archives(spark, archive_path).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "declared_digest",
    )
    resolved = warc.resolve_revisits(
        materialize(headers), "payload_bytes", "payload_digest"
    )
    return resolved.drop("declared_digest")


def unigram_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    pieces = token_counts.load_pieces(_tokenizer_path(tokenizer_dir, PIECES_FILE))
    return token_counts.count_tokens(
        read_corpus_table(spark, sf_dir, "documents"), pieces
    )


def bm25_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document whose doc_id is divisible by 100."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    queries = docs.filter(col("doc_id") % 100 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search.SearchIndex.build(docs).search(queries)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_documents(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.score_documents(docs, labels)


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of at least 0.9 and its resulting group."""
    return embedding_dedup.group_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = html_extraction.extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's likelihood under a hidden Markov model trained on 80% of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_documents(
        read_corpus_table(spark, sf_dir, "documents"), is_held_out
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document spans in each slot of a mixture that weights sources by the square root of their size."""
    return mixing.schedule_block_spans(read_corpus_table(spark, sf_dir, "documents"))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
