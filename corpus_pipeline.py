"""Build a tokenised training mixture from raw documents: filter, deduplicate, mix and encode.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
stages except the last return only the document columns. Handling of nulls, duplicate rows and
empty input is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm import mixing, quality, simhash
from newsloom.llm.columns import DOCUMENT_COLUMNS
from newsloom.llm.queries import compute_bpe_digests, read_corpus_table
from newsloom.llm.reading_order import with_reading_order
from newsloom.workspace import materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on `docs` and the `labels` table."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS), labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest doc_id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to their weights; return documents in reading order."""
    return mixing.mix(docs.select(*DOCUMENT_COLUMNS))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token count, digests of its token ids and decoded text, and `reading_order`."""
    return with_reading_order(compute_bpe_digests(docs), docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
