"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in `column` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def document_key() -> Column:
    """Build a compact `key` that distinguishes documents even if doc_id is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def row_hash() -> Column:
    """Hash doc_id and text. Together with doc_id, this is the join key from a result back to its input row."""
    return xxhash64("doc_id", "text").alias("row_hash")
