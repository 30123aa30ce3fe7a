"""Encode, decode and validate JSON messages for the headline and post topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when, zeroifnull

from newsloom.functions.evaluation import evaluate_once
from newsloom.functions.json_text import parse_document, serialize_document

PUBLISHER_SCORE = 1000

_TEXT_FIELDS = "_id string, text string, source string"


def encode_headline_value() -> Column:
    """Serialize a row's _id, text and source as a binary headline message."""
    return serialize_document("_id", "text", "source").cast("binary")


def encode_post_value() -> Column:
    """Serialize a row's _id, source, text and score as a binary post message."""
    return serialize_document("_id", "source", "text", "score").cast("binary")


def has_text_fields() -> Column:
    """Return whether a row's _id, text and source are all non-null and non-empty."""
    all_non_empty = (col("_id") != "") & (col("text") != "") & (col("source") != "")
    return coalesce(all_non_empty, lit(False))


def validate_headlines(messages: DataFrame) -> DataFrame:
    """Add each message's _id, text, source, initial score and rejection `reason` (null if valid)."""
    validated = _parse_and_validate(messages, _TEXT_FIELDS)
    return validated.withColumn("score", lit(PUBLISHER_SCORE).cast("bigint"))


def validate_posts(messages: DataFrame) -> DataFrame:
    """Like `validate_headlines`, but a post must also include its score as a 32-bit JSON integer."""
    return _parse_and_validate(messages, f"{_TEXT_FIELDS}, score int").withColumns(
        {
            "reason": coalesce("reason", when(col("score").isNull(), "bad_score")),
            "score": col("score").cast("bigint"),
        }
    )


def decode_headlines(messages: DataFrame) -> DataFrame:
    """Return the valid headline messages, with _id, text, source and score in place of `value`."""
    return (
        validate_headlines(messages)
        .filter(col("reason").isNull())
        .drop("value", "reason")
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """Return the valid post messages, with _id, text, source and score in place of `value`."""
    return (
        validate_posts(messages).filter(col("reason").isNull()).drop("value", "reason")
    )


def get_rejected_messages(headlines: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the headline and post messages that fail validation, with their `topic` and `reason`."""
    validated = validate_headlines(headlines).withColumn("topic", lit("headlines"))
    validated = validated.unionByName(
        validate_posts(posts).withColumn("topic", lit("posts"))
    )
    rejected = validated.filter(col("reason").isNotNull())
    return rejected.select("topic", "msg_offset", "sent_at", "reason", "value")


def _parse_and_validate(messages: DataFrame, fields_ddl: str) -> DataFrame:
    document = parse_document(col("value").cast("string"), f"struct<{fields_ddl}>")
    reason = (
        when(zeroifnull(length("value")) == 0, "empty")
        .when(col("document").isNull(), "malformed")
        .when(~has_text_fields(), "missing_field")
    )
    parsed = messages.withColumn("document", evaluate_once(document)).select(
        "*", "document.*"
    )
    return parsed.withColumn("reason", reason).drop("document")
