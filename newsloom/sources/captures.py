"""Extract rows from captured web pages and API responses. Unparseable captures yield no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    lit,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from newsloom.functions.evaluation import evaluate_once
from newsloom.functions.html_cards import page_cards
from newsloom.functions.json_text import parse_document

# Maps each news API to the name of its items array and the item field used as the key.
_API_FIELDS_BY_SOURCE = {"wire": ("articles", "publishedAt"), "search": ("value", "id")}


def extract_cards(pages: DataFrame) -> DataFrame:
    """Return one row per news card with the page's columns; `_id` combines the card's time and date."""
    cards = pages.select(
        "*", posexplode(page_cards(col("html"))).alias("index", "card")
    )
    return cards.select(
        *pages.drop("html").columns,
        (col("index") + 1).alias("position"),
        concat("card.card_time", lit("-"), "card.card_date").alias("_id"),
        "card.*",
    )


def extract_api_items(responses: DataFrame) -> DataFrame:
    """Return one headline (position, _id, text, source) per item, with the response's columns."""
    items = responses.select("*", posexplode(_api_items()).alias("index", "item"))
    key_ddl = ", ".join(f"{key} string" for _, key in _API_FIELDS_BY_SOURCE.values())
    items = items.withColumn(
        "item", evaluate_once(from_json("item", f"title string, {key_ddl}"))
    )
    key_cols = [
        when(col("feed") == feed, col("item")[key])
        for feed, (_, key) in _API_FIELDS_BY_SOURCE.items()
    ]
    return items.select(
        *responses.drop("body").columns,
        (col("index") + 1).alias("position"),
        coalesce(*key_cols).alias("_id"),
        col("item.title").alias("text"),
        col("feed").alias("source"),
    )


def extract_headlines(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the headlines from all three publishers into a common schema."""
    columns = ["poll_id", "fetch_id", "position", "fetched_at", "_id", "text", "source"]
    cards = extract_cards(pages).withColumns(
        {"text": col("title"), "source": lit("cards")}
    )
    return cards.select(*columns).unionByName(
        extract_api_items(responses).select(*columns)
    )


def count_items(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per fetch with its poll_id, source and item count (`items`)."""
    card_counts = pages.select(
        "poll_id", lit("cards"), array_size(page_cards(col("html")))
    )
    item_counts = responses.select(
        "poll_id", "feed", zeroifnull(array_size(_api_items()))
    )
    return card_counts.union(item_counts).toDF("poll_id", "source", "items")


def extract_trends(responses: DataFrame) -> DataFrame:
    """Return one row per named trend. `position` is numbered across all blocks, counting unnamed entries."""
    blocks = transform(
        parse_document(col("body"), "array<string>"),
        lambda block: from_json(block, "trends array<string>")["trends"],
    )
    entries = responses.select(
        "*", posexplode(flatten(array_compact(blocks))).alias("index", "entry")
    )
    trends = entries.withColumn(
        "trend", evaluate_once(from_json("entry", "name string, volume bigint"))
    )
    return trends.filter(col("trend.name") != "").select(
        "fetch_id",
        (col("index") + 1).alias("position"),
        "place_id",
        "fetched_at",
        "trend.*",
    )


def _api_items() -> Column:
    """Return a response's items as JSON strings, so one malformed item does not invalidate the rest."""
    feed_item_cols = [
        when(
            col("feed") == feed,
            parse_document(col("body"), f"struct<{array_field} array<string>>")[
                array_field
            ],
        )
        for feed, (array_field, _) in _API_FIELDS_BY_SOURCE.items()
    ]
    return coalesce(*feed_item_cols)
