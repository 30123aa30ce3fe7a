"""Input preparation shared by multiple queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.times import DAY, to_micros
from newsloom.operators.assignment import POST_THRESHOLD, PostMatches
from newsloom.operators.posts import latest_sightings
from newsloom.operators.terms import build_headline_bags, with_bag
from newsloom.operators.timed_matches import match_preceding_headlines
from newsloom.sources.headline_store import HeadlineStore
from newsloom.sources.messages import decode_posts
from newsloom.sources.tables import Tables


def open_seeded_store(tables: Tables, store_dir: str) -> HeadlineStore:
    """Open the store in `store_dir`, seeding it from the `stored_headlines` table if it is new."""
    store = HeadlineStore(tables.spark, store_dir)
    store.seed(tables.read("stored_headlines"))
    return store


def load_archive_bags(tables: Tables, *columns: str) -> DataFrame:
    """Load usable archived headlines as bags of words: headline_id, source, bag, vector and `columns`."""
    bags = build_headline_bags(tables.spread("headline_archive"), tables.cleaner)
    return bags.select("headline_id", "source", "bag", "vector", *columns)


def load_collected_post_bags(tables: Tables) -> DataFrame:
    """Load the latest observation of each collected post, with its bag of words and term vector."""
    return with_bag(
        latest_sightings(tables.read("post_results")), tables.cleaner.tokens("text")
    )


def load_topic_posts(tables: Tables) -> DataFrame:
    """Load and decode valid messages from the post topic."""
    return decode_posts(tables.spread("post_messages"))


def match_topic_posts(tables: Tables) -> PostMatches:
    """Match messages from the post topic against the stored headlines."""
    return PostMatches.find(
        load_topic_posts(tables), tables.read("stored_headlines"), tables.cleaner
    )


def assign_posts_to_preceding_headlines(tables: Tables, bags: DataFrame) -> DataFrame:
    """Assign each collected post to the most similar headline in `bags` seen in the prior 24 hours."""
    posts = load_collected_post_bags(tables)
    posts = posts.select(
        "id", "score", "bag", "vector", to_micros("polled_at").alias("at")
    )
    headlines = bags.withColumn("at", to_micros(col("seen_at")))
    return match_preceding_headlines(posts, headlines, POST_THRESHOLD, DAY)
