"""A persistent story index, updated incrementally as headlines are added to the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null

from newsloom.operators.stories import (
    extend_stories,
    classify_story_changes,
    with_story_id,
)
from newsloom.sources.table_set import Table, TableSet, Transaction

STORY_MEMBERS = Table(
    "story_members",
    "headline_id bigint, source string, bag string, story_id bigint",
    key=("headline_id",),
)


def add_to_stories(tables: TableSet, bags: DataFrame) -> DataFrame:
    """Add the new headlines in `bags` to `STORY_MEMBERS` and return the stories that changed.

    Only new headlines are matched. Only those headlines and the members of merged stories are upserted.
    """
    previous_members = tables.read(STORY_MEMBERS)
    incoming = bags.select("headline_id", "source", "bag", "vector")

    def upsert_members(txn: Transaction) -> None:
        if not txn.has(STORY_MEMBERS):
            txn.upsert(STORY_MEMBERS, with_story_id(incoming))
            return
        existing = txn.read(STORY_MEMBERS)
        members = extend_stories(
            existing, incoming.join(existing, "headline_id", "left_anti")
        )
        txn.upsert(
            STORY_MEMBERS, members.filter(~equal_null("story_id", "old_story_id"))
        )

    tables.commit(upsert_members)
    old_story_ids = previous_members.select(
        "headline_id", col("story_id").alias("old_story_id")
    )
    return classify_story_changes(
        tables.read(STORY_MEMBERS).join(old_story_ids, "headline_id", "left")
    )
