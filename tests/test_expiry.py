"""Test the headline job after old headlines have expired from the store."""

from newsloom.functions.text import TextCleaner
from newsloom.jobs.store_upkeep import expire
from newsloom.operators.corroboration import CorroborationRules
from newsloom.sources.headline_store import HeadlineStore
from newsloom.sources.tables import MESSAGE_SCHEMA
from newsloom.streaming import headline_job
from tests.support import create_df, make_message, collect_sorted_rows

OLD = "2024-01-01T00:00:00Z"
NEW = "2025-03-03T00:00:00Z"
LATE = "2025-03-03T01:00:00Z"


def test_expired_writes_are_purged_from_history_and_reinserted_only_by_new_batch(
    spark, tmp_path
):
    store = HeadlineStore(spark, str(tmp_path))
    rules = CorroborationRules(TextCleaner())

    def commit_messages(keys_by_offset: dict[int, str]) -> None:
        rows = [
            make_message(offset, _id=key, text="mayor opens", source="wire")
            for offset, key in keys_by_offset.items()
        ]
        messages_df = create_df(spark, MESSAGE_SCHEMA, rows)
        store.content.commit(
            lambda transaction: headline_job.apply_messages(
                rules, transaction, messages_df
            )
        )

    commit_messages({0: OLD, 1: NEW})
    expire(store)
    assert collect_sorted_rows(
        store.content.read(headline_job._WRITES).select("_id")
    ) == [(NEW,)]

    commit_messages({2: LATE})
    assert collect_sorted_rows(store.read().select("_id")) == [(NEW,), (LATE,)]

    commit_messages({500: OLD})
    assert collect_sorted_rows(store.read().select("_id")) == [(OLD,), (NEW,), (LATE,)]
    ledger_df = store.content.read(headline_job.LEDGER).select(
        "batch", "messages", "written", "inserted"
    )
    assert collect_sorted_rows(ledger_df) == [(0, 3, 3, 3), (1, 1, 1, 1)]
