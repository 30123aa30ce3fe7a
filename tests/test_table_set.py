"""Test upserts, versioning and concurrent writes on keyed tables."""

import pytest

from newsloom.sources import table_set
from newsloom.sources.table_set import Table, TableSet
from tests.support import create_df, collect_sorted_rows

COUNTS_TABLE = Table("counts", "name string, n int", key=("name",))


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


@pytest.fixture
def put(spark):
    """Provide a factory for transactions that upsert the keyword arguments and delete the keys in `delete`."""

    def make_upsert(delete: str = "", **rows: int):
        deleted_keys = (
            create_df(spark, "name string", [(name,) for name in delete])
            if delete
            else None
        )
        return lambda txn: txn.upsert(
            COUNTS_TABLE,
            create_df(spark, COUNTS_TABLE.schema, rows.items()),
            deleted_keys,
        )

    return make_upsert


def test_unwritten_table_is_empty_with_declared_schema(tables):
    assert tables.read(COUNTS_TABLE).dtypes == [("name", "string"), ("n", "int")]
    assert collect_sorted_rows(tables.read(COUNTS_TABLE)) == []


def test_reads_latest_value_per_key_after_compaction(spark, tables, put, monkeypatch):
    monkeypatch.setattr(table_set, "PARTS_PER_MERGE", 2)
    changes = [
        put(a=1, b=1),
        put(c=2),
        put(a=3),
        put(d=4),
        put(delete="bc", c=5),
        put(e=6),
        put(delete="d"),
    ]
    for change in changes:
        tables.commit(change)

    assert collect_sorted_rows(tables.read(COUNTS_TABLE)) == [
        ("a", 3),
        ("c", 5),
        ("e", 6),
    ]
    lookup_keys = create_df(spark, "name string", [("a",), ("a",), ("b",), ("d",)])
    assert collect_sorted_rows(tables.snapshot().read(COUNTS_TABLE, lookup_keys)) == [
        ("a", 3)
    ]
    assert collect_sorted_rows(tables.snapshot(version=2).read(COUNTS_TABLE)) == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_slot_filter_prunes_other_partitions(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "PARTS_PER_MERGE", 2)
    timed_table = Table("timed", "at bigint, n int", key=("at",), slots=("at", 10))
    for rows in ([(-1, 0), (5, 0), (50, 0)], [], [(5, 1), (55, 1), (100, 1)]):
        tables.commit(
            lambda txn, rows=rows: txn.upsert(
                timed_table, create_df(spark, timed_table.schema, rows)
            )
        )
    assert len(collect_sorted_rows(tables.read(timed_table))) == 5

    # Corrupt the partition between the two requested slots so that reading it would fail.
    pruned_files = list(tmp_path.glob("timed/*/slot=5/*.parquet"))
    for file in pruned_files:
        file.write_bytes(b"not Parquet")
    assert pruned_files and collect_sorted_rows(
        tables.snapshot().within([0, 10]).read(timed_table)
    ) == [(100, 1), (5, 1)]


def test_failed_transaction_leaves_table_unchanged(tables, put):
    def fail_after_writing(txn):
        put(a=2)(txn)
        raise OSError("lost the disk")

    tables.commit(put(a=1))
    with pytest.raises(OSError):
        tables.commit(fail_after_writing)
    assert collect_sorted_rows(tables.read(COUNTS_TABLE)) == [("a", 1)]


def test_commit_is_idempotent_per_writer_and_step(tables, put):
    assert tables.commit(put(a=1), writer="job", step=0)
    assert not tables.commit(put(a=2), writer="job", step=0)
    assert tables.commit(put(b=3), writer="other job", step=0)
    assert collect_sorted_rows(tables.read(COUNTS_TABLE)) == [("a", 1), ("b", 3)]


def test_conflicting_commit_retries_on_latest_snapshot(tables, put):
    def increment(txn):
        ((_, current_value),) = collect_sorted_rows(txn.read(COUNTS_TABLE))
        if current_value == 0:
            tables.commit(put(a=10))
        put(a=current_value + 1)(txn)

    tables.commit(put(a=0))
    tables.commit(increment)
    assert collect_sorted_rows(tables.read(COUNTS_TABLE)) == [("a", 11)]
