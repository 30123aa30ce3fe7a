"""Keyed Parquet tables with atomic multi-table transactions.

Plain Parquet has neither upserts nor transactions, and the jobs need both. A transaction writes only
the changed rows to new segment directories, then publishes a versioned manifest that lists the
segments of every table. Readers take the latest row per key (merge-on-read). Files are immutable, so
a failed transaction does not affect the tables and every earlier version stays readable.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from newsloom.functions.numbers import floor_div
from newsloom.operators.joins import lookup
from newsloom.operators.ranking import first_per_group
from newsloom.session import disable_union_output_partitioning
from newsloom.sources.files import Location, NumberedFolders

PARTS_PER_MERGE = 8
_MAX_ATTEMPTS = 10
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and primary key. Key columns are never null.

    `slots` optionally specifies a bigint key column and a range width. The table is then
    range-partitioned on that column, one partition per slot, which enables partition pruning.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    slots: tuple[str, int] | None = None

    def slot(self) -> Column:
        """Return a row's range partition number."""
        column, width = self.slots
        return floor_div(col(column), width)

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)


class _ChangeSegment(NamedTuple):
    """A directory of changed rows, with its last write sequence number and its compaction level."""

    folder: str
    write: int
    merges: int


class Snapshot:
    """A view of the tables as of one version."""

    def __init__(
        self,
        root: Location,
        parts: dict[str, list[_ChangeSegment]],
        slots: list[int] | None = None,
    ) -> None:
        self._root = root
        self._parts = parts
        self._slots = slots

    def within(self, slots: Collection[int] | None) -> "Snapshot":
        """Return a view with partitioned tables pruned to `slots`; None selects all partitions."""
        return Snapshot(
            self._root, self._parts, None if slots is None else sorted(slots)
        )

    def writes(self, table: Table) -> int:
        """Return the number of writes to `table`."""
        return self._parts[table.name][-1].write + 1 if self.has(table) else 0

    def has(self, table: Table) -> bool:
        """Return whether `table` has been written to."""
        return table.name in self._parts

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return the table's rows, optionally filtered by a semi join with `among`.

        The columns of `among` must be key columns.
        """
        if not self.has(table):
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in table.fields
            ]
            return self._root.spark.range(1).select(*null_cols).limit(0)
        return _drop_tombstones(
            table, self._newest(table, self._parts[table.name], among)
        )

    def _newest(
        self, table: Table, parts: list[_ChangeSegment], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest change for each key in `parts`, including tombstones."""
        if among is None and len(parts) > 1:
            # The oldest segment is the largest; avoid shuffling it while the later changes are small.
            base = self._scan(table, parts[:1])
            changes = self._last_writes(table, parts[1:])
            return base.join(changes, list(table.key), "left_anti").unionByName(changes)
        return self._last_writes(table, parts, among)

    def _last_writes(
        self, table: Table, parts: list[_ChangeSegment], among: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(table, parts)
        if among is not None:
            rows = lookup(rows, among.distinct(), among.columns, "left_semi")
        return (
            first_per_group(rows, table.key, [desc("_write")])
            if len(parts) > 1
            else rows
        )

    def _scan(self, table: Table, parts: list[_ChangeSegment]) -> DataFrame:
        schema = f"{table.schema}, _deleted boolean, _write bigint"
        paths = [f"{self._root.path}/{segment.folder}" for segment in parts]
        if not table.slots:
            return self._root.spark.read.schema(schema).parquet(*paths)
        reader = self._root.spark.read.schema(f"{schema}, part string, slot bigint")
        rows = reader.option("basePath", f"{self._root.path}/{table.name}").parquet(
            *paths
        )
        if self._slots is not None:
            rows = rows.filter(col("slot").isin(self._slots))
        return rows.drop("part", "slot")


class Transaction(Snapshot):
    """An uncommitted transaction that reads its own writes; `before` is its starting snapshot."""

    def __init__(self, root: Location, parts: dict[str, list[_ChangeSegment]]) -> None:
        super().__init__(root, dict(parts))
        self.before = Snapshot(root, parts)

    def upsert(
        self, table: Table, rows: DataFrame, delete: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and delete the keys in `delete` that are not in `rows`.

        Returns `rows` read back from storage, so downstream use does not recompute them.
        """
        changes = _to_upsert_rows(table, rows)
        if delete is not None and self.has(table):
            tombstones = delete.select(*table.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
            changes = first_per_group(changes, table.key, ["_deleted"])
        segment = self._write(table, changes, self.writes(table), merges=0)
        self._parts[table.name] = self._merged(
            table, [*self._parts.get(table.name, []), segment]
        )
        return _drop_tombstones(table, self._scan(table, [segment]))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` (unique by key) and return them read back from storage."""
        self._parts.pop(table.name, None)
        return self.upsert(table, rows)

    def clear(self) -> None:
        """Truncate all tables."""
        self._parts.clear()

    def manifest(self, progress: dict[str, int]) -> str:
        """Return the JSON manifest for the resulting version."""
        return json.dumps({"tables": self._parts, "progress": progress})

    def _write(
        self, table: Table, changes: DataFrame, write_seq: int, merges: int
    ) -> _ChangeSegment:
        segment_dir = f"{table.name}/{'part=' if table.slots else ''}{uuid.uuid4().hex}"
        write_seq_col = lit(write_seq).cast("bigint").alias("_write")
        rows = changes.select(*table.fields.names, "_deleted", write_seq_col)
        partitions = {"slot": table.slot()} if table.slots else {}
        rows.withColumns(partitions).write.partitionBy(*partitions).parquet(
            f"{self._root.path}/{segment_dir}"
        )
        return _ChangeSegment(segment_dir, write_seq, merges)

    def _merged(
        self, table: Table, parts: list[_ChangeSegment]
    ) -> list[_ChangeSegment]:
        """Compact segments at the same level, keeping read and write amplification logarithmic."""
        while (
            len(parts) >= PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE].merges == parts[-1].merges
        ):
            older = parts[:-PARTS_PER_MERGE]
            to_compact = parts[-PARTS_PER_MERGE:]
            changes = self._newest(table, to_compact)
            latest = to_compact[-1]
            if not older:
                changes = changes.filter(~col("_deleted"))
            # Sort by key so that key range scans can skip most of the compacted files.
            parts = [
                *older,
                self._write(
                    table, changes.orderBy(*table.key), latest.write, latest.merges + 1
                ),
            ]
        return parts


class TableSet:
    """A directory of tables that share a version history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        disable_union_output_partitioning(spark)
        self._root = Location(spark, path)
        self._versions = NumberedFolders(self._root / "versions", "version")

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._versions.last()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of `version`, defaulting to the latest."""
        parts, _ = self._load(self.version() if version is None else version)
        return Snapshot(self._root, parts)

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of `table`."""
        return self.snapshot().read(table)

    def last_step(self, writer: str) -> int | None:
        """Return the last step committed by `writer`, if any."""
        _, progress = self._load(self.version())
        return progress.get(writer)

    def commit(
        self,
        apply_changes: Callable[[Transaction], object],
        writer: str | None = None,
        step: int = 0,
    ) -> bool:
        """Run `apply_changes` and commit the result as one new version, rerunning it on a commit conflict.

        Passing `writer` makes the commit idempotent: it is skipped and returns False if that writer
        has already committed this `step` or a later one.
        """
        for _ in range(_MAX_ATTEMPTS):
            version = self.version()
            parts, progress = self._load(version)
            if writer is not None:
                if progress.get(writer, -1) >= step:
                    return False
                progress[writer] = step
            txn = Transaction(self._root, parts)
            apply_changes(txn)
            if self._publish(version + 1, txn.manifest(progress)):
                return True
        raise RuntimeError(
            f"Could not commit to {self._root.path} in {_MAX_ATTEMPTS} attempts"
        )

    def _publish(self, version: int, manifest: str) -> bool:
        return self._versions.claim(
            version, lambda staging_dir: (staging_dir / _MANIFEST).create_text(manifest)
        )

    def _load(
        self, version: int
    ) -> tuple[dict[str, list[_ChangeSegment]], dict[str, int]]:
        if version == 0:
            return {}, {}
        manifest = json.loads((self._versions[version] / _MANIFEST).read_text())
        parts = {
            name: [_ChangeSegment(*entry) for entry in entries]
            for name, entries in manifest["tables"].items()
        }
        return parts, manifest["progress"]


def _to_upsert_rows(table: Table, rows: DataFrame) -> DataFrame:
    typed_cols = [col(field.name).cast(field.dataType) for field in table.fields]
    return rows.select(*typed_cols, lit(False).alias("_deleted"))


def _drop_tombstones(table: Table, changes: DataFrame) -> DataFrame:
    return changes.filter(~col("_deleted")).select(*table.fields.names)
