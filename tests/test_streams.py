"""Test streaming queries that are stopped and restarted while their input arrives out of order."""

from pathlib import Path

import pytest

from newsloom.plans import catalog
from newsloom.plans.streams import queries as streams
from newsloom.sources.headline_store import HeadlineStore
from newsloom.streaming.headline_job import LEDGER
from tests.awkward import generate_edge_case_tables
from tests.support import add_rows, assert_matches_sql, side_by_side, write_tables

_STREAMED_TABLES = ("headline_messages", "post_messages", "post_results")
# These jobs split their own input and restart between the parts.
_SELF_RESTARTING_JOBS = ("headline_stream_resume", "post_stream_count_once")
# These jobs count every message. All others must be idempotent when input is redelivered.
_MESSAGE_COUNTING_JOBS = ("stream_clean_posts", "stream_source_counts")


def get_input_slices(name: str) -> list[slice]:
    """Return the slice of the shuffled rows to deliver before each run of the stream."""
    thirds = [slice(start, None, 3) for start in range(3)]
    all_rows = slice(None)
    if name in _SELF_RESTARTING_JOBS:
        return [all_rows]
    return thirds if name in _MESSAGE_COUNTING_JOBS else [*thirds[:2], all_rows]


def delete_last_checkpoint_commit(work_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    last_commit = max(work_dir.glob("checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    root = tmp_path_factory.mktemp("streams")
    full_input_dir = write_tables(root / "complete", **tables)

    def run_and_verify(name: str) -> None:
        input_path = root / name / "inputs"
        work_dir = root / name / "work"
        input_dir = write_tables(
            input_path,
            **{
                table: tables[table]
                for table in tables
                if table not in _STREAMED_TABLES
            },
        )
        for run_index, input_slice in enumerate(get_input_slices(name)):
            for table in _STREAMED_TABLES:
                add_rows(input_path, table, tables[table][input_slice])
            if run_index == 1:
                delete_last_checkpoint_commit(work_dir)
            result = catalog.queries()[name](spark, input_dir, str(work_dir))
        assert_matches_sql(result, full_input_dir, name)
        if name == "headline_stream_to_store":
            ledger = HeadlineStore(spark, f"{work_dir}/store").content.read(LEDGER)
            assert_matches_sql(ledger, full_input_dir, "headline_stream_resume")

    with side_by_side(request, run_and_verify) as futures:
        yield futures


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in catalog.queries()
        if hasattr(streams, name) and catalog.has_sql(name)
    ],
)
def test_interrupted_stream_matches_reference_sql(interrupted_runs, name):
    interrupted_runs[name].result()
