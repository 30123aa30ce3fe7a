"""Test SQL-expressible corpus queries against their reference SQL on tables with duplicates, ties and nulls."""

import math

import duckdb
import pytest

from newsloom.llm import queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    generate_edge_case_documents,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def on_circle(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


DOCS = list(
    {
        row[0]: row for row in generate_edge_case_documents() if row[0] is not None
    }.values()
)
# A cosine similarity of 0.9 corresponds to an angle of 25.84 degrees.
VECTORS = [
    *map(on_circle, [50, 25, 0, 0, 76, 180]),
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.inf, 0.0],
    [1.0],
]
INPUTS = {
    "bm25_neighbours": ("documents", DOCUMENTS_SCHEMA, DOCS),
    "warc_round_trip": (
        "pages",
        PAGES_SCHEMA,
        [(row[0], None, row[1]) for row in DOCS],
    ),
    "embedding_groups": (
        "embeddings",
        "vec_id bigint, embedding array<float>",
        list(enumerate(VECTORS)),
    ),
}


@pytest.mark.parametrize("name", INPUTS)
def test_query_matches_reference_sql(spark, tmp_path, name):
    table, schema, rows = INPUTS[name]
    create_df(spark, schema, rows).write.parquet(f"{tmp_path}/{table}.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/{table}.parquet/*.parquet").create_view(table)
    cursor = connection.execute(queries.load_reference_sql(name))
    columns = [column for column, *_ in cursor.description]
    expected = cursor.fetchall()

    result = getattr(queries, name)(spark, str(tmp_path))
    assert expected and result.columns == columns
    assert_same_rows(collect_sorted_rows(result), expected)
