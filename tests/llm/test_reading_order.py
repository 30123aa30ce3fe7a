"""Tests for restoring the row order of a stored mixture after a shuffle."""

import pyarrow.parquet as pq

from newsloom.llm.columns import row_hash
from newsloom.llm.reading_order import with_reading_order
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_edge_case_documents
from tests.support import create_df


def collect_in_reading_order(docs) -> list[tuple]:
    shuffled_df = docs.select(
        "doc_id", row_hash(), "text", docs.lang.alias("reading_order")
    ).repartition(3)
    ordered_rows = (
        with_reading_order(shuffled_df, docs).orderBy("reading_order").collect()
    )
    assert [row.reading_order for row in ordered_rows] == list(range(len(ordered_rows)))
    return [(row.doc_id, row.text) for row in ordered_rows]


def test_rows_are_numbered_by_file_name_even_when_spark_reads_large_files_first(
    spark, tmp_path
):
    rows = generate_edge_case_documents()
    for file_index, file_rows in enumerate([rows[:5], rows[5:30], rows[30:]]):
        pq.write_table(
            create_df(spark, DOCUMENTS_SCHEMA, file_rows).toArrow(),
            tmp_path / f"part-{file_index}.parquet",
        )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.read.parquet(str(tmp_path))

    assert [row.doc_id for row in docs.collect()] != [row[0] for row in rows]
    assert collect_in_reading_order(docs) == [row[:2] for row in rows]


def test_in_memory_rows_are_numbered_in_input_order(spark):
    assert collect_in_reading_order(
        create_df(spark, DOCUMENTS_SCHEMA, generate_edge_case_documents())
    ) == [row[:2] for row in generate_edge_case_documents()]
    assert collect_in_reading_order(create_df(spark, DOCUMENTS_SCHEMA, [])) == []
