"""Tests for the corpus operators' command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from newsloom.llm import cli
from tests.llm.corpus import PAGES_SCHEMA
from tests.support import create_df, collect_sorted_rows


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    create_df(
        spark, PAGES_SCHEMA, [(1, None, "<nav>Menu</nav><p>Ka lo")]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    arguments = [
        "page-main-text",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "texts"),
    ]
    cli.main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(arguments)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "texts"))) == [
        (1, None, "Ka lo", 5)
    ]
