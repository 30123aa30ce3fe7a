"""Test materialization of intermediate results and the Spark session that computes them."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from newsloom.operators.ranking import first_per_group
from newsloom.workspace import materialize, materialize_with_metrics, new_scratch_path


def test_checkpoints_and_scratch_paths_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))

    df, metrics = materialize_with_metrics(spark.range(10), total=F.sum("id"))

    assert metrics == {"total": 45} and df.count() == 10
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(urlparse(new_scratch_path(spark, "test")).path).parent == checkpoint_dir


def test_unions_of_co_partitioned_inputs_can_be_grouped_and_joined(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dir = str(tmp_path / "rows")
    session.range(50).selectExpr("id % 2 AS batch", "string(id) AS key").write.parquet(
        input_dir
    )

    def get_first_batch_per_key(num_copies: int):
        union_df, *other_dfs = [
            session.read.parquet(input_dir).withColumn("age", lit(age))
            for age in range(num_copies)
        ]
        for other_df in other_dfs:
            union_df = union_df.union(other_df)
        matched_df = union_df.join(
            session.read.parquet(input_dir).select("key").distinct(), "key", "left_semi"
        )
        return (
            first_per_group(matched_df, ["batch", "key"], ["age"])
            .groupBy("key")
            .min("batch")
        )

    assert (
        materialize(
            get_first_batch_per_key(2).join(get_first_batch_per_key(3), "key", "full")
        ).count()
        == 50
    )
