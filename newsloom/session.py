"""Spark session creation and configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The monitors accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams checkpoint intermediate results on every trigger; let Spark clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A trigger runs more stages than the default codegen cache holds, forcing recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "newsloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with this library's defaults, overridden by `conf`."""
    settings = {**_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Stop Spark from relying on a union's output partitioning. This is the only setting the library forces.

    Spark 4.1 may skip the shuffle after a union of co-partitioned inputs, then execute the union
    without preserving that partitioning. Downstream joins fail, and groups could be split.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def get_connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    """Return the options set as `spark.newsloom.<connector>.<option>`, where endpoints and credentials belong."""
    prefix = f"spark.newsloom.{connector}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
